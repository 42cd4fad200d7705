"""The corpus jobs by name: each reads its tables from ``folder`` and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktherm.llm import (
    bin_packing, fingerprints, jaccard_join, line_dedup, mixing, packing, personal_data, personal_data_examples, quality,
    sharding, url_filter, vector_search,
)
from linktherm.llm.distributed import read_table

SHARDS = 8
URL_RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
             url_filter.Rule("block", "net", "/fr/")]
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"


def rank_file(name: str = RANK_FILE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards with near-equal bytes, words and rows; equal texts stay together."""
    placed = sharding.shard(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut and packed into sequences of 1024 tokens, rests beside the rests they resemble."""
    return packing.pack(read_table(spark, folder, "documents"), rank_file())


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Whole documents in as few sequences of 2048 tokens as possible; only longer ones are cut."""
    return bin_packing.pack_whole(read_table(spark, folder, "documents"), rank_file(WORD_FILE))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from each document."""
    return mixing.taken_words(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingle sets at least 80% alike, directly or by steps."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, with how alike they are."""
    return fingerprints.compare_with_edit(read_table(spark, folder, "documents"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality model selects, with their expected grade."""
    return quality.good_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after deletion of passages of 50 words or more that stand in an earlier place."""
    return line_dedup.delete_repeated_runs(read_table(spark, folder, "documents")).select("doc_id", "text", "deleted_lines")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold email and IP addresses, card and phone numbers."""
    return personal_data.find(read_table(spark, folder, "documents"), personal_data.train(personal_data_examples.examples(spark)))
