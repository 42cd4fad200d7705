"""Exact near-duplicate join on the Jaccard distance of word shingles.

Pivots are documents. Every document names a few of its rarest shingles, so
many that two linked documents always share one, and joins the region of the
pivot that owns the shingle; documents at a boundary thus lie in several
regions. Inside a region, new pivots split the members again: a member goes to
its nearest pivot and, by the triangle inequality, to every pivot at most two
radii farther. Regions that no longer shrink are compared member by member.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktherm.llm.distributed import components, small_side, stage
from linktherm.llm.words import WordHasher, mix, shingle_sets
from linktherm.session import ship_package

PERCENT = 80
COUNTED_SHARE = 0.35  # of all shingles, those whose frequency is counted; above 1 - PERCENT / 100
SPLIT_ROWS = 512
PIVOTS = 12
BLOCK_ROWS = 16_384
_TOP = np.uint64(1 << 63)


def named_shingles(size: int, percent: int = PERCENT) -> int:
    """How many shingles a set of ``size`` must name so that any linked set shares one of them."""
    return size - -(-size * percent // 100) + 1


def linked_members(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all members whose similarity is ``percent`` or more, directly or through others."""
    label = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    size = np.array([len(s) for s in sets], dtype=np.int64)
    radius = 1 - percent / 100

    def index(members: np.ndarray):
        shingles, owners = np.concatenate([sets[i] for i in members]), np.repeat(np.arange(len(members)), size[members])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        new = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
        count = np.diff(np.r_[new, len(shingles)])
        group = np.empty(len(shingles), dtype=np.int64)
        group[order] = np.repeat(np.arange(len(new)), count)
        ends = np.cumsum(size[members])
        many = count > 1

        def shared(i: int) -> np.ndarray:
            """How many shingles each member has in common with member ``i``."""
            own = group[ends[i] - size[members[i]]:ends[i]]
            own = own[many[own]]
            if not len(own):
                return np.zeros(len(members), dtype=np.int64)
            n, total = count[own], int(count[own].sum())
            at = np.repeat(new[own] - np.cumsum(n) + n, n) + np.arange(total)
            return np.bincount(owners[at], minlength=len(members))

        return shared

    def compare(members: np.ndarray, shared) -> None:
        for i in range(len(members)):
            if (label[members] == label[members[0]]).all():
                return
            both = shared(i)
            close = 100 * both >= percent * (size[members] + size[members[i]] - both)
            close[i] = False
            for j in members[close]:
                if label[j] != label[members[i]]:
                    links.append((int(members[i]), int(j)))
                    label[label == label[j]] = label[members[i]]

    def join(members: np.ndarray) -> None:
        shared = index(members)
        if len(members) > SPLIT_ROWS:
            pivots = np.linspace(0, len(members) - 1, PIVOTS).astype(int)
            distance = np.empty((len(members), PIVOTS))
            for p, i in enumerate(pivots):
                both = shared(i)
                distance[:, p] = 1 - both / (size[members] + size[members[i]] - both)
            home = distance.min(axis=1, keepdims=True)
            inside = distance <= home + 2 * radius + 1e-9
            if inside.sum(axis=0).max() <= len(members) * 0.7 and inside.sum() <= 3 * len(members):
                for p in range(PIVOTS):
                    if inside[:, p].sum() > 1:
                        join(members[inside[:, p]])
                return
        compare(members, shared)

    if len(sets) > 1:
        join(np.argsort(size, kind="stable"))
    return links


def shingle_table(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), spare and shingles: the candidates for naming.

    These are the shingles in the lowest part of the hash range, and more in hash order where they are too few. A
    document names all but ``spare`` of them.
    """
    limit = np.uint64(int(COUNTED_SHARE * (1 << 64)))

    def read(batches):
        hasher = WordHasher()
        for batch in batches:
            sizes, keys, spare, lengths, parts = [], [], [], [], []
            for found in shingle_sets(hasher, batch.column("text")):
                n = len(found)
                named = named_shingles(n, percent) if n else 0
                low = max(int(np.searchsorted(found, limit)), named)
                sizes.append(n)
                keys.append(int(mix(found + np.uint64(n)).sum().astype(np.int64)))
                spare.append(low - named)
                lengths.append(low)
                parts.append(found[:low])
            values = (np.concatenate(parts) if parts else np.empty(0, np.uint64)) ^ _TOP
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                pa.array(spare, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))],
                names=["doc_id", "n_shingles", "set_key", "spare", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_key long, spare int, shingles array<long>")


def regions(table: DataFrame, classes: DataFrame) -> DataFrame:
    """(pivot, doc_id) for all members of regions with two or more different sets."""
    rows = table.select("doc_id", "spare", F.explode("shingles").alias("shingle"))
    rows = rows.withColumn("frequency", F.count("*").over(Window.partitionBy("shingle"))).where("frequency > 1")
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("frequency"), F.desc("shingle"))
    rows = rows.withColumn("place", F.row_number().over(common_first)).where("place > spare").select("doc_id", "shingle")
    rows = rows.join(classes.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    owned = Window.partitionBy("shingle")
    rows = rows.select("doc_id", F.min("doc_id").over(owned).alias("pivot"), F.max("doc_id").over(owned).alias("last"))
    return rows.where("pivot < last").select("pivot", "doc_id").distinct()


def links_in(members: DataFrame, docs: DataFrame, sizes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect the linked documents of every region.

    A region above BLOCK_ROWS members is cut into blocks by set size, and pairs of blocks are joined where their sizes
    allow a link.
    """
    ids = small_side(members.select("doc_id").distinct(), "jaccard_join")

    def read(batches):
        hasher = WordHasher()
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(hasher, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())],
                                             names=["doc_id", "shingle_set"])

    sets = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(read, "doc_id long, shingle_set binary")
    members = members.join(sizes.select("doc_id", "n_shingles"), "doc_id")
    place = F.row_number().over(Window.partitionBy("pivot").orderBy("n_shingles", "doc_id"))
    members = stage(members.withColumn("block", F.floor((place - 1) / BLOCK_ROWS).cast("int")), "jaccard_join")
    spans = members.groupBy("pivot", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = spans.select("pivot", F.col("block").alias("other"), F.col("low").alias("other_low"))
    pairs = spans.join(other, "pivot").where((F.col("block") <= F.col("other")) & (
        F.col("other_low") * percent <= F.col("high") * 100)).select("pivot", "block", "other")
    pairs = pairs.select("pivot", F.explode(F.array_distinct(F.array("block", "other"))).alias("of"),
                         F.struct("block", "other").alias("pair")).withColumnRenamed("of", "block")
    dealt = members.join(pairs, ["pivot", "block"]).select("pivot", "pair", "doc_id").join(sets, "doc_id")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        found = linked_members([np.frombuffer(s, dtype=np.uint64) for s in frame["shingle_set"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return dealt.groupBy("pivot", "pair").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    component_id is the smallest doc_id reachable by links; two documents link if their shingle sets' similarity is
    ``percent`` or more. Null texts and texts without words have no shingles and link with nothing. doc_id must be
    unique.
    """
    ship_package(docs.sparkSession)
    table = stage(shingle_table(docs, percent), "jaccard_join")
    first = table.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first_id"))
    classes = stage(table.select("doc_id", "n_shingles", "set_key").join(first, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "jaccard_join")
    members = stage(regions(table, classes), "jaccard_join")
    found = components(stage(links_in(members, docs, classes, percent), "jaccard_join"), "jaccard_join")
    return classes.join(found, F.col("first_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest doc_id of each component stays."""
    others = near_duplicates(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(small_side(others, "jaccard_join"), "doc_id", "left_anti")
