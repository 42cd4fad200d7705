"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, repeated as often as its
target needs. A copy's virtual finish time is the source's words up to and
including it, divided by the source's target; the mix is the global order of
these times, cut where the total budget is spent (virtual time 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.llm.distributed import running_totals, small_side, stage

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def with_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: the words to take from each.

    Weights repeat over the sources in code-point order, null last. The words of all sources are shared by weight; a
    share stops at ``most`` times its source's size, and the excess is shared again until none is above.
    """
    sources = stage(sources.select("source", "source_size", F.lit(0).alias("all"), F.col("source").isNull().alias("last"),
                                   F.lit(1).cast("long").alias("one")), "mixing")
    place = (F.col("place") % len(weights)).cast("int")
    rows = stage(running_totals(sources, "all", ["last", "source"], "one", "place", "mixing").select(
        "source", "source_size", F.lit([float(w) for w in weights])[place].alias("weight"),
        (F.col("source_size") * float(most)).alias("top")), "mixing")
    total, free = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    unit = float(total or 0) / (free or 1.0)  # words for each unit of weight
    while True:
        full = F.col("weight") * unit > F.col("top")
        taken, free = rows.agg(F.sum(F.when(full, F.col("top"))), F.sum(F.when(~full, F.col("weight")))).first()
        more = (total - (taken or 0.0)) / free if free else unit
        if more <= unit:
            return rows.select("source", "source_size", F.least(F.col("weight") * unit, "top").alias("target"))
        unit = more


def queued(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Each document's place in its source's queue.

    Returns the columns of ``docs`` (doc_id, text, source among them, no others read) reduced to doc_id, source, size,
    source_size, target and start (words of its source before it). Null texts have size 0. Ties in the shuffled order
    fall to doc_id and the text's hash, so reruns agree.
    """
    rows = docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_turn"), F.xxhash64("text").alias("_text"))
    rows = running_totals(stage(rows, "mixing"), "source", ["_turn", "doc_id", "_text"], "size", "start", "mixing")
    table = with_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "_source")
    return rows.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_text", "_turn")


def mix(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix: one row per document copy taken, with ``finish`` (its virtual finish time) and ``taken`` (its words).

    The copy in service when the budget runs out is cut to the words served. Rows are range-sorted by finish time.
    Documents without words and sources without words are never taken.
    """
    return served(queued(docs, seed))


def served(rows: DataFrame) -> DataFrame:
    """The mix of ``queued`` rows."""
    copies = rows.where("size > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int"))))
    begin = F.col("copy") * F.col("source_size") + F.col("start")
    words = F.least(F.col("size"), F.round(F.col("target")).cast("long") - begin)
    return (copies.withColumn("taken", words).where("taken > 0")
            .withColumn("finish", (begin + F.col("taken")) / F.col("target"))
            .repartitionByRange("finish", "source", "doc_id").sortWithinPartitions("finish", "source", "doc_id"))


def taken_words(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Every document with the words the mix takes from it over all its copies (0 if none)."""
    rows = stage(queued(docs, seed), "mixing")
    mixed = stage(served(rows), "mixing").groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(
        F.sum("taken").alias("taken"))
    place = F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    return rows.join(mixed, place, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix as whole documents with the columns of ``docs``, in the mix's order.

    A copy is in if most of it is served within the budget. Rows that share a doc_id are all taken as often as the one
    with the most copies.
    """
    copies = stage(mix(docs, seed), "mixing").where("taken > size div 2")
    times = copies.groupBy("doc_id", "source", "start").agg(F.sort_array(F.collect_list("finish")).alias("times"))
    times = times.groupBy("doc_id").agg(F.max(F.struct(F.size("times").alias("n"), "times")).alias("most"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # keeps their names apart from those used here
    joined = rows.join(small_side(times, "mixing"), F.col("row.doc_id") == F.col("doc_id"))
    joined = joined.select("row", F.explode("most.times").alias("finish"))
    order = ["finish", "row.source", "row.doc_id"]
    return joined.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
