"""Removal of repeated line runs, from the suffixes of line-ID sequences.

Every non-blank line of a document has an ID (its hash). Prefix doubling names
the blocks of 1, 2, 4, ... 32 lines at each position, and two overlapping
blocks name a run of any length up to 64 lines. A suffix is compared up to the
depth where it holds ``min_words`` words: suffixes equal to that depth form an
interval of the suffix array whose common prefix is a repeated run. The union
of these intervals' runs is every maximal repeated run of ``min_words`` words
or more; all copies but the first are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktherm.llm.distributed import small_side, stage

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _run_name(lines: Column, first: Column, last: Column, levels: int) -> Column:
    """The name of a run from the block names at its first line (b0, b1, ...) and those ending at its last (e0, ...)."""
    name = None
    for k in range(levels):
        own = F.xxhash64(lines, first[f"b{k}"], last[f"e{k}"])
        name = own if name is None else F.when(lines >= 1 << k, own).otherwise(name)
    return name


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The line ranges to delete: doc_id, text_hash, first_line and last_line (from 0), disjoint and not adjacent.

    A run counts as a copy if an equal one starts earlier (by doc_id, then line) and does not overlap it. Runs do not
    cross documents. Lines are compared without white space at their ends.
    """
    levels = min_words.bit_length()
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "s"))
    lines = lines.select("doc_id", "text_hash", "line", F.xxhash64(F.btrim("s", F.lit(" \t\r\x0b\x0c"))).alias("b0"),
                         F.regexp_count("s", F.lit(WORD)).cast("long").alias("words")).where("words > 0")
    doc = ["doc_id", "text_hash"]
    lines = lines.repartition(*doc)
    again = F.row_number().over(Window.partitionBy(*doc, "line").orderBy("b0"))
    lines = lines.withColumn("again", again).where("again = 1").drop("again")

    order = Window.partitionBy(*doc).orderBy("line")
    lines = lines.withColumn("after", F.sum("words").over(order)).withColumn("n", F.row_number().over(order))
    lines = lines.withColumn("before", F.col("after") - F.col("words"))
    for k in range(1, levels):
        half = 1 << (k - 1)
        lines = lines.withColumn(f"b{k}", F.xxhash64(f"b{k - 1}", F.lead(f"b{k - 1}", half).over(order)))
    for k in range(levels):
        lines = lines.withColumn(f"e{k}", F.lag(f"b{k}", (1 << k) - 1).over(order))
    here = F.struct("line", "n", "before", "after", *[f"b{k}" for k in range(levels)], *[f"e{k}" for k in range(levels)])
    lines = lines.select(*doc, "before", "after", here.alias("here"))
    ahead = Window.partitionBy(*doc).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*doc).orderBy("after").rangeBetween(-(min_words - 1), 0)
    lines = lines.withColumn("end", F.last("here").over(ahead)).withColumn("start", F.first("here").over(behind))

    def run(first: Column, last: Column) -> Column:
        return F.when(last["after"] - first["before"] >= min_words, F.struct(
            _run_name(last["n"] - first["n"] + 1, first, last, levels).alias("name"),
            first["line"].alias("first_line"), last["line"].alias("last_line")))

    runs = lines.select(*doc, F.explode(F.array_distinct(F.array(
        run(F.col("here"), F.col("end")), run(F.col("start"), F.col("here"))))).alias("run")).where("run is not null")
    runs = stage(runs.select(*doc, "run.*"), "line_dedup")
    first = runs.groupBy("name").agg(
        F.min(F.struct(*doc, "first_line", "last_line")).alias("origin"), F.count("*").alias("copies"))
    copies = runs.join(first.where("copies > 1"), "name").where(
        "doc_id <> origin.doc_id or text_hash <> origin.text_hash or first_line > origin.last_line")

    by_start = Window.partitionBy(*doc).orderBy("first_line", "last_line")
    reach = F.max("last_line").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    copies = copies.withColumn("gap", F.when(F.col("first_line") <= reach + 1, 0).otherwise(1))
    copies = copies.withColumn("island", F.sum("gap").over(by_start))
    return copies.groupBy(*doc, "island").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("island")


def _cleaned(docs: DataFrame, min_words: int) -> DataFrame:
    """``row`` (a row of ``docs`` with the new text) and ``deleted`` (its number of deleted lines)."""
    runs = small_side(repeated_runs(docs, min_words).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("runs")), "line_dedup")
    kept = F.filter(F.split("row.text", "\n"), lambda s, i: ~F.exists(
        "runs", lambda r: (i >= r["first_line"]) & (i <= r["last_line"])))
    deleted = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # keeps their names apart from those used here
    rows = rows.withColumn("hash", F.xxhash64(F.coalesce("row.text", F.lit(""))))
    joined = rows.join(runs, (F.col("row.doc_id") == F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.struct(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]).alias("row"),
                         F.coalesce(deleted, F.lit(0)).alias("deleted"))


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``deleted_lines`` set to their number.

    Every row stays, with an empty text if all its lines are copies; null and empty texts are unchanged. Rows that
    repeat both doc_id and text are treated as one document and get the same text.
    """
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "deleted_lines"]
    return _cleaned(docs, min_words).select(*others, F.col("deleted").alias("deleted_lines"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted, and without the documents that held nothing else."""
    words_left = F.col("row.text").rlike(r"[^\x20\x09-\x0D]")
    return _cleaned(docs, min_words).where((F.col("deleted") == 0) | words_left).select("row.*")
