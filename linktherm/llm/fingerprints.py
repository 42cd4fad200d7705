"""Document fingerprints of closed syncmers over words.

A k-mer is a window of words. It is kept as an anchor if the smallest hash of
its inner word pairs lies at either edge. That depends on the k-mer alone, not
on what surrounds it, so equal passages give equal anchors wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIRS = 12  # inner word pairs of a k-mer, which spans one word more
BUCKET_ROWS = 4000
MOST_BUCKETS = 8192


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, pairs: int = PAIRS) -> Column:
    """The distinct anchors of ``text`` in their order, as 32-bit numbers.

    A text in which no k-mer is kept, or too short for one, has the hash of its words as its only anchor; one without
    words has none.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def select(h: Column) -> Column:
        def anchor(x: Column, i: Column) -> Column:
            inner = [x, *[F.get(h, i + j) for j in range(1, pairs)]]
            least = F.least(*inner[1:-1])
            edge = F.least(x, inner[-1])
            return F.when(edge <= least, F.hash(*inner[::2], inner[-1]))
        found = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (pairs - 1), F.lit(0))), anchor)
        return F.array_distinct(F.filter(found, lambda a: a.isNotNull()))

    def from_words(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        joined = let(hashes, lambda g: F.transform(
            F.slice(g, 1, F.greatest(F.size(g) - 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(g, i + 1))))
        whole = F.when(F.size(w) > 0, F.array(F.hash(w))).otherwise(F.array().cast("array<int>"))
        return F.when(F.size(w) > pairs, let(let(joined, select), lambda a: F.when(F.size(a) > 0, a).otherwise(whole))
                      ).otherwise(whole)

    return let(words, from_words)


def as_text(found: Column) -> Column:
    """Anchors as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two anchor lists; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def _bucket(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    table = F.lit(bounds)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text, found) with the next one's text and anchors, by descending doc_id, in a circle.

    Documents lie in buckets of neighbouring ids. Texts are shuffled once, and the first document of each bucket
    also goes to the bucket before, as a guest behind its last.
    """
    n = docs.select("doc_id").count()
    count = min(MOST_BUCKETS, max(1, n // BUCKET_ROWS))
    if count > 1:
        shares = [i / count for i in range(1, count)]
        bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 20 * count)).first()[0]))
        docs = docs.withColumn("bucket", _bucket(F.col("doc_id"), bounds))
    else:
        docs = docs.withColumn("bucket", F.lit(0))
    heads = docs.groupBy("bucket").agg(F.max("doc_id").alias("head")).toPandas().sort_values("bucket")
    before = heads.assign(bucket=heads["bucket"].to_numpy()[[*range(1, len(heads)), 0]] if len(heads) else [])
    heads = docs.sparkSession.createDataFrame(
        list(zip(before["bucket"].tolist(), before["head"].tolist())), "of int, head long")
    guests = docs.join(F.broadcast(heads), F.col("doc_id") == F.col("head")).select(
        "doc_id", "text", F.col("of").alias("bucket"), F.lit(1).alias("guest"))
    rows = docs.select("doc_id", "text", "bucket", F.lit(0).alias("guest")).unionByName(guests)
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("doc_id"), F.xxhash64("text"))
    rows = rows.withColumn("found", anchors(F.col("text"))).withColumn("next", F.lead(F.struct("text", "found")).over(order))
    return rows.where("guest = 0").select("doc_id", "text", "found", F.col("next.text").alias("next_text"),
                                          F.col("next.found").alias("next_found"))


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text has the last third of the code points replaced by as many from the start of the next document
    (or all it has). A null text counts as empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the next document).
    """
    pairs = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    cut = F.expr("length(text) div 3")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))

    def result(e: Column) -> Column:
        return let(anchors(e), lambda f: F.struct(
            F.sha2(e, 256).alias("edited_sha256"), as_text(F.col("found")).alias("fingerprint"),
            as_text(f).alias("edited_fingerprint"), likeness(F.col("found"), f).alias("near_edited")))

    return pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), let(edited, result).alias("r"),
                        likeness(F.col("found"), F.col("next_found")).alias("near_next")).select(
        "doc_id", "n_chars", "r.*", "near_next")
