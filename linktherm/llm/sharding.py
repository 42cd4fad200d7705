"""Balanced sharding by vector bin packing.

Texts that are equal form a group and stay together unless the group alone
would overfill its shard, or shards can't be even with it whole. Every group is a vector (bytes, words, rows). Large
groups are placed one by one, the many small ones in bundles; each item goes
to the shard whose residual capacity has the highest dot product with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.llm.distributed import running_totals, stage

BUNDLES = 4096
LARGE_SHARE = 1 / 512
WHOLE_SHARE = 1 / 4  # of a shard; groups up to this size are never split
UNEVEN = 0.02  # how far the fullest shard may be above its share before groups are split
WORD = r"[^\x20\x09-\x0D]+"


def bundle_count(shards: int) -> int:
    """How many bundles small groups are put into: enough that each of ``shards`` gets several."""
    return max(BUNDLES, 16 * shards)


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item: largest items first, each where the dot product with the residual capacity is highest."""
    total = np.maximum(items.sum(axis=0), 1)
    share = items / total
    residual = np.full((shards, items.shape[1]), 1 / shards)
    chosen = np.zeros(len(items), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (residual - share[i]).min(axis=1) >= 0
        score = residual @ share[i]
        best = np.where(fits, score, -np.inf) if fits.any() else (residual - share[i]).min(axis=1)
        chosen[i] = int(np.argmax(best))
        residual[chosen[i]] -= share[i]
    return chosen


def kept_whole(groups: np.ndarray, total: np.ndarray, shards: int) -> np.ndarray:
    """Which of the large ``groups`` (bytes, words, rows) stay whole; all other texts count as evenly spread bundles."""
    total = np.maximum(total, 1)
    share = (groups / total).max(axis=1) * shards
    whole = share <= 1
    bundles = bundle_count(shards)
    while True:
        kept = np.flatnonzero(whole)
        rest = (total - groups[kept].sum(axis=0)) / bundles
        items = np.concatenate([groups[kept], np.tile(rest, (bundles, 1))])
        chosen = place(items, shards)
        loads = np.zeros((shards, items.shape[1]))
        np.add.at(loads, chosen, items / total * shards)
        fullest = int(np.argmax(loads.max(axis=1)))
        could = kept[share[kept] > WHOLE_SHARE]
        if loads.max() <= 1 + UNEVEN or not len(could):
            return whole
        there = kept[(chosen[:len(kept)] == fullest) & (share[kept] > WHOLE_SHARE)]
        there = there if len(there) else could
        whole[there[np.argmax(share[there])]] = False


def shard(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards``.

    Returns doc_id, size (UTF-8 bytes and 1), text_crc32, shard and slot (0, 1, ... within the shard). A null text has
    size 1 and is a group with the empty text. Repeated doc_ids stay separate rows; an empty table gives no rows. The
    driver sees at most :func:`bundle_count` bundles, and at most 3 / LARGE_SHARE large groups. Groups that don't stay whole are
    split into bundles.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.xxhash64(text, F.lit(seed)).alias("grp")),
        "sharding")
    amounts = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n")]
    total = rows.agg(*amounts).first()
    if not total["n"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    groups = rows.groupBy("grp").agg(*amounts)

    def above(share: float):
        return ((F.col("size") > share * total["size"]) | (F.col("words") > share * max(1, total["words"]))
                | (F.col("n") > share * total["n"]))

    large = groups.where(above(LARGE_SHARE)).toPandas().sort_values("grp")
    amount = ["size", "words", "n"]
    keep = kept_whole(large[amount].to_numpy(dtype=np.float64), np.array([total[c] for c in amount], dtype=np.float64),
                      shards) if len(large) else np.zeros(0, dtype=bool)
    whole, split = large["grp"][keep].tolist(), large["grp"][~keep].tolist()
    bundles = bundle_count(shards)
    bundle = F.pmod(F.col("grp"), F.lit(bundles))
    if split:
        bundle = F.when(F.col("grp").isin(split), F.pmod(F.xxhash64("grp", "doc_id"), F.lit(bundles))).otherwise(bundle)
    if whole:
        numbers = F.create_map(*[F.lit(x) for i, g in enumerate(whole) for x in (g, bundles + i)])
        bundle = F.coalesce(numbers[F.col("grp")].cast("long"), bundle)
    rows = rows.withColumn("bundle", bundle.cast("int"))
    sums = rows.groupBy("bundle").agg(*amounts).toPandas().sort_values("bundle")
    chosen = place(sums[amount].to_numpy(dtype=np.float64), shards)
    where = F.broadcast(docs.sparkSession.createDataFrame(
        list(zip(sums["bundle"].tolist(), chosen.tolist())), "bundle int, shard int"))
    placed = rows.join(where, "bundle").select("doc_id", "size", "text_crc32", "shard", "grp", F.lit(1).alias("one"))
    return running_totals(placed, "shard", ["grp", "doc_id"], "one", "slot", "sharding").drop("grp", "one")
