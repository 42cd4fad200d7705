"""Spelling variants: words of a corpus that are one edit apart, and the frequent form each belongs to.

The vocabulary's minimal acceptor is composed with a transducer that makes one
edit and with the acceptor again; the composed machine accepts the pairs of
words that differ by exactly one inserted, deleted or replaced letter. Its runs
are enumerated per initial state: all words with the same first letters form a
partition, which holds the pairs whose edit comes later. Pairs with an edit in
these first letters share their last ones, and come from the acceptor of the
reversed words. A state reached by too many words for one task is left one
letter later; the edits at that letter then leave equal rests, which meet in a
join.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.llm.distributed import stage
from linktherm.llm.words import mix
from linktherm.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10  # how many times as frequent a word's form must be

STATE_WORDS = 200_000  # most words of one initial state that a task composes
CHUNK_WORDS = 100_000  # states are composed together up to about this many words
HELD_WORDS = 200_000  # distinct words that a task counts before it passes the counts on

_FINAL = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, letters: str = LETTERS, min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary of ``docs`` (text): (word, n) for maximal runs of ``letters`` in lower-cased A-Z.

    Words are counted over whole texts; shorter and rarer ones than asked for are left out. Null texts have no words.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches):
        word = re.compile(f"[{letters}]+")
        lower = {c: c + 32 for c in range(65, 91)}
        counts = Counter()

        def held():
            words = [w for w in counts if len(w) >= min_letters]
            return pa.record_batch([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                   schema=schema)

        for batch in batches:
            for text in batch.column(0):
                counts.update(word.findall((text.as_py() or "").translate(lower)))
                if len(counts) > HELD_WORDS:
                    yield held()
                    counts.clear()
        yield held()

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimal deterministic acceptor of a sorted list of distinct words.

    States are classes of prefixes with equal sets of endings. Each state knows how many endings it has, their lengths
    (modulo 64, as bits) and its transitions; each transition knows how many endings sort before its own.
    """

    def __init__(self, words: list[str]):
        self.words = words
        n = len(words)
        size = np.array([len(w) for w in words], dtype=np.int64)
        code = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        at = np.cumsum(size) - size

        # nodes of the prefix tree, level by level: their first word, parent and letter
        firsts, parents, letters = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        alive, node = np.arange(n), np.zeros(n, dtype=np.int64)
        count = 1
        self.levels = [0, 1]
        ends = np.zeros(0, dtype=np.int64)
        while len(alive):
            depth = len(self.levels) - 2
            going = size[alive] > depth
            ends = np.r_[ends, node[~going]]
            alive, node = alive[going], node[going]
            if not len(alive):
                break
            letter = code[at[alive] + depth].astype(np.int64)
            new = np.ones(len(alive), dtype=bool)
            new[1:] = (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])
            firsts.append(alive[new])
            parents.append(node[new])
            letters.append(letter[new])
            node = count + np.cumsum(new) - 1
            count += int(new.sum())
            self.levels.append(count)
        self.first, self.parent, letter = map(np.concatenate, (firsts, parents, letters))
        final = np.zeros(count, dtype=bool)
        final[ends] = True

        # merge nodes with equal endings, from the last level up
        endings, lengths, total = final * _FINAL, final.astype(np.uint64), final.astype(np.int64)
        for level in range(len(self.levels) - 2, 0, -1):
            part = slice(self.levels[level], self.levels[level + 1])
            up = self.parent[part]
            np.add.at(endings, up, mix(endings[part] * _STEP + letter[part].astype(np.uint64)))
            np.bitwise_or.at(lengths, up, (lengths[part] << np.uint64(1)) | (lengths[part] >> np.uint64(63)))
            np.add.at(total, up, total[part])
        _, shown, self.state = np.unique(endings, return_index=True, return_inverse=True)
        self.final, self.lengths, self.total = final[shown], lengths[shown], total[shown]

        # transitions of one node of each state, by (state, letter)
        kept = np.zeros(count, dtype=bool)
        kept[shown] = True
        edge = np.flatnonzero(kept[self.parent])
        edge = edge[edge > 0]
        source = self.state[self.parent[edge]]
        order = np.lexsort((letter[edge], source))
        edge, source = edge[order], source[order]
        self.letter, self.target = letter[edge], self.state[edge]
        self.before = self.first[edge] - self.first[self.parent[edge]]
        self.key = source << 21 | self.letter
        self.degree = np.bincount(source, minlength=len(shown))
        self.edges = np.cumsum(self.degree) - self.degree

    def one_edit_apart(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the pairs of words that agree in ``depth`` letters and differ by one edit after these."""
        if len(self.levels) <= depth + 1:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        child = np.arange(max(1, self.levels[depth + 1]), self.levels[-1])
        up = self.parent[child]
        later = np.searchsorted(up, up, side="right") - np.arange(len(up)) - 1  # siblings after each child
        a = np.repeat(child, later)
        b = a + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later) + 1
        # replaced: two siblings; inserted: a node and its child
        left, right = np.r_[a, up], np.r_[b, child]
        s, t, i, j = self.state[left], self.state[right], self.first[left], self.first[right]
        found = []
        while len(s):
            same = s == t
            n = self.total[s[same]]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append((np.repeat(i[same], n) + k, np.repeat(j[same], n) + k))
            # states with one ending each have the same one only if they are the same state
            open_ = ~same & (self.lengths[s] & self.lengths[t] != 0) & ((self.total[s] > 1) | (self.total[t] > 1))
            s, t, i, j = s[open_], t[open_], i[open_], j[open_]
            both = self.final[s] & self.final[t]
            found.append((i[both], j[both]))
            swap = self.degree[s] > self.degree[t]
            s, t, i, j = np.where(swap, t, s), np.where(swap, s, t), np.where(swap, j, i), np.where(swap, i, j)
            n = self.degree[s]
            edge = np.repeat(self.edges[s], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            t, i, j = np.repeat(t, n), np.repeat(i, n), np.repeat(j, n)
            key = t << 21 | self.letter[edge]
            other = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            hit = self.key[other] == key if len(self.key) else np.zeros(0, dtype=bool)
            edge, other = edge[hit], other[hit]
            s, t = self.target[edge], self.target[other]
            i, j = i[hit] + self.before[edge], j[hit] + self.before[other]
        i, j = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 2
        pair = np.unique(np.minimum(i, j) * len(self.words) + np.maximum(i, j))
        return pair // len(self.words), pair % len(self.words)


def _composed(words: DataFrame, depth: int) -> DataFrame:
    """Pairs of ``words`` (key, n) that agree in ``depth`` letters and differ by one edit after these: a, a_n, b, b_n."""

    def compose(batches):
        keys, counts = [], []

        def pairs(stop: int):
            accepted = Acceptor(keys[:stop])
            a, b = accepted.one_edit_apart(depth)
            word, n = np.array(keys[:stop], dtype=object), np.array(counts[:stop], dtype=np.int64)
            return pd.DataFrame({"a": word[a], "a_n": n[a], "b": word[b], "b_n": n[b]})

        for frame in batches:
            keys += frame["key"].tolist()
            counts += frame["n"].tolist()
            if len(keys) >= CHUNK_WORDS:
                stop = len(keys) - 1
                while stop and keys[stop - 1][:depth] == keys[stop][:depth]:
                    stop -= 1
                if stop:
                    yield pairs(stop)
                    keys, counts = keys[stop:], counts[stop:]
        if keys:
            yield pairs(len(keys))

    start = F.substring("key", 1, depth)
    return words.repartition(start).sortWithinPartitions("key").mapInPandas(compose, "a string, a_n long, b string, b_n long")


def _pairs(words: DataFrame, depth: int) -> DataFrame:
    """All pairs of ``words`` (key, n) that agree in ``depth`` letters and are one edit apart."""
    start = F.substring("key", 1, depth)
    crowded = stage(words.groupBy(start.alias("start")).count().where(F.col("count") > STATE_WORDS), "spelling")
    if crowded.isEmpty():
        return _composed(words, depth)
    inside = start == F.col("start")
    many = stage(words.join(crowded, inside, "left_semi"), "spelling")
    rest = F.concat(start, F.substring("key", depth + 2, 1 << 30))
    without = many.where(F.length("key") > depth).select(rest.alias("rest"), F.col("key").alias("b"), F.col("n").alias("b_n"))
    whole = many.select(F.col("key").alias("rest"), F.col("key").alias("a"), F.col("n").alias("a_n"))
    replaced = without.withColumnsRenamed({"b": "a", "b_n": "a_n"}).join(without, "rest").where("a < b")
    parted = F.substring("a", 1, depth + 1) != F.substring("b", 1, depth + 1)
    here = replaced.unionByName(whole.join(without, "rest").where(parted)).select("a", "a_n", "b", "b_n")
    return _composed(words.join(crowded, inside, "left_anti"), depth).union(here).union(_pairs(many, depth + 1))


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Every ordered pair of words of ``vocabulary`` (word, n) that are one edit apart: word, n, near, near_n.

    Words have at least ``min_letters`` letters, two or more, and occur once each in the table.
    """
    ship_package(vocabulary.sparkSession)
    depth = min_letters // 2
    words = vocabulary.select(F.col("word").alias("key"), "n")
    forward = _pairs(words, depth)
    backward = _pairs(words.withColumn("key", F.reverse("key")), depth).withColumns({"a": F.reverse("a"), "b": F.reverse("b")})
    backward = backward.where(F.substring("a", 1, depth) != F.substring("b", 1, depth))
    ways = [F.struct(F.col(a).alias("word"), F.col(f"{a}_n").alias("n"), F.col(b).alias("near"), F.col(f"{b}_n").alias("near_n"))
            for a, b in ("ab", "ba")]
    return forward.union(backward).select(F.inline(F.array(*ways)))


def variants(docs: DataFrame, letters: str = LETTERS, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
             dominance: int = DOMINANCE) -> DataFrame:
    """The words of ``docs`` (text) with their number n and the frequent form they are a variant of.

    n_near counts the words one edit apart. ``form`` is the most frequent of these (ties: the first in code-point
    order) if it is at least ``dominance`` (above 1) times as frequent as the word, and form_n its number; else both
    are null. ``root`` follows the forms to the last one. Repeated rows count again; an empty table has no words.
    """
    words = stage(count_words(docs, letters, min_letters, min_count), "spelling")
    alone = words.withColumns({"near": F.lit(None).cast("string"), "near_n": F.lit(None).cast("long")})
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    found = near_words(words, min_letters).union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= dominance * F.col("n")
    found = stage(found.select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", "n_near",
                               F.when(has_form, -F.col("best.n")).alias("form_n")), "spelling")

    # a form is more frequent than its word, so chains are short; each round doubles the steps taken
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stage(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "spelling")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
