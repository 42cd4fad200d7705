"""Periodic runs of words: stretches that repeat one phrase four times or more, and texts without the repeats.

A run is a stretch of consecutive words whose smallest period is q (words q apart
are identical), with at least max(6, 4 q) words, that no neighbouring word extends.
Short periods are found by scanning the text at each lag. Longer ones are found
by minimizers at one scale per octave: inside a run, the windows' least phrase
hashes come back after exactly one period, so equal neighbours among them give a
start and a period, which is then extended word by word to the whole run.

Scale P finds the periods q with P / 2 < q <= P. It hashes phrases of P words and
takes the least in each window of P / 2 phrases. A run has 4 q words, so it holds
two windows q apart with equal contents. As P >= q, a phrase is met again no
sooner than q words later, so the equal minimizers next to each other are q apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linktherm.llm.words import WordHasher, mix, text_slices
from linktherm.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4
SCANNED_PERIODS = 16

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _sliding(values: np.ndarray, width: int, least: np.ufunc, pad: int) -> np.ndarray:
    """``least`` (minimum or maximum) of every window of ``width`` values."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, pad, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).ravel()
    behind = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return least(behind[:n], ahead[width - 1:width - 1 + n])


def _seeds(words: np.ndarray, scale: int, power: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of equal minimizers next to each other, at most ``scale`` and over half of it apart."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    phrase = mix((sums[scale:] - sums[:-scale]) * inverse[:len(words) - scale + 1])
    width = scale // 2
    window = _sliding(phrase, width, np.minimum, (1 << 64) - 1)
    edge = np.zeros(width - 1, dtype=np.uint64)
    chosen = np.flatnonzero(_sliding(np.r_[edge, window, edge], width, np.maximum, 0) == phrase)
    chosen = chosen[np.argsort(phrase[chosen], kind="stable")]
    apart = np.diff(chosen)
    pair = np.flatnonzero((phrase[chosen[1:]] == phrase[chosen[:-1]]) & (apart > width) & (apart <= scale))
    return chosen[pair], apart[pair]


def _reach(same, most: int) -> int:
    """How many of up to ``most`` comparisons hold from the first on; ``same(a, b)`` makes those from a to b."""
    done, step = 0, 64
    while done < most:
        part = same(done, min(most, done + step))
        if not part.all():
            return done + int(np.argmin(part))
        done += len(part)
        step *= 2
    return most


def find_runs(words: np.ndarray, bounds: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    ``words`` has the word hashes of texts, each followed by a value found nowhere else; ``bounds`` has the texts'
    first positions and the end.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    sizes = np.diff(bounds)
    longest = int(sizes.max(initial=0)) - 1
    for q in range(1, min(SCANNED_PERIODS, longest // LEAST_PERIODS) + 1):
        same = np.zeros(len(words) - q + 2, dtype=np.int8)
        same[1:-1] = words[q:] == words[:-q]
        edges = np.flatnonzero(np.diff(same))
        start, length = edges[::2], edges[1::2] - edges[::2] + q
        long = length >= max(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.column_stack([start[long], length[long], np.full(long.sum(), q)]))

    place = np.arange(len(words))
    scale = 2 * SCANNED_PERIODS
    while LEAST_PERIODS * (scale // 2 + 1) <= longest:
        fits = sizes > LEAST_PERIODS * (scale // 2 + 1)  # each size counts the value after the text
        inside = np.repeat(fits, sizes)
        words, place, sizes = words[inside], place[inside], sizes[fits]
        power, inverse = hasher.powers(len(words) + 1)
        at, period = _seeds(words, scale, power, inverse)
        order = np.lexsort((at, period))
        known, reached = 0, -1
        runs = []
        for i, q in zip(at[order].tolist(), period[order].tolist()):
            if q == known and i < reached:
                continue
            ahead = _reach(lambda a, b: words[i + a:i + b] == words[i + q + a:i + q + b], len(words) - i - q)
            back = _reach(lambda a, b: (words[i - b:i - a] == words[i + q - b:i + q - a])[::-1], i)
            known, reached = q, i + ahead
            if back + ahead + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
                runs.append((place[i - back], back + ahead + q, q))
        if runs:
            found.append(np.array(runs, dtype=np.int64))
        scale *= 2
    runs = np.concatenate(found)
    # a stretch also has the multiples of its period: keep the smallest
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each row's periodic runs and its text without their repeats: doc_id, runs, collapsed.

    ``docs`` has doc_id and text; other columns are left out. ``runs`` holds start (word number from 0), length and
    period, by start and period. ``collapsed`` joins by single spaces the words that no run repeats: a run's first
    period stays, unless another run repeats it. Words are runs of anything but ASCII white space, and case matters.
    Null and empty texts have no runs and an empty result. Repeated rows are treated each on its own.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def collapse(batches):
        hasher = WordHasher(fold_case=False)
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            for row, data, bounds in text_slices(column):
                hashes, ranges = hasher.words(data, bounds)
                n = len(bounds) - 1
                first = ranges + np.arange(n + 1)
                words = np.empty(first[-1], dtype=np.uint64)
                gaps = first[1:] - 1
                inside = np.ones(len(words), dtype=bool)
                inside[gaps] = False
                words[inside] = hashes
                words[gaps] = mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(32))
                runs = find_runs(words, first, hasher)
                owner = np.searchsorted(first, runs[:, 0], side="right") - 1
                runs[:, 0] -= first[owner]
                offsets = np.searchsorted(owner, np.arange(n + 1))
                texts = []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    text = data[bounds[i]:bounds[i + 1]].tobytes().split()
                    if a < b:
                        repeated = np.zeros(len(text) + 1, dtype=np.int64)
                        np.add.at(repeated, runs[a:b, 0] + runs[a:b, 2], 1)
                        np.add.at(repeated, runs[a:b, 0] + runs[a:b, 1], -1)
                        text = [text[k] for k in np.flatnonzero(np.cumsum(repeated[:-1]) == 0).tolist()]
                    texts.append(b" ".join(text))
                yield pa.record_batch([
                    ids.slice(row, n),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(runs[:, k]) for k in range(3)], fields=list(_RUN))),
                    pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
