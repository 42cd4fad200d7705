"""Packing whole documents into as few training sequences as possible, by bin completion.

How full sequences can get depends on the documents' lengths alone, and these
are at most as many as a sequence has tokens. So the search works on the number
of documents of each length, whatever the table's size: it plans fillings and
how often each is used, and the documents are then dealt to the places of the
plan, each by its rank among those of its length.

The search completes one sequence at a time. It takes the longest document left
and enumerates undominated fillings for the room beside it, least waste first,
repeating a filling as often as the documents last. A branch ends once its waste
shows that it can't beat the best plan known; best-fit decreasing gives the first.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.llm.distributed import running_totals, stage
from linktherm.session import ship_package

WINDOW = 2048
NODES = 20_000  # fillings that the search tries before it settles for the best plan
KNOWN_WORDS = 150_000
FILLINGS = 64  # fillings tried for one longest document, by waste

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
Plan = list[tuple[tuple[int, ...], int]]  # fillings (lengths, longest first) and how many sequences use each


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, for BPE tokenizers with word ends that drop white space.

    As no token spans white space, each word between it is encoded once and remembered. New words of letters, digits and
    common punctuation are merged together by tiktoken from the same vocabulary, with a space for a word's end; words
    with anything else go through the tokenizer itself.
    """

    OTHER = re.compile(r"[^A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:-@\[-`{-~]")
    APART = re.compile(r"([!-&(-/:-@\[-`{-~]+|[0-9])")  # what stands as a word of its own also inside others

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        model = json.loads(self.tokenizer.to_str())["model"]
        end = model["end_of_word_suffix"]
        # byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        special = self.tokenizer.get_added_tokens_decoder()
        ranks = {bytes(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end): rank
                 for token, rank in model["vocab"].items() if rank not in special}
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def ids(self, text: str) -> bytes:
        words = text.encode().split()
        found = [*map(self.known.get, words)]
        if None in found:
            new = [i for i, ids in enumerate(found) if ids is None]
            self._learn({words[i] for i in new})
            for i in new:
                found[i] = self.known[words[i]]
            if len(self.known) > KNOWN_WORDS:
                self.known, self.before = {}, self.known
        return b"".join(found)

    def _learn(self, words: set[bytes]) -> None:
        plain = []
        for w in words:
            if w in self.before:
                self.known[w] = self.before[w]
            elif self.OTHER.search(w.decode()):
                ids = self.tokenizer.encode(w.decode(), add_special_tokens=False).ids
                self.known[w] = np.array(ids, dtype="<u4").tobytes()
            else:
                plain.append(w)
        if plain:
            text = b" \n".join(plain).decode().lower()
            ids = np.array(self.merger.encode_ordinary(self.APART.sub(r" \1 ", text) + " \n"), dtype="<u4")
            stop = (4 * np.flatnonzero(ids == self.line_end)).tolist()
            data = ids.tobytes()
            self.known.update({w: data[a:b] for w, a, b in zip(plain, [0, *(b + 4 for b in stop)], stop)})


def least_bins(counts: np.ndarray) -> int:
    """A lower bound of the sequences needed for ``counts[s]`` documents of each length s, up to len(counts) - 1.

    For each length k: documents longer than window - k fill a sequence alone beside those of k or more, each longer
    than half needs its own, and what these leave must hold the rest.
    """
    window = len(counts) - 1
    size = np.arange(window + 1)
    half = window // 2
    number = np.r_[0, np.cumsum(counts)]  # of lengths below s
    tokens = np.r_[0, np.cumsum(counts * size)]
    k = np.arange(half + 1)
    alone = number[-1] - number[window - k + 1]
    large = number[window - k + 1] - number[half + 1]
    room = large * window - (tokens[window - k + 1] - tokens[half + 1])
    small = tokens[half + 1] - tokens[k]
    return int((alone + large + np.maximum(0, -((room - small) // window))).max())


def best_fit(counts: np.ndarray) -> Plan:
    """Best-fit decreasing: each document, longest first, goes into the fullest sequence that still holds it."""
    window = len(counts) - 1
    groups: dict[int, Plan] = {}
    rooms: list[int] = []

    def add(room: int, filling: tuple[int, ...], times: int) -> None:
        if room not in groups:
            insort(rooms, room)
            groups[room] = []
        groups[room].append((filling, times))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, filling, times = window, (), left
            else:
                room = rooms[at]
                filling, times = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            each = min(room // size, left)
            full = min(times, left // each)
            add(room - each * size, filling + (size,) * each, full)
            left -= full * each
            if filling and times > full:
                add(room, filling, times - full)
    return [pair for plans in groups.values() for pair in plans]


def fillings(room: int, counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated sets of documents for ``room`` tokens, as (waste, lengths), least waste and fewest documents first.

    Each starts with another length and goes on with the longest document that fits. A set is dominated if one
    document that is left could take the place of one or two of its own and fill at least as much.
    """
    sizes = np.flatnonzero(counts[:room + 1])
    if not len(sizes):
        return [(room, ())]
    fit = np.zeros(room + 1, dtype=np.int64)  # the longest length up to each room
    fit[sizes] = sizes
    fit = np.maximum.accumulate(fit)
    first = sizes[::-1]
    chosen, left = [first], room - first
    while (more := fit[left]).any():
        chosen.append(more)
        left = left - more
    table = np.column_stack(chosen)
    used = (table > 0).sum(axis=1)
    found, least = [], None
    for row in np.lexsort((used, left)).tolist():
        waste, lengths = int(left[row]), tuple(sorted(table[row, :used[row]].tolist(), reverse=True))
        if any(counts[s] < n for s, n in Counter(lengths).items()):
            lengths, waste = _greedy(int(first[row]), room, counts)
        least = least or (waste, lengths)
        longer = any(fit[s + waste] > s for s in set(lengths))
        if longer or any(fit[a + b + waste] >= a + b for i, a in enumerate(lengths[:8]) for b in lengths[i + 1:8]):
            continue
        if (waste, lengths) not in found:
            found.append((waste, lengths))
        if len(found) == FILLINGS:
            break
    return sorted(found, key=lambda f: (f[0], len(f[1]))) or [least]


def _greedy(first: int, room: int, counts: np.ndarray) -> tuple[tuple[int, ...], int]:
    """The longest documents that fit after ``first``, none used more often than there is, and the room left."""
    left = counts[:room + 1].copy()
    chosen, size = [], first
    while size:
        take = min(int(left[size]), room // size)
        chosen += [size] * take
        room -= take * size
        left[size] = 0
        below = np.flatnonzero(left[:room + 1])
        size = int(below[-1]) if len(below) else 0
    return tuple(chosen), room


def plan_sequences(counts: np.ndarray, nodes: int = NODES) -> Plan:
    """The best plan found for ``counts[s]`` documents of each length s, up to len(counts) - 1 tokens a sequence."""
    window = len(counts) - 1
    counts = counts.astype(np.int64).copy()
    best = best_fit(counts)
    fewest, bound = sum(n for _, n in best), least_bins(counts)
    branches: list[list] = []  # of each completed filling: (longest, fillings not tried yet), and what was placed
    used = 0

    def branch() -> None:
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        options = fillings(window - longest, counts)
        counts[longest] += 1
        branches.append([longest, options[::-1], None])

    if fewest > bound:
        branch()
    while branches and nodes:
        longest, options, placed = branches[-1]
        if placed:
            filling, times = placed
            for s in filling:
                counts[s] += times
            used -= times
            branches[-1][2] = None
        if not options:
            branches.pop()
            continue
        nodes -= 1
        filling = (longest, *options.pop()[1])
        times = min(int(counts[s]) // n for s, n in Counter(filling).items())
        for s in filling:
            counts[s] -= times
        used += times
        branches[-1][2] = filling, times
        if not counts.any():
            if used < fewest:
                fewest, best = used, [b[2] for b in branches]
                if fewest == bound:
                    break
        elif used + least_bins(counts) < fewest:
            branch()
    return best


def places(plan: Plan) -> pd.DataFrame:
    """Where the documents of each length go: rows (length, rank, times, sequence, offset), by length and rank.

    From ``rank`` on, ``times`` documents of this length stand side by side in each sequence from ``sequence`` on.
    """
    rows, ranks, sequence = [], Counter(), 0
    for filling, n in plan:
        offset = 0
        for length, times in sorted(Counter(filling).items(), reverse=True):
            rows.append((length, ranks[length], times, sequence, offset))
            ranks[length] += times * n
            offset += times * length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "times", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "rank"], ignore_index=True)


def pack_whole(docs: DataFrame, tokenizer: str, window: int = WINDOW, separator: int = 0) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into few sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read; its tokens must not span white space.
    A document's ids are those of its text and then ``separator``; a null or empty text has the separator alone. Only
    documents longer than ``window`` are cut. Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset in the sequence. Repeated rows are packed each on its own.
    """
    ship_package(docs.sparkSession)
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer)
        end = np.array([separator], dtype="<u4").tobytes()
        for frame in batches:
            out = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * window)):
                    part = ids[at:at + 4 * window]
                    out.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=columns)

    pieces = stage(docs.select("doc_id", "text").mapInPandas(cut, PIECES), "bin_packing")
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    plan = places(plan_sequences(counts))
    length, rank, times, sequence, offset = (plan[c].to_numpy() for c in plan.columns)
    start = np.searchsorted(length, np.arange(window + 2))

    def place(batches):
        for frame in batches:
            size, own = frame["length"].to_numpy(), frame["rank"].to_numpy()
            at = np.empty(len(frame), dtype=np.int64)
            for s in np.unique(size):
                rows = size == s
                at[rows] = start[s] + np.searchsorted(rank[start[s]:start[s + 1]], own[rows], side="right") - 1
            nth = own - rank[at]
            yield frame[columns].assign(sequence_id=sequence[at] + nth // times[at],
                                        offset=offset[at] + nth % times[at] * size)

    ranked = running_totals(pieces.withColumn("one", F.lit(1).cast("long")), "length", ["doc_id", "piece"], "one", "rank",
                            "bin_packing")
    return ranked.mapInPandas(place, PIECES + ", sequence_id long, offset long")
