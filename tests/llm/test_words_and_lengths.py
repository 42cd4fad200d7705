"""Spelling variants, periodic runs and whole-document packing, against brute force and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktherm.llm import bin_packing, periodic_runs, spelling
from linktherm.llm.words import WordHasher

EXTRA = ", word string, n long, runs int, near string, key int, length int, rank int, one int"  # names the jobs use too
ODD = [None, "", " \n\t ", "x" * 3000, "é ü\x0bß", "<|endoftext|> it's 'sam' 1234 a-b... ŁÓDŹ \x1c¿qué? 日本語 é", "a b\x00c"]


def _table(spark, texts):
    rows = [(i, t, "w", 1, 1, "n", 1, 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + EXTRA).repartition(3)


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.mark.parametrize("crowded", [200_000, 40])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "STATE_WORDS", crowded)
    monkeypatch.setattr(spelling, "CHUNK_WORDS", 50)
    monkeypatch.setattr(spelling, "HELD_WORDS", 100)
    rng = np.random.default_rng(2)
    base = ["".join(rng.choice(list("abé"), 5)) + end for end in ("aaaa", "abab", "ÿing") for _ in range(12)]
    words = [w for w in base for _ in range(15)]
    for w in base * 3:
        at = int(rng.integers(len(w)))
        words += [w[:at] + w[at + 1:], w[:at] + "b" + w[at:], w[:at] + "a" + w[at + 1:]] * 2
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 40]).title() if i % 3 else "1".join(words[i:i + 40]) for i in range(0, len(words), 40)]
    docs = _table(spark, texts + texts[:2] + ODD[:3] + ["q" * 500 + " " + "q" * 501] * 2)

    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", (r["text"] or "").translate(lower)))
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n), key=str)
    assert len(form) > 10


def test_roots_follow_forms_to_the_last(spark):
    counts = {"letterss": 2, "letters": 20, "letter": 1, "lettersx": 2, "betters": 200, "bettera": 2000}
    docs = _table(spark, [" ".join([w] * n) for w, n in counts.items()])
    found = {r["word"]: (r["form"], r["root"]) for r in spelling.variants(docs).collect()}
    assert found["letterss"] == ("letters", "bettera") and found["bettera"] == (None, "bettera") and "letter" not in found


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = ["a " * 5, "a " * 6, "a b " * 4, "A a " * 4, "a b a b a b a\vb\tc", "x y " * 100 + "x " * 9, *ODD]
    for period in [*range(1, 40), 63, 64, 65, 100, 129, 200]:
        phrase = [str(w) for w in rng.integers(0, 3 if period % 2 else 1000, period)]
        repeats = phrase * 6
        text = [*rng.choice(["0", "1", "u", "v"], int(rng.integers(0, 9))), *repeats[:int(period * rng.choice([3.9, 4, 4.5, 5.9]))]]
        texts += [" ".join(text), " ".join([*text, "end", *text[::-1], *text])]
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(_table(spark, texts)).collect()}
    total = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        total += len(runs)
        repeated = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert total > 100


def test_long_texts_hash_in_parts_as_in_one():
    rng = np.random.default_rng(7)
    text = " ".join("".join(rng.choice(list("abc"), int(n))) for n in rng.integers(1, 9, 250_000)) + "\n" + "x" * 1_500_000 + " end"
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    hasher = WordHasher()
    whole, _ = hasher._hashed(data, np.array([0, len(data)]))
    parts, bounds = hasher.words(data, np.array([0, len(data)]))
    assert (whole == parts).all() and bounds.tolist() == [0, 250_002]


def test_whole_documents_are_packed_exactly(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = np.random.default_rng(3)
    words = ["North", "wind,", "rain...", "won't", "été", "12", "fog", "(sun)"]
    texts = [*ODD, *["same text"] * 40, *[" ".join(rng.choice(words, int(n))) for n in rng.integers(1, 90, 150)]]
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for t in texts]
    rows = bin_packing.pack_whole(_table(spark, texts), path, window=64).toPandas()
    for r in rows.itertuples():
        assert r.start == 64 * r.piece and r.length == min(64, len(ids[r.doc_id]) - r.start)
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows["length"].sum() == sum(map(len, ids)) and rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert rows["sequence_id"].nunique() <= bin_packing.least_bins(np.bincount(rows["length"], minlength=65)) + 1


def _fewest(sizes: list[int], window: int) -> int:
    """The least number of sequences, by trying every place for each document."""
    best = len(sizes)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                at = rooms.index(room)
                place(i + 1, rooms[:at] + [room - sizes[i]] + rooms[at + 1:])
        place(i + 1, [*rooms, window - sizes[i]])

    place(0, [])
    return best


def test_bin_completion_finds_the_fewest_sequences():
    rng = np.random.default_rng(11)
    better = 0
    for _ in range(150):
        sizes = sorted(rng.integers(3, 15, 10).tolist(), reverse=True)
        counts = np.bincount(sizes, minlength=21)
        plan = bin_packing.plan_sequences(counts)
        placed = Counter(s for filling, n in plan for s in filling * n)
        assert placed == Counter(sizes) and all(sum(filling) <= 20 for filling, _ in plan)
        fewest, first = _fewest(sizes, 20), sum(n for _, n in bin_packing.best_fit(counts))
        assert bin_packing.least_bins(counts) <= fewest == sum(n for _, n in plan)
        better += first > fewest
    assert better


def test_empty_tables_give_empty_results(spark):
    none = _table(spark, ["a"]).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (spelling.variants(none), periodic_runs.collapse_runs(none), bin_packing.pack_whole(none, path)):
        assert result.isEmpty()
    assert spelling.variants(_table(spark, ODD[:3])).isEmpty()
