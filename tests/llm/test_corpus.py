"""Corpus operators on small tables, against brute force, round trips and held-out accuracy.

All texts, labels and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktherm.llm import (
    fingerprints, jaccard_join, line_dedup, mixing, packing, personal_data, personal_data_examples, quality, sharding,
    url_filter, vector_search,
)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "tu", "ri") for b in ("ra", "sen", "tol", "vi", "dum", "pel")]
SCHEMA = ("doc_id long, text string, source string, size long, shard int, bucket int, words int, line int, "
          "deleted_lines int, n_shingles long")


def _texts() -> list[str | None]:
    rng = np.random.default_rng(3)

    def line(n: int) -> str:
        return " ".join(rng.choice(WORDS, n))

    base = [line(int(n)) for n in rng.integers(8, 70, 30)]
    docs: list[str | None] = ["\n".join(rng.choice(base, int(rng.integers(1, 5)))) + "\n" + line(20) for _ in range(60)]
    for d in docs[:20]:  # near copies with a changed word
        words = d.split(" ")
        words[int(rng.integers(len(words)))] = "changed"
        docs.append(" ".join(words))
    return [*docs, docs[0], docs[0], None, "", " \n\t ", "one", "ONE", "two words", "a b c d e", line(9000), "x" * 5000, "é ü\x0bß"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, [None, "a", "b", "c"][i % 4] if i % 3 else "a", 1, 1, 1, 1, 1, 1, 1)
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def table(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, table):
    sets = {i: _shingles(t) for i, t in table.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.one_of_each(docs).columns == docs.columns


def test_split_regions_lose_no_link():
    rng = np.random.default_rng(1)
    sets = []
    for centre in range(40):
        base = rng.integers(0, 1 << 60, 60)
        sets += [np.unique(np.r_[base[rng.random(60) > 0.08], rng.integers(0, 1 << 60, 3)]).astype(np.uint64) for _ in range(25)]
    links = jaccard_join.linked_members(sets)
    label = list(range(len(sets)))
    for a, b in links:
        old, new = label[b], label[a]
        label = [new if x == old else x for x in label]
    for i, a in enumerate(sets):
        for j in range(i // 25 * 25, i):
            both = len(np.intersect1d(a, sets[j], assume_unique=True))
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                assert label[i] == label[j]


def test_shards_are_even_and_gapless(docs, table):
    rows = sharding.shard(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(table)
    slots = defaultdict(list)
    for r in rows:
        text = table[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_that_fit_stay_in_one_shard(spark):
    rng = np.random.default_rng(9)
    copies = {" ".join(rng.choice(WORDS, 30)): n for n in (500, 350, 200)}
    texts = [t for t, n in copies.items() for _ in range(n)]
    texts += [" ".join(rng.choice(WORDS, 30)) for _ in range(5000 - len(texts))]
    rows = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).toPandas()
    where = rows.groupby("text_crc32")["shard"].nunique()
    assert all(where[zlib.crc32(t.encode())] == 1 for t in copies)
    assert rows.groupby("shard")["size"].sum().max() <= 1.03 * rows["size"].sum() / 8


def test_packing_is_an_exact_round_trip(docs, table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = packing.load_encoder(path)
    ids = {i: np.array([*encoder.encode_ordinary(t), 0], dtype="<u4") for i, t in table.items()}
    rows = packing.pack(docs, path, window=256).toPandas()
    for r in rows.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        part = rows.sort_values([key, at])
        assert (part.groupby(key)["length"].cumsum() - part["length"] == part[at]).all()
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(t) for i, t in ids.items()}
    lengths = rows.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= 256 and (lengths < 256).sum() <= 1


def test_related_documents_meet_in_a_shard(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 40)
    rng = np.random.default_rng(6)
    topics = [["".join(rng.choice(list("bdfgklmnprstvz"), 7)) for _ in range(12)] for _ in range(200)]
    rows = [(i, " ".join([*rng.choice(WORDS, 10), *rng.permutation(topics[i % 200])])) for i in range(800)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path, window=512).toPandas()
    shards = (found["sequence_id"] // 2 ** 33).groupby(found["doc_id"]).first()
    assert shards.nunique() > 10
    assert np.mean([shards[i] == shards[i + 200] for i in range(600)]) > 0.4


def test_windows_fill_by_score_to_the_end():
    seed = np.arange(100, 160)
    unrelated = [np.array([i, i + 1]) for i in range(200, 300)]
    related = [np.array([100 + i, 400 + i]) for i in range(60)]
    pieces = packing.pack_shard([seed, *unrelated, *related], np.ones(500, dtype=np.float32), window=180)
    assert {i for i, _, _, sequence, _ in pieces if sequence == 0} == {0, *range(101, 161)}


def test_copies_of_a_row_part_while_others_are_left():
    tails = [np.array([1, 2, 3])] * 3 + [np.array([i, i + 1, i + 2]) for i in range(10, 19)]
    pieces = packing.pack_shard(tails, np.ones(30, dtype=np.float32), 6, np.array([0, 0, 0, *range(1, 10)]))
    assert len({sequence for i, _, _, sequence, _ in pieces if i < 3}) == 3


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 2]) for i in range(300)]
    odd = [(300, None), (301, []), (302, [None] * 6), (303, [float("nan")] * 6), (304, [float("inf")] * 6)]
    found = vector_search.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 50 = 0")
    v = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(v[q] @ v[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_fingerprints_and_edits(docs, table):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edit(docs).collect()}
    order = sorted(table, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, cut = table[i], len(table[i]) // 3
        edited = text[:len(text) - cut] + table[after][:cut]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    prints = defaultdict(set)
    for i, t in table.items():
        prints[t].add(rows[i]["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


def test_short_texts_have_fingerprints_of_their_own(spark):
    rng = np.random.default_rng(8)
    rows = [(" ".join(rng.choice(WORDS, n)),) for n in range(1, 30) for _ in range(20)]
    texts = spark.createDataFrame(rows, "text string").distinct()
    found = [tuple(r["a"]) for r in texts.select(fingerprints.anchors(F.col("text")).alias("a")).collect()]
    assert all(found) and len(set(found)) == len(found)


def test_line_dedup_equals_brute_force(docs, table):
    runs = []
    for i, text in table.items():
        lines = [(k, s.strip(" \t\r\x0b\x0c"), len(re.findall(r"[^\x20\x09-\x0D]+", s))) for k, s in enumerate(text.split("\n"))]
        lines = [x for x in lines if x[2]]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(n for *_, n in lines[a:b + 1]) >= 50:
                    runs.append((i, lines[a][0], lines[b][0], tuple(s for _, s, _ in lines[a:b + 1])))
    first, deleted = {}, defaultdict(set)
    for i, a, b, run in sorted(runs):
        origin = first.setdefault(run, (i, a, b))
        if origin[0] != i or a > origin[2]:
            deleted[i].update(range(a, b + 1))
    found = {r["doc_id"]: r["text"] or "" for r in line_dedup.delete_repeated_runs(docs).collect()}
    assert found == {i: "\n".join(s for k, s in enumerate(t.split("\n")) if k not in deleted[i]) for i, t in table.items()}
    assert any(deleted.values())


def test_quality_model_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        words = list(rng.choice(WORDS, 40))
        grade = i % 3
        if grade == 0:
            words[5:7] = ["nastyword", "rudeword"]
        elif grade == 1:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), grade))
    data = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(data, data.where("doc_id < 600").select("doc_id", "grade"))
    held = quality.grade(data.where("doc_id >= 600"), model).collect()
    assert np.mean([(r["p_top"] >= 0.5) == (r["doc_id"] % 3 == 2) for r in held]) > 0.97
    assert quality.grade(data.where("false"), model).isEmpty()


def test_urls_follow_rules_then_model(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "a.com", "/en/")]
    urls = ["http://X.com/en", "https://sub.A.com/en/1?q", "http://b.net/es/#x", "http://b.net/fr", None, "no scheme", "http://aa.com/en/", "q://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}
    assert [rows[i]["rule"] for i in range(8)] == ["com/", "a.com/en/", "net/es/", None, None, None, "com/", None]
    assert (rows[1]["host"], rows[1]["path"], rows[4]["host"]) == ("sub.a.com", "/en/1", "")
    assert all(r["verdict"] in ("allow", "block") for r in rows.values())


@pytest.fixture(scope="module")
def field(spark):
    return personal_data.train(personal_data_examples.examples(spark))


def test_personal_data_patterns_and_model(spark, field):
    texts = ["mail a.b@c-d.org, card 4111 1111 1111 1111", "call +1 (222) 333-4444 or 10.0.0.255", "1.2.3.4.5.6.7.999 x@y", None, ""]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.find(data, field).collect()}
    base = {0: "email:5:16,card:23:42", 1: "phone:5:22,ip:26:36", 2: "ip:0:7", 3: "", 4: ""}
    for i, spans in base.items():
        assert rows[i]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert set(filter(None, spans.split(","))) <= set(rows[i]["spans"].split(","))


def test_mix_meets_targets(docs):
    rows = mixing.taken_words(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(by["taken"] - by["target"]) <= 1).all() and (rows["taken"] <= 3 * rows["size"]).all()
    mixed = mixing.mix(docs).groupBy("doc_id").agg(F.sum("taken").alias("t")).toPandas()
    assert mixed["t"].sum() == rows["taken"].sum()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mixed_documents_come_in_the_order_of_the_mix(docs):
    whole = [r["doc_id"] for r in mixing.mix(docs).collect() if r["taken"] > r["size"] // 2]
    assert [r["doc_id"] for r in mixing.mixed_documents(docs).collect()] == whole


def test_words_taken_are_those_of_the_mix(docs):
    twice = docs.union(docs.where("doc_id % 3 = 0"))
    mixed = mixing.mix(twice).groupBy("source", "start").agg(F.sum("taken").alias("taken")).collect()
    rows = mixing.taken_words(twice).collect()
    assert len(rows) == twice.count()
    assert sorted(r["taken"] for r in rows if r["taken"]) == sorted(r["taken"] for r in mixed)


def test_empty_tables(docs, field):
    none = docs.where("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (jaccard_join.near_duplicates(none), sharding.shard(none, 8), packing.pack(none, path),
                   fingerprints.compare_with_edit(none), line_dedup.without_repeats(none), mixing.taken_words(none),
                   personal_data.find(none, field),
                   vector_search.top_k(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), "true")):
        assert result.isEmpty()
