"""Packing documents into fixed training windows with lexical retrieval.

Documents are tokenized and cut: full windows are sequences of their own, and
what is left of each document is packed with the rests it resembles. The rests
are dealt over shards by weighted min-hashes of their terms: two rests agree in
the first as often as their weighted terms overlap, however large the table is,
and only groups too large for a shard are split by the next. Each shard holds a
BM25 index, which returns unused neighbours of a seed, and these fill the
seed's window greedily. The last neighbour is cut to fit and its remainder
becomes the next seed, so only a shard's last sequence is padded.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.llm.distributed import stage
from linktherm.session import ship_package

WINDOW = 1024
SHARD_ROWS = 2048
NEIGHBOURS = 32  # looked up at a time
HASHES = 4
COMMON_SHARE = 1 / 16  # of a shard's tails; terms in more of them are scored for all seeds at once
K1, B = 1.2, 0.75

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def load_encoder(path: str):
    """A byte-level BPE encoder from a file of base64 tokens and their ranks; no text is special to it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def min_hashes(tail: np.ndarray, draws: np.ndarray) -> list[int]:
    """For each row of ``draws`` (exponential variates over the terms' weights), the term of ``tail`` that it picks."""
    term, tf = np.unique(tail, return_counts=True)
    return term[np.argmin(draws[:, term] * ((tf + K1) / tf), axis=1)].tolist()


def scorer(tails: list[np.ndarray], idf: np.ndarray):
    """A function that gives the BM25 scores of all ``tails`` for the distinct terms of one of them."""
    sizes = np.array([len(t) for t in tails])
    mean = max(1.0, sizes.mean())
    terms, weights = [], []
    for tail, size in zip(tails, sizes):
        term, tf = np.unique(tail, return_counts=True)
        terms.append(term)
        weights.append((idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size / mean))).astype(np.float32))
    term, weight = np.concatenate(terms), np.concatenate(weights)
    owner = np.repeat(np.arange(len(tails)), [len(t) for t in terms])

    held = np.bincount(term, minlength=len(idf))
    common = held > COMMON_SHARE * len(tails)
    column, often = np.cumsum(common) - 1, common[term]
    table = np.zeros((len(tails), int(common.sum())), dtype=np.float32)
    table[owner[often], column[term[often]]] = weight[often]
    base = (table > 0).astype(np.float32) @ table.T

    held[common] = 0
    ends = np.cumsum(held)
    term, owner, weight = term[~often], owner[~often], weight[~often]
    order = np.argsort(term, kind="stable")
    owner, weight = owner[order], weight[order]

    def scores(i: int) -> np.ndarray:
        n = held[terms[i]]
        rows = np.arange(n.sum()) + np.repeat(ends[terms[i]] - np.cumsum(n), n)
        return base[i] + np.bincount(owner[rows], weights=weight[rows], minlength=len(tails))

    return scores


def pack_shard(tails: list[np.ndarray], idf: np.ndarray, window: int,
               origins: np.ndarray | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pack ``tails`` (token ids, each under ``window``): (tail, from, length, sequence, offset) for each piece.

    Tails of equal ``origins`` are copies of one row; they share a window only if no other tails are left to fill it.
    """
    sizes = np.array([len(t) for t in tails])
    origins = np.arange(len(tails)) if origins is None else origins
    scores = scorer(tails, idf)
    done = np.zeros(len(tails), dtype=np.int64)  # tokens of each tail that are placed
    pieces, sequence, following, carried = [], 0, 0, None
    while True:
        if carried is None:
            while following < len(tails) and done[following] == sizes[following]:
                following += 1
            if following == len(tails):
                return pieces
            seed = following
        else:
            seed, carried = carried, None
        filled = 0
        score = scores(seed)

        def put(i: int) -> None:
            nonlocal filled
            length = int(min(sizes[i] - done[i], window - filled))
            pieces.append((i, int(done[i]), length, sequence, filled))
            done[i] += length
            filled += length
            score[origins == origins[i]] = -1

        put(seed)
        while filled < window:
            score[done == sizes] = -2
            near = np.argpartition(-score, min(NEIGHBOURS, len(score) - 1))[:NEIGHBOURS]
            near = near[np.lexsort((near, -score[near]))]
            near = [int(i) for i in near if score[i] > -2]
            if not near:
                break
            copies = score[near[0]] < 0
            for i in near:
                if sizes[i] - done[i] <= window - filled and (copies or score[i] >= 0):
                    put(i)
            rest = next((i for i in near if done[i] < sizes[i] and (copies or score[i] >= 0)), None)
            if rest is not None and filled < window:
                put(rest)
                if done[rest] < sizes[rest]:
                    carried = rest
        sequence += 1


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, separator: int = 0) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a rank file that every executor can read. A document's ids are those of its text and
    then ``separator``; a null or empty text has the separator alone.
    Returns one row per piece: doc_id, start (the document's ids before it), length, ids_crc32, doc_tokens,
    sequence_id and offset in the sequence. Repeated rows are packed each on its own. Document frequencies for BM25
    are counted over all documents; their table is as large as the vocabulary.
    """
    ship_package(docs.sparkSession)

    def cut(batches):
        from pyspark import TaskContext
        encoder = load_encoder(tokenizer)
        counts = np.zeros(max(encoder.n_vocab, separator + 1), dtype=np.int64)
        sequence = TaskContext.get().partitionId() << 33
        for frame in batches:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                out = []
                for doc, text in zip(part["doc_id"], part["text"].fillna("")):
                    ids = np.array([*encoder.encode_ordinary(text), separator], dtype="<u4")
                    counts[np.unique(ids)] += 1
                    whole = len(ids) // window * window
                    for start in range(0, whole, window):
                        out.append((doc, start, window, zlib.crc32(ids[start:start + window].tobytes()), len(ids),
                                    sequence, 0, None, None))
                        sequence += 2
                    if whole < len(ids):
                        tail = ids[whole:]
                        out.append((doc, whole, len(tail), None, len(ids), None, None,
                                    tail.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes(), None))
                yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame([(None,) * 8 + (counts,)], columns=columns)

    schema = PIECES + ", tail binary, counts array<long>"
    columns = [c.split()[0] for c in schema.split(", ")]
    rows = stage(docs.select("doc_id", "text").mapInPandas(cut, schema), "packing")
    tails = rows.where("tail is not null")
    frequency = rows.where("counts is not null").select(F.posexplode("counts")).groupBy("pos").agg(
        F.sum("col").alias("n")).toPandas()
    n_docs = rows.where("counts is null and start + length = doc_tokens").count()
    idf = np.zeros(int(frequency["pos"].max()) + 1 if len(frequency) else 1, dtype=np.float32)
    idf[frequency["pos"]] = np.log(1 + (n_docs - frequency["n"] + 0.5) / (frequency["n"] + 0.5))
    kind = "<u2" if len(idf) <= 1 << 16 else "<u4"
    shards = max(1, -(-tails.count() // SHARD_ROWS))
    draws = np.random.default_rng(5).exponential(size=(HASHES, len(idf))).astype(np.float32)
    draws /= np.maximum(idf, np.float32(1e-9))
    if len(frequency):
        draws[:, frequency.loc[frequency["n"] < 2, "pos"]] = np.inf  # no other document has these terms

    def sign(batches):
        for frame in batches:
            yield frame.assign(hashes=[min_hashes(np.frombuffer(t, dtype=kind), draws) for t in frame["tail"]])

    def fill(batches):
        from pyspark import TaskContext
        frames = [frame for frame in batches if len(frame)]
        if not frames:
            return
        partition = pd.concat(frames, ignore_index=True)
        sequence = (TaskContext.get().partitionId() << 33) + 1
        for part in np.array_split(np.arange(len(partition)), max(1, round(len(partition) / SHARD_ROWS))):
            frame = partition.iloc[part]
            ids = [np.frombuffer(t, dtype=kind).astype("<u4") for t in frame["tail"]]
            docs_, starts, totals = (frame[c].to_numpy() for c in ("doc_id", "start", "doc_tokens"))
            pieces = pack_shard(ids, idf, window, pd.factorize(frame["doc_id"], use_na_sentinel=False)[0])
            yield pd.DataFrame(
                [(docs_[i], starts[i] + a, n, zlib.crc32(ids[i][a:a + n].tobytes()), totals[i], sequence + 2 * s, at)
                 for i, a, n, s, at in pieces], columns=columns[:7])
            sequence += 2 * (pieces[-1][3] + 1)

    fields = "doc_id long, start long, doc_tokens long, tail binary"
    signed = stage(tails.select("doc_id", "start", "doc_tokens", "tail").mapInPandas(sign, fields + ", hashes array<int>")
                   .withColumn("row", F.monotonically_increasing_id()), "packing")
    order = ["hashes", "doc_id", "start", "row"]
    packed = signed.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInPandas(fill, PIECES)
    return rows.where("sequence_id is not null").select(*columns[:7]).unionByName(packed)
