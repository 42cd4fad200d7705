"""Personal data in texts: fixed patterns, and a conditional random field over word shapes that adds what they miss.

The field is a linear chain over runs of neighbouring words that hold a digit
or an at sign; other words cannot be part of an address or number. It is
trained on a small labelled table with forms that the patterns miss, such as
phone numbers without a country code, and with access keys and passwords, and
decoded by Viterbi in NumPy batches.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.session import ship_package

KINDS = ("email", "ip", "card", "phone")
FEATURES = 1 << 13
LABELS = (*KINDS, "secret")  # the field also finds access keys, tokens and passwords
TRAINING_TEXTS = 20_000
STEPS = 80

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, place in LABELS, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """All spans of the fixed patterns, by start and kind."""
    if not TRIGGER.search(text):
        return []
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring marked words as (start, end)."""
    runs: list[list[tuple[int, int]]] = []
    for m in MARKED.finditer(text):
        if runs and m.start() - runs[-1][-1][1] == 1:
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
    return runs


SHAPES = str.maketrans({**{c: "9" for c in "0123456789"}, **{chr(c): "a" for c in range(97, 123)},
                        **{chr(c): "A" for c in range(65, 91)}})


def word_features(word: str, before: str, after: str) -> list[int]:
    """Hashed features of a word: its shape, also with runs collapsed, its digits, and the neighbours' shapes.

    Digits as many as a card's also tell whether their check digit is right.
    """
    shape, left, right = (re.sub(r"([aA])\1+", r"\1", w.translate(SHAPES)) for w in (word, before, after))
    short = re.sub(r"(.)\1+", r"\1", shape)
    digits = "".join(c for c in word if c in "0123456789")
    check = passes_luhn(digits) if 14 <= len(digits) <= 19 else ""
    found = (f"s{shape}|{check}", f"c{short}|{check}", f"n{min(20, len(digits))}|{check}", f"l{short}|{left}", f"r{short}|{right}",
             f"e{shape[:1]}{shape[-1:]}", f"m{min(5, len(word) // 8)}{'9' in shape}{'a' in shape}{'A' in shape}{'@' in shape}")
    return [zlib.crc32(f.encode()) % FEATURES for f in found]


def chain_features(text: str, run: list[tuple[int, int]]) -> list[list[int]]:
    words = ["", *[text[a:b] for a, b in run], ""]
    return [word_features(words[i], words[i - 1], words[i + 1]) for i in range(1, len(words) - 1)]


@dataclass(frozen=True)
class ChainField:
    """A linear-chain conditional random field; label 0 is none, the others are LABELS."""

    words: np.ndarray  # features x labels
    steps: np.ndarray  # label x next label

    def decode(self, runs: list[list[list[int]]]) -> list[np.ndarray]:
        """The most probable labels of every run."""
        labels: list[np.ndarray] = [np.empty(0, int)] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for at in range(0, len(order), 512):
            some = order[at:at + 512]
            sizes = np.array([len(runs[i]) for i in some])
            score = np.zeros((len(some), sizes.max(), len(self.steps)))
            for row, i in enumerate(some):
                score[row, :sizes[row]] = self.words[np.array(runs[i])].sum(axis=1)
            best, back = score[:, 0], np.zeros(score.shape, dtype=np.int8)
            last = np.where((sizes == 1)[:, None], best, 0)
            for t in range(1, score.shape[1]):
                through = best[:, :, None] + self.steps[None]
                back[:, t] = through.argmax(axis=1)
                best = through.max(axis=1) + score[:, t]
                last = np.where((sizes == t + 1)[:, None], best, last)
            label = last.argmax(axis=1)
            path = np.zeros(score.shape[:2], dtype=int)
            for t in range(score.shape[1] - 1, -1, -1):
                inside = t < sizes
                path[inside, t] = label[inside]
                label = np.where(inside & (t > 0), back[np.arange(len(some)), t, label], label)
            for row, i in enumerate(some):
                labels[i] = path[row, :sizes[row]]
        return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit(runs: list[list[list[int]]], labels: list[list[int]]) -> ChainField:
    """Maximum likelihood with weight decay; gradients by the forward-backward recursion over padded runs."""
    n_labels = len(LABELS) + 1
    weights, moves = np.zeros((FEATURES, n_labels)), np.zeros((n_labels, n_labels))
    if not runs:
        weights[:, 0] = 1
        return ChainField(weights, moves)
    length, width = max(map(len, runs)), len(runs[0][0])
    x = np.zeros((len(runs), length, width), dtype=int)
    y = np.zeros((len(runs), length), dtype=int)
    sizes = np.array([len(r) for r in runs])
    for i, (run, label) in enumerate(zip(runs, labels)):
        x[i, :len(run)], y[i, :len(run)] = run, label
    inside = np.arange(length) < sizes[:, None]
    truth = np.eye(n_labels)[y] * inside[..., None]
    true_moves = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(STEPS):
        score = weights[x].sum(axis=2) * inside[..., None]
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            step = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t]
            ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = _log_sum(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        pair_sum = (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))
        error = (chance - truth).reshape(-1, n_labels)
        gradient = np.stack([np.bincount(x.ravel(), weights=np.repeat(error[:, k], width), minlength=FEATURES)
                             for k in range(n_labels)], axis=1) + 0.05 * weights
        for value, slope, square in ((weights, gradient, squares[0]), (moves, pair_sum - true_moves + 0.05 * moves, squares[1])):
            square += slope ** 2
            value -= 0.5 * slope / np.sqrt(square)
    return ChainField(weights, moves)


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> ChainField:
    """Fit on a small labelled table (text, spans of kind, start and end); of a larger one, ``most`` rows are used."""
    runs, labels = [], []
    for row in labelled.limit(most).collect():
        text, spans = row["text"] or "", row["spans"] or []
        for run in chains(text):
            runs.append(chain_features(text, run))
            labels.append([next((LABELS.index(s["kind"]) + 1 for s in spans if s["start"] < end and s["end"] > start), 0)
                           for start, end in run])
    return fit(runs, labels)


def added_spans(text: str, run: list[tuple[int, int]], labels: np.ndarray, base: list[Span]) -> list[Span]:
    """Neighbouring words of one kind as spans, without signs at their ends, where no pattern span overlaps."""
    spans, i = [], 0
    while i < len(run):
        j = i
        while j + 1 < len(run) and labels[j + 1] == labels[i]:
            j += 1
        if labels[i]:
            start, end = run[i][0], run[j][1]
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if start < end and not any(a < end and b > start for a, _, b in base):
                spans.append((start, int(labels[i]) - 1, end))
        i = j + 1
    return spans


def joined(spans: list[Span]) -> str:
    return ",".join(f"{LABELS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def find(docs: DataFrame, field: ChainField) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text); a null text counts as empty.

    Returns doc_id, the number of pattern spans of each kind, base_sha256 (of the pattern spans as text) and spans
    (these and those the field adds) as kind:start:end in code points, end exclusive.
    """
    ship_package(docs.sparkSession)
    names = [f"n_{k}" for k in KINDS]

    def read(batches):
        for frame in batches:
            texts = frame["text"].fillna("").tolist()
            base = [pattern_spans(t) for t in texts]
            runs = [(i, run) for i, t in enumerate(texts) if TRIGGER.search(t) for run in chains(t)]
            spans = [list(b) for b in base]
            for (i, run), labels in zip(runs, field.decode([chain_features(texts[i], run) for i, run in runs])):
                if labels.any():
                    spans[i] += added_spans(texts[i], run, labels, base[i])
            counts = {n: [sum(s[1] == k for s in b) for b in base] for k, n in enumerate(names)}
            yield pd.DataFrame({"doc_id": frame["doc_id"], **counts,
                                "base_sha256": [hashlib.sha256(joined(b).encode()).hexdigest() for b in base],
                                "spans": [joined(s) for s in spans]})

    return docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, " + "".join(f"{n} long, " for n in names) + "base_sha256 string, spans string")
