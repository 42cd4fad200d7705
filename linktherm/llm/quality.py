"""Quality grades by ordinal cumulative-link regression on hashed text features.

One weight per hashed feature is shared by all grades; ordered thresholds turn
a document's score into the probability of each grade. Features are the
distinct words (runs of letters) and the distinct runs of signs between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.llm.words import WordHasher, text_slices
from linktherm.session import ship_package

FEATURES = 1 << 18
TRAINING_DOCS = 8000
TELLING = 5.0  # standard errors by which a feature's count in some grade must differ from chance to get a weight
STEPS = 150
DECAY = 2e-4
KEEP_FROM = 0.5


class FeatureReader:
    """Hashed feature numbers of texts: letters and signs as separate vocabularies."""

    def __init__(self):
        letter = np.zeros(256, dtype=bool)
        letter[65:91] = letter[97:123] = letter[128:] = True
        self.letters, self.signs = WordHasher(), WordHasher()
        blank = self.letters.space
        self.letters.space = ~letter
        self.signs.space = letter | blank

    def read(self, column):
        """Yield (row number within the slice's texts, feature) pairs as two arrays, and the number of texts."""
        half = np.uint64(FEATURES // 2)
        for _, data, bounds in text_slices(column):
            found = []
            for part, hasher in enumerate((self.letters, self.signs)):
                words, ranges = hasher.words(data, bounds)
                text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(ranges))
                found.append(text * np.uint64(FEATURES) + words % half + np.uint64(part) * half)
            both = np.unique(np.concatenate(found))
            yield (both // np.uint64(FEATURES)).astype(np.int64), (both % np.uint64(FEATURES)).astype(np.int64), len(bounds) - 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); the score is the sum of the features' weights."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """The probabilities of grades above 0, 1, ... for ``n`` texts."""
        score = np.bincount(rows, weights=self.weights[features], minlength=n)
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def telling_features(rows: np.ndarray, features: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Which features are clearly more or less frequent in the documents of some grade than in all."""
    total = np.bincount(features, minlength=FEATURES)
    found = np.zeros(FEATURES, dtype=bool)
    for grade, share in enumerate(np.bincount(grades) / max(1, len(grades))):
        seen = np.bincount(features[grades[rows] == grade], minlength=FEATURES)
        found |= np.abs(seen - share * total) >= TELLING * np.sqrt(share * total + 1)
    return found


def fit(rows: np.ndarray, features: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with weight decay, by full-batch Adam. Grades are 0, 1, ..."""
    top = max(1, int(grades.max(initial=0)))
    use = telling_features(rows, features, grades)[features]
    rows, features = rows[use], features[use]
    n = len(grades)
    weights, thresholds = np.zeros(FEATURES), np.arange(top) - (top - 1) / 2
    moments = [np.zeros(FEATURES + top) for _ in range(2)]
    for step in range(1, STEPS + 1 if n else 1):
        score = np.bincount(rows, weights=weights[features], minlength=n)
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = _sigmoid(score - edge[grades]), _sigmoid(score - edge[grades + 1])
        chance = np.maximum(low - high, 1e-9)
        d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
        gradient = np.concatenate([
            np.bincount(features, weights=(d_high - d_low)[rows], minlength=FEATURES) / n + DECAY * weights,
            (np.bincount(grades, weights=d_low, minlength=top + 1)[1:]
             - np.bincount(grades, weights=d_high, minlength=top + 1)[:-1]) / n])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = 0.05 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:FEATURES]
        thresholds = np.maximum.accumulate(thresholds - move[FEATURES:])
    return OrdinalModel(weights.astype(np.float32), thresholds)


def train(docs: DataFrame, ratings: DataFrame, most: int = TRAINING_DOCS) -> OrdinalModel:
    """Fit on at most ``most`` rated documents, those first by the hash of their doc_id.

    ``ratings`` has doc_id and grade (0 is worst). Null grades and ids, and all but one rating of a document, are
    ignored. Without ratings every document gets the same probabilities.
    """
    ship_package(docs.sparkSession)
    rated = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64("doc_id")).limit(most))

    def read(batches):
        reader = FeatureReader()
        for batch in batches:
            grades, at = batch.column("grade").to_pylist(), 0
            for rows, features, n in reader.read(batch.column("text")):
                cuts = np.searchsorted(rows, np.arange(1, n))
                yield _batch(grades[at:at + n], np.split(features.astype(np.int32), cuts))
                at += n

    def _batch(grades, features):
        return pa.RecordBatch.from_arrays([pa.array(grades, pa.int32()), pa.array([f.tobytes() for f in features], pa.binary())],
                                          names=["grade", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select(F.col("grade").cast("int"), "text").mapInArrow(
        read, "grade int, features binary").toPandas()
    lists = [np.frombuffer(f, dtype=np.int32) for f in sample["features"]]
    features = np.concatenate(lists) if lists else np.empty(0, np.int32)
    return fit(np.repeat(np.arange(len(lists)), [len(f) for f in lists]).astype(np.int64), features.astype(np.int64),
               sample["grade"].to_numpy(dtype=np.int64))


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected_grade and p_top (probability of the highest grade) of every row. A null text counts as empty."""
    ship_package(docs.sparkSession)

    def score(batches):
        reader = FeatureReader()
        for batch in batches:
            above = [model.above(*found) for found in reader.read(batch.column("text"))]
            if above:
                above = np.concatenate(above)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                    names=["doc_id", "expected_grade", "p_top"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, expected_grade double, p_top double")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from labels of quality and toxicity: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        F.col("quality") == 1, 2).alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """doc_id, expected_grade and p_top of the documents whose chance of the top grade is ``keep_from`` or more."""
    return grade(docs, train(docs, ratings_from_labels(labels))).where(F.col("p_top") >= keep_from)


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose chance of the top grade is ``keep_from`` or more, with all columns."""
    model = train(docs, ratings_from_labels(labels))

    def select(batches):
        reader = FeatureReader()
        for batch in batches:
            above = [model.above(*found)[:, -1] for found in reader.read(batch.column("text"))]
            if above:
                yield batch.filter(pa.array(np.concatenate(above) >= keep_from))

    return docs.mapInArrow(select, docs.schema)
