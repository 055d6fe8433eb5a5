"""Text quality grades by cumulative-link regression on hashed text features.

Graded ratings are ordered, so one set of weights scores a text and ordered
thresholds cut the score into grades: ``P(grade <= g) = sigmoid(threshold[g] -
score)``.  The model is fitted on a bounded sample of rated documents and then
gives every document its expected grade and the probability of the top grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices

FEATURES = 1 << 18
SAMPLE_DOCUMENTS = 12_000
STEPS = 200
RATE = 0.05
PENALTY = 1e-4
SPARSITY = 5e-4
LEAST_DOCUMENTS = 5
KEEP_PROBABILITY = 0.5
_MARKS = ".,;:!?\"'()[]{}<>|*#$%&/\\-_+=~^`@"


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > g) for each text (rows) and threshold g (columns)."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features: lower-cased words, endings in marks, capitals, and how much repeats."""
    tokens = (text or "").split()
    words = [token.strip(_MARKS) for token in tokens]
    found = {word.lower() for word in words}
    found.update("\x01" + token[-2:] for token in set(tokens) if not token[-2:].isalnum())
    capitals = sum(map(str.isupper, words))
    again = sum(a == b for a, b in zip(tokens, tokens[1:]))
    for name, count in (("caps", capitals), ("again", again), ("distinct", len(set(tokens)))):
        found.add(f"\x02{name}{(10 * count) // max(len(tokens), 1)}")
    return np.fromiter((crc32(f.encode()) for f in found), np.uint32, len(found)) % FEATURES


def fit_grades(features: list[np.ndarray], grades: np.ndarray) -> GradeModel:
    """Weights and thresholds by full-batch Adam steps on the penalized likelihood; grades count from 0.

    Features of fewer than ``LEAST_DOCUMENTS`` texts get no weight, and the
    absolute penalty keeps chance features near zero.
    """
    top = int(grades.max())
    size = np.array([len(f) for f in features])
    column = np.concatenate(features).astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    starts = np.cumsum(size) - size
    common = np.bincount(column, minlength=FEATURES) >= LEAST_DOCUMENTS
    share = np.clip([(grades <= g).mean() for g in range(top)], 1e-3, 1 - 1e-3)
    first = np.log(share / (1 - share))
    # Thresholds stay ordered: the first is free, the others add the exponential of a free gap.
    free = np.r_[np.zeros(FEATURES), first[:1], np.log(np.maximum(np.diff(first), 1e-3))]
    mean, square = np.zeros_like(free), np.zeros_like(free)
    index = np.arange(len(grades))
    for step in range(1, STEPS + 1):
        weights, gaps = free[:FEATURES], np.exp(free[FEATURES + 1:])
        cuts = np.r_[free[FEATURES], free[FEATURES] + np.cumsum(gaps)]
        score = np.add.reduceat(weights[column], starts)
        below = np.c_[np.zeros(len(grades)), _sigmoid(cuts - score[:, None]), np.ones(len(grades))]
        upper, lower = below[index, grades + 1], below[index, grades]
        chance = np.maximum(upper - lower, 1e-9)
        at_upper, at_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (at_upper - at_lower) / len(grades)
        by_cut = np.array([at_lower[grades == g + 1].sum() - at_upper[grades == g].sum() for g in range(top)])
        by_cut /= len(grades)
        by_weight = np.bincount(column, by_score[row], FEATURES) + PENALTY * weights + SPARSITY * np.sign(weights)
        gradient = np.r_[by_weight * common, by_cut.sum(),
                         [by_cut[g + 1:].sum() * gaps[g] for g in range(top - 1)]]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        free = free - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    cuts = np.r_[free[FEATURES], free[FEATURES] + np.cumsum(np.exp(free[FEATURES + 1:]))]
    return GradeModel(free[:FEATURES].astype(np.float32), cuts)


def learn_grades(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 grade_column: str = "grade", sample: int = SAMPLE_DOCUMENTS) -> GradeModel | None:
    """Fits grades on at most ``sample`` rated documents, chosen by a hash of their id.

    Rows without a grade, and ratings of unknown documents, are left out.
    Returns None unless at least two grades occur.
    """
    chosen = ratings.where(F.col(grade_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(grade_column).cast("int").alias("_grade")
    ).orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rated = docs.join(F.broadcast(chosen), docs[id_column] == F.col("_id")).select(
        "_grade", F.col(text_column).alias("_text"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            found = [text_features(text).view(np.int32) for text in part.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("_grade"), pa.array(found, pa.list_(pa.int32()))],
                                             names=["grade", "features"])

    table = rated.mapInArrow(features, "grade int, features array<int>").toArrow()
    grades = np.array(table.column("grade").to_pylist(), dtype=np.int64)
    if len(set(grades.tolist())) < 2:
        return None
    return fit_grades([np.asarray(row.values) for row in table.column("features")], grades - grades.min())


def grade_documents(docs: DataFrame, model: GradeModel | None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, ``expected_grade``, ``top_probability``) of every row of ``docs``.

    Grades count from 0.  Null and empty texts are graded like any other, from
    the features they lack; without a model both results are null.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("top_probability", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for part in text_slices(batches, "_text"):
            if fitted is None:
                results = [pa.nulls(part.num_rows, pa.float64())] * 2
            else:
                scores = [fitted.weights[text_features(text)].sum() for text in part.column("_text").to_pylist()]
                tails = fitted.tails(np.array(scores, dtype=np.float64))
                results = [pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])]
            yield pa.RecordBatch.from_arrays([part.column(0), *results], names=schema.names)

    return docs.select(id_column, F.col(text_column).alias("_text")).mapInArrow(grade, schema)


def run_grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grades every document: 0 toxic, 1 poor, 2 good; ``keep`` selects the likely good ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
    graded = grade_documents(docs, learn_grades(docs, ratings))
    return graded.withColumn("keep", F.coalesce(F.col("top_probability") >= KEEP_PROBABILITY, F.lit(True)))
