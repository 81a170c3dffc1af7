"""Expected quality grade by ordinal regression on hashed text.

Grades are ordered, so one set of word weights gives a text's place on a single scale,
and ordered thresholds cut that scale into grades (a cumulative-link model). It yields
the expected grade and the probability of at least a wanted grade, by which texts are
selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashed_text import Featurizer, Rows, labelled_sample, minimize
from shelfline.sources.tables import read_table

STEPS = 150
#: Texts are selected that reach this grade with at least this probability.
WANTED_GRADE = 1
MIN_PROBABILITY = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _values(counts: np.ndarray, n: int) -> np.ndarray:
    """Share of a feature among the words, dampened so that rare words still count."""
    return np.sqrt(counts / max(1, n))


def _thresholds(free: np.ndarray) -> np.ndarray:
    """Ordered thresholds: the first, then positive steps."""
    return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def fit_grades(data: list[tuple], grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all buckets and ``n_grades - 1`` ordered thresholds."""
    x = Rows([d[0] for d in data], [_values(d[1], d[2]) for d in data])
    n, y = len(x.used), grades.astype(int)

    def gradient(w: np.ndarray) -> np.ndarray:
        cuts = _thresholds(w[n:])
        place = x.sums(w[:n])
        below = np.column_stack([np.zeros(len(y)), _sigmoid(cuts[None, :] - place[:, None]), np.ones(len(y))])
        upper, lower = below[np.arange(len(y)), y + 1], below[np.arange(len(y)), y]
        p = np.maximum(upper - lower, 1e-9)
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, y + 1, -upper * (1 - upper) / p)
        np.add.at(by_cut, y, lower * (1 - lower) / p)
        by_cut = by_cut[1:-1]
        # A step moves its own threshold and all above it.
        free = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(w[n + 1 :])])
        return np.concatenate([x.spread(1 - upper - lower) + 0.05 * w[:n], free])

    w = minimize(gradient, np.concatenate([np.zeros(n), [-1.0], np.zeros(n_grades - 2)]), STEPS, 0.05)
    return x.whole(w[:n]), _thresholds(w[n:])


def grade_texts(docs: DataFrame, weights: np.ndarray, cuts: np.ndarray, wanted: int = WANTED_GRADE) -> DataFrame:
    """(doc_id, expected_grade, p_wanted): null and empty texts are graded as a text without words."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)  # an array of fixed size

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for batch in batches:
            place = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text").to_pylist()):
                buckets, counts, n = featurize(text)
                place[i] = np.dot(sent.value[buckets], _values(counts, n))
            above = 1 - _sigmoid(cuts[None, :] - place[:, None])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(np.ascontiguousarray(above[:, wanted - 1]))],
                names=["doc_id", "expected_grade", "p_wanted"],
            )

    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    return chosen.mapInArrow(grade, "doc_id long, expected_grade double, p_wanted double")


def graded_documents(docs: DataFrame, ratings: DataFrame, n_grades: int) -> DataFrame:
    """(doc_id, expected_grade, p_wanted, kept) for every document.

    ``ratings`` holds (doc_id, grade) with grades from 0 to ``n_grades - 1``; rows
    without a grade are left out. Without any ratings all documents get the same grade
    and are kept.
    """
    data, marks = labelled_sample(docs, ratings.select("doc_id", "grade"))
    weights, cuts = fit_grades(data, np.array(marks, int).reshape(-1), n_grades)
    return grade_texts(docs, weights, cuts).withColumn("kept", F.col("p_wanted") >= MIN_PROBABILITY)


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade of every document: 0 for poor texts, 1 for well-formed toxic ones, 2 for good ones."""
    labels = read_table(spark, source_dir, "labels")
    grade = F.expr("if(min(quality) = 0, 0, if(max(toxic) = 1, 1, 2))")
    ratings = labels.dropna().groupBy("doc_id").agg(grade.alias("grade"))
    return graded_documents(read_table(spark, source_dir, "documents"), ratings, n_grades=3)
