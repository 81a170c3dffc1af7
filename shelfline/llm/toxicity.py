"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after another; each model sees the hashed words of a text
and the probabilities of all categories before its own. Probabilities of the training
rows come from models fitted without them, so later models learn how far the earlier
ones can be trusted on new texts, not on texts they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashed_text import SAMPLE_ROWS, Featurizer, Rows, labelled_sample, minimize
from shelfline.sources.tables import read_table

#: Categories within toxic texts, by words that tell them apart in labelled ones.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "loser", "clown", "stupid"),
    "contempt": ("worthless", "pathetic", "scum", "trash", "disgusting"),
}
FOLDS = 4
STEPS = 60


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(rows: list[np.ndarray], earlier: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all buckets, and of the intercept and the earlier categories' log-odds."""
    x = Rows(rows, [np.ones(len(r)) for r in rows])
    # Words are scaled by how much more often they occur in one class than in the other.
    yes, no = x.spread(y) + 0.5, x.spread(1 - y) + 0.5
    scale = np.log(yes / (y.sum() + 1)) - np.log(no / ((1 - y).sum() + 1))
    telling = np.abs(scale) > 0.7
    x.keep(telling)
    scale = scale[telling]
    n, extra = len(x.used), np.column_stack([np.ones(len(y)), earlier])
    weight = np.where(y == 1, (len(y) + 1) / (2 * y.sum() + 1), (len(y) + 1) / (2 * (1 - y).sum() + 1))

    def gradient(w: np.ndarray) -> np.ndarray:
        off = weight * (_sigmoid(x.sums(scale * w[:n]) + extra @ w[n:]) - y)
        return np.concatenate([scale * x.spread(off) + 0.3 * w[:n], extra.T @ off + 0.01 * w[n:]])

    w = minimize(gradient, np.zeros(n + extra.shape[1]), STEPS, 0.05)
    return x.whole(scale * w[:n]), w[n:]


def score(model: tuple[np.ndarray, np.ndarray], buckets: np.ndarray, earlier: list[float]) -> float:
    words, rest = model
    return float(_sigmoid(words[buckets].sum() + rest[0] + np.dot(rest[1:], _logit(np.array(earlier)))))


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """A model for each column of ``labels`` (0 or 1), in order."""
    fold = np.arange(len(rows)) % FOLDS
    earlier, chain = np.zeros((len(rows), 0)), []
    for y in labels.T.astype(float):
        chain.append(fit_linear(rows, earlier, y))
        held_out = np.zeros(len(rows))
        for k in range(FOLDS):
            train = np.flatnonzero(fold != k)
            model = fit_linear([rows[i] for i in train], earlier[train], y[train])
            for i in np.flatnonzero(fold == k):
                held_out[i] = _logit(np.array(score(model, rows[i], _sigmoid(earlier[i]))))
        earlier = np.column_stack([earlier, held_out])
    return chain


def predict_chain(docs: DataFrame, chain: list, categories: list[str]) -> DataFrame:
    """(doc_id, a probability for each category); a null or empty text gets those of a text without words."""
    sent = docs.sparkSession.sparkContext.broadcast(chain)  # one array of fixed size for each category

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                buckets, earlier = featurize(text)[0], []
                for model in sent.value:
                    earlier.append(score(model, buckets, earlier))
                found.append(earlier)
            columns = [pa.array(c, pa.float64()) for c in zip(*found)] or [pa.array([], pa.float64())] * len(categories)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *categories])

    kinds = ", ".join(f"{c} double" for c in categories)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, f"doc_id long, {kinds}")


def category_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, toxic and each category) of at most ``rows`` labelled documents.

    A toxic document belongs to a category if it uses one of the category's words.
    """
    marks = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.lower("text").alias("_t")).join(F.broadcast(marks), "doc_id")
    named = [
        ((F.col("toxic") == 1) & F.coalesce(F.col("_t").rlike(rf"\b({'|'.join(words)})\b"), F.lit(False)))
        .cast("int").alias(name)
        for name, words in CATEGORY_WORDS.items()
    ]
    return texts.select("doc_id", "toxic", *named)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, toxic, insult, contempt, is_toxic) for every document.

    Without labelled documents of both kinds nothing can be learned, and all
    probabilities are near those of the labels there are. Without any labels they are
    0.5, and no document counts as toxic.
    """
    categories = ["toxic", *CATEGORY_WORDS]
    data, marks = labelled_sample(docs, category_labels(docs, labels))
    chain = fit_chain([d[0] for d in data], np.array(marks, float).reshape(-1, len(categories)))
    return predict_chain(docs, chain, categories).withColumn("is_toxic", F.col("toxic") > 0.5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
