"""Hashed word features of texts, and the labelled sample that models are fitted on.

Each distinct word of a text gives three features: the word in lower case, its first
five letters (inflected forms share them) and its shape (``Aa,`` or ``A!!``). They are
hashed into a fixed number of buckets, so a model is a plain array of weights and no
vocabulary is collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
#: Labelled documents that a model is fitted on, at most; chosen by a hash of their ids.
SAMPLE_ROWS = 6000
REMEMBERED_WORDS = 600_000

_LETTERS = re.compile(r"[^\W\d_]+")
_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "a"), (re.compile(r"\d+"), "0"))


def _features(word: str) -> tuple[int, int, int]:
    core = "".join(_LETTERS.findall(word.lower())) or word
    shape = word[:40]
    for pattern, by in _SHAPES:
        shape = pattern.sub(by, shape)
    return tuple(crc32(x.encode()) % BUCKETS for x in ("w " + core, "p " + core[:5], "s " + shape))


class Featurizer:
    """Turns texts into (buckets, counts, words in the text); remembers words."""

    def __init__(self):
        self.index: dict[str, int] = {}
        self.rows = np.zeros((1024, 3), np.int32)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
        words = (text or "").split()
        if len(self.index) > REMEMBERED_WORDS:
            self.index.clear()
        index = self.index
        for w in set(words).difference(index):
            k = index[w] = len(index)
            if k == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[k] = _features(w)
        seen, counts = np.unique(np.fromiter(map(index.__getitem__, words), np.int64, len(words)), return_counts=True)
        return self.rows[seen].ravel(), np.repeat(counts, 3), len(words)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list, list[tuple]]:
    """Texts' features and label rows of at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and label columns without nulls. Only features of the
    sample reach the driver, about 5 kB for a document of average length.
    """
    names = [c for c in labels.columns if c != "doc_id"]
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurize = Featurizer()
        for batch in batches:
            found = [featurize(t) for t in batch.column("text").to_pylist()]
            columns = [
                batch.column("doc_id"),
                pa.array([b.tobytes() for b, _, _ in found], pa.binary()),
                pa.array([c.astype(np.int32).tobytes() for _, c, _ in found], pa.binary()),
                pa.array([n for _, _, n in found], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(batch.column(c).cast(pa.int64()) for c in names)],
                names=["doc_id", "buckets", "counts", "n", *names],
            )

    kinds = ", ".join(f"{c} long" for c in names)
    table = texts.select("doc_id", "text", *names).mapInArrow(
        features, f"doc_id long, buckets binary, counts binary, n long, {kinds}"
    )
    # In a fixed order, so that a run again gives the same model.
    held = sorted(table.collect(), key=lambda r: (r["doc_id"], bytes(r["buckets"])))
    data = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.int32), r["n"]) for r in held]
    return data, [tuple(r[c] for c in names) for r in held]


class Rows:
    """Sparse rows for fitting: sums of weights over each row, and of row values over each bucket."""

    def __init__(self, buckets: Iterable[np.ndarray], values: Iterable[np.ndarray], min_rows: int = 5):
        buckets, values = list(buckets), list(values)
        self.n = len(buckets)
        self.row = np.repeat(np.arange(self.n), [len(b) for b in buckets])
        self.value = np.concatenate([*values, np.zeros(0)]).astype(np.float64)
        at = np.concatenate([*buckets, np.zeros(0, np.int32)])
        self.used, self.column = np.unique(at, return_inverse=True)
        # Buckets of a few rows say nothing about others.
        self.keep(np.bincount(self.column, minlength=len(self.used)) >= min_rows)

    def keep(self, columns: np.ndarray) -> None:
        """Leave out all columns but these."""
        entries = columns[self.column]
        self.row, self.value = self.row[entries], self.value[entries]
        self.column = (np.cumsum(columns) - 1)[self.column[entries]] if len(columns) else self.column
        self.used = self.used[columns]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.n)

    def spread(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, rows[self.row] * self.value, len(self.used))

    def whole(self, weights: np.ndarray) -> np.ndarray:
        """Weights of the used columns as an array over all buckets."""
        out = np.zeros(BUCKETS, np.float32)
        out[self.used] = weights
        return out


def minimize(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on the whole sample."""
    x, m, v = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        x = x - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x
