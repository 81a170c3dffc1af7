"""Quality rules whose cutoffs come with a guarantee on false rejections.

Fixed base rules reject texts that are very short or repeat themselves. Further
rules compare shares of a text (symbols, capitals, exclamation marks, repeated
lines and passages) with cutoffs chosen on labelled documents. For every stratum
and rule the cutoffs are tested from the most lenient one on: a cutoff holds if an
exact binomial test shows that it rejects at most its part of the allowed share of
good documents. Testing stops at the first cutoff that fails, which keeps the error
of the whole sequence at that of one test; the error is divided over all strata and
rules. So with probability ``1 - error``, no stratum loses more than ``max_rejected``
of its good documents. A stratum with too few labelled documents gets no cutoffs.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.llm.batches import limit_text_batches
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_capitals", "n_exclaims", "n_lines",
)

#: Shares that rules limit, as SQL over the counts; all are zero for a text without words.
SHARES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "exclaims": "n_exclaims / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
#: Cutoffs that are tested, from lenient to strict.
CUTOFFS = tuple(round(0.9 * 0.85**k, 4) for k in range(32))

MAX_REJECTED = 0.05
ERROR = 0.05
#: A rejected share of good documents weighs as much as this many times that share of bad ones.
GOOD_WEIGHT = 20
#: Strata whose cutoffs are sent to every task; with more, Spark joins them as it sees fit.
MAX_SENT_STRATA = 10_000


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words found twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k : k + n]
    ordered = np.sort(mixed)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = np.isin(mixed, again)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += hit
    edges[window:] -= hit
    return int((np.cumsum(edges)[:-1] > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; all are zero for null."""
    if not text:
        return (0,) * 8
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(raw) - len(raw.translate(None, CAPITALS)),
        text.count("!"),
        len(lines),
    )


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def share(name: str) -> Column:
    return F.expr(f"if(n_words = 0, 0D, {SHARES[name]})")


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` draws of probability ``p``."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    return min(1.0, math.fsum(map(math.exp, logs)))


def choose_cutoff(good: list[int], bad: list[int], allowed: float, error: float) -> float | None:
    """The most useful cutoff among those that pass the test, if any is useful.

    ``good[i]`` and ``bad[i]`` count labelled documents above exactly the last ``i`` cutoffs.
    """
    n, m, best, chosen = sum(good), sum(bad), 0.0, None
    for i, cutoff in enumerate(CUTOFFS):
        lost = sum(good[len(CUTOFFS) - i :])
        if lost > allowed * n or at_most(lost, n, allowed) > error:
            break
        use = sum(bad[len(CUTOFFS) - i :]) / max(1, m) - GOOD_WEIGHT * lost / n
        if use > best:
            best, chosen = use, cutoff
    return chosen


def fit_cutoffs(
    counted: DataFrame, stratum: str, good: str, max_rejected: float = MAX_REJECTED, error: float = ERROR
) -> DataFrame:
    """(stratum, and a cutoff or null for each share) from all labelled rows of ``counted``.

    ``counted`` has the counts of each labelled document, its stratum (null is one of
    its own) and ``good``, true or false; rows where ``good`` is null are left out.
    """
    above = [
        sum(((share(s) > c).cast("int") for c in CUTOFFS), F.lit(0)).alias(s) for s in SHARES
    ]
    rows = (
        counted.where(F.col(good).isNotNull() & ~base_failed())
        .select(F.col(stratum).alias("_stratum"), F.col(good).alias("_good"), *above)
        .unpivot(["_stratum", "_good"], list(SHARES), "rule", "above")
        .groupBy("_stratum", "_good", "rule", "above")
        .count()
    )
    # Fewer good documents than this cannot pass even when none of them is rejected.
    allowed = max_rejected / len(SHARES)
    least = math.log(error / len(SHARES)) / math.log1p(-allowed)
    enough = rows.where("_good and rule = 'symbols'").groupBy("_stratum").agg(F.sum("count").alias("n"))
    enough = enough.where(F.col("n") >= least).select(F.col("_stratum").alias("_s"))
    rows = rows.join(enough, F.col("_stratum").eqNullSafe(F.col("_s")), "left_semi")
    held: dict = defaultdict(lambda: [0] * (len(CUTOFFS) + 1))
    for r in rows.toLocalIterator():  # at most rules x cutoffs rows for each stratum that has enough
        held[r["_stratum"], r["rule"], r["_good"]][r["above"]] += r["count"]
    strata = {k[0] for k in held}
    tests = max(1, len(strata) * len(SHARES))
    cutoffs = [
        (s, *(choose_cutoff(held[s, rule, True], held[s, rule, False], allowed, error / tests) for rule in SHARES))
        for s in strata
    ]
    kind = counted.schema[stratum].dataType.simpleString()
    found = counted.sparkSession.createDataFrame(
        cutoffs, f"_stratum {kind}, " + ", ".join(f"cut_{s} double" for s in SHARES)
    )
    # Sent to every task, so that texts are not dealt out by stratum.
    return F.broadcast(found) if len(cutoffs) <= MAX_SENT_STRATA else found


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``."""
    fails = F.lit(False)
    for s in SHARES:
        fails = fails | F.coalesce(share(s) > F.col(f"cut_{s}"), F.lit(False))
    judged = counted.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return judged.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~fails}).drop(*cutoffs.columns)


def count_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, lang and the counts) of all documents, stored."""
    limit_text_batches(docs.sparkSession)
    counted = docs.select("doc_id", "lang", text_counts("text").alias("c")).select("doc_id", "lang", "c.*")
    return stored(counted, "text-counts")


def fit_on_labels(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs by language from ``labels`` (doc_id, quality 0 or 1)."""
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg((F.min("quality") == 1).alias("good"))
    return fit_cutoffs(counted.join(marks, F.col("doc_id") == F.col("_id")), "lang", "good")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs learned from the labelled ones."""
    counted = count_documents(read_table(spark, source_dir, "documents"))
    cutoffs = fit_on_labels(counted, read_table(spark, source_dir, "labels"))
    return judge(counted, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    cutoffs = fit_on_labels(count_documents(docs), labels)
    counted = docs.withColumn("_counts", text_counts("text")).select(
        F.struct(*docs.columns).alias("_row"), F.col("lang").alias("_lang"), "_counts.*"
    )
    return judge(counted, cutoffs, "_lang").where("kept").select("_row.*")
