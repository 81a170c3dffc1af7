from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.functions.numeric import exact_avg, rounded_ratio
from shelfline.operators.keys import dense_index

# (raw cell, money or percent, count, rating)
CASES = [
    ("₹1,099", 1099.0, 1099, None),
    ("  4.1  ", 4.1, 41, 4.1),
    ("-5", 5.0, 5, -5.0),
    ("Rs. 499", 0.499, 499, None),
    ("1.2.3", None, 123, None),
    ("1.234,56", 1.23456, 123456, None),
    ("1.2K", 1.2, 12, None),
    ("1e1", 11.0, 11, 10.0),
    ("4.5d", 4.5, 45, None),
    ("NaN", None, None, None),
    ("|", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    (".", None, None, None),
    (" 4.5　", 4.5, 45, 4.5),
    ("64 %", 64.0, 64, None),
]


def test_measure_parsers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    cell = tx.null_word_to_null("raw")
    got = df.select(
        "raw", tx.parse_money(cell).alias("m"), tx.parse_count(cell).alias("c"),
        tx.parse_rating(cell).alias("r"),
    ).collect()
    by_raw = {r.raw: (r.m, r.c, r.r) for r in got}
    for raw, money, count, rating in CASES:
        assert by_raw[raw] == (money, count, rating), raw


def test_null_words_and_trimming(spark):
    rows = [("NA",), (" NA",), ("\tx ",), ("null",), ("a b",)]
    out = spark.createDataFrame(rows, "v string").select(
        tx.strip_ws(tx.null_word_to_null("v")).alias("s")
    ).collect()
    assert [r.s for r in out] == [None, "NA", "x", None, "a b"]


def test_split_items_keeps_positions(spark):
    rows = [("a,,c",), ("",), (None,), ("x,",)]
    out = spark.createDataFrame(rows, "v string").select(tx.split_items("v", ",").alias("a")).collect()
    assert [r.a for r in out] == [["a", "", "c"], [], [], ["x", ""]]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (1.0,), (4.125,)], "x double")
    one = df.where("x = 1.005").agg(exact_avg("x", 2).alias("m")).collect()[0].m
    assert one == 1.01
    tie = spark.createDataFrame([(4.1,), (4.15,)], "x double").agg(exact_avg("x", 2).alias("m"))
    assert tie.collect()[0].m == 4.13
    neg = spark.createDataFrame([(-1.005,)], "x double").agg(exact_avg("x", 2).alias("m"))
    assert neg.collect()[0].m == -1.01
    odd = spark.createDataFrame(
        [("tiny", 0.0049999996), ("huge", 1e33), ("huge", 3e33), ("mixed", 1e12), ("mixed", 1.0), ("least", 1e-300),
         ("endless", float("inf")), ("big", 123456789.125), ("none", None)], "k string, x double")
    means = dict(map(tuple, odd.groupBy("k").agg(exact_avg("x", 2)).collect()))
    assert means == {"tiny": 0.0, "huge": 2e33, "mixed": 500000000000.5, "least": 0.0, "endless": float("inf"),
                     "big": 123456789.13, "none": None}
    ratio = spark.range(1).select(rounded_ratio(F.lit(1), F.lit(201), 2).alias("r"))
    assert ratio.collect()[0].r == 0.0


@settings(max_examples=5, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(0, 50), st.integers(1, 4)), min_size=1, max_size=60, unique=True),
    parts=st.integers(1, 7),
)
def test_dense_index_is_one_to_n_in_order(spark, keys, parts):
    df = spark.createDataFrame(keys, "a long, b int").repartition(parts)
    got = dense_index(df, ["a", "b"], "k", partitions=parts).collect()
    ranked = sorted((r.a, r.b) for r in got)
    by_key = {(r.a, r.b): r.k for r in got}
    assert [by_key[k] for k in ranked] == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("text,words", [("a  b　c", 3), ("", 0), (None, 0), (" x ", 1)])
def test_word_count(spark, text, words):
    got = spark.createDataFrame([(text,)], "t string").select(tx.word_count("t").alias("n")).collect()
    assert got[0].n == words


# Plain-Python statements of the cleaning rules, for comparison on random cells.
def _py_money(cell):
    if cell is None or cell in tx.NULL_WORDS:
        return None
    kept = "".join(ch for ch in cell if ch.isascii() and (ch.isdigit() or ch == "."))
    if not kept or kept.count(".") > 1 or kept == ".":
        return None
    return float(kept)


def _py_count(cell):
    if cell is None or cell in tx.NULL_WORDS:
        return None
    kept = "".join(ch for ch in cell if ch.isascii() and ch.isdigit())
    return int(kept) if kept else None


def _py_rating(cell):
    import re

    if cell is None or cell in tx.NULL_WORDS:
        return None
    body = cell.strip(tx.WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", body):
        return None
    return float(body)


CELL_ALPHABET = st.sampled_from(list("0123456789.,-+eE% ₹Rs|aN\t 　"))


@settings(max_examples=10, deadline=None)
@given(cells=st.lists(st.one_of(st.none(), st.text(CELL_ALPHABET, max_size=8),
                                st.sampled_from(tx.NULL_WORDS)), min_size=1, max_size=40))
def test_parsers_match_plain_python_rules(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, raw string")
    cell = tx.null_word_to_null("raw")
    got = df.select(
        "i", tx.parse_money(cell).alias("m"), tx.parse_count(cell).alias("c"),
        tx.parse_rating(cell).alias("r"),
    ).collect()
    for row in got:
        raw = cells[row.i]
        assert row.m == _py_money(raw), raw
        assert row.c == _py_count(raw), raw
        assert row.r == _py_rating(raw), raw
