"""The profile of raw feed cells, on made-up cells."""

from __future__ import annotations

from shelfline.functions.text import WHITESPACE
from shelfline.plans.feed_audit import build_raw_profile
from shelfline.schemas import FEED_COLUMNS


def test_long_cells_are_told_apart_without_shuffling_them(spark):
    long = "word " * 500
    padded = [f"{c}x" for c in WHITESPACE] + [f"x{c}" for c in WHITESPACE]
    cells = [None, "", "NA", WHITESPACE, f"{long}a", f"{long}b", f"{long}a", *padded, "a b", "é" * 63, "é" * 64]
    rows = [(c, *["same"] * (len(FEED_COLUMNS) - 1)) for c in cells]
    profile = build_raw_profile(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS)))
    found = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert found[FEED_COLUMNS[0]] == (len(cells), 1, 2, 1, len(padded), len(long) + 1, len(set(cells)) - 1)
    assert found[FEED_COLUMNS[1]] == (len(cells), 0, 0, 0, 0, 4, 1)
    assert "sha2(" in profile._jdf.queryExecution().executedPlan().toString()
