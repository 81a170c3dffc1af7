"""Joins by row number that leave wide rows where they are."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from test_plans import plan_text

from shelfline.operators.keys import with_mark, with_offsets
from shelfline.plans import core
from shelfline.plans.staging import staging_from_tables

NUMBERS = [*range(250, 600, 3), 0, -1, -700, 1 << 40, (1 << 40) + 1]


def test_each_row_meets_its_own_offset(spark):
    values = {n: random.Random(n).randrange(1 << 30) for n in NUMBERS}
    rows = spark.createDataFrame([(n, str(n)) for n in [*NUMBERS, 251, 10_000]], "number long, text string")
    offsets = spark.createDataFrame(list(values.items()), "number long, start long")
    got = with_offsets(rows, offsets, "number", "start").collect()
    assert sorted(map(tuple, got)) == sorted((n, str(n), v) for n, v in values.items())


def test_rows_are_marked_by_number(spark):
    rows = spark.createDataFrame([(n,) for n in [*NUMBERS, 251, 10_000]], "number long")
    marked = spark.createDataFrame([(n,) for n in NUMBERS[::2]], "number long")
    got = {r.number: r.there for r in with_mark(rows, marked, "number", "there").collect()}
    assert got == {n: n in NUMBERS[::2] for n in [*NUMBERS, 251, 10_000]}


@pytest.mark.parametrize("build", [core.build_fact_review, core.pick_dim_product])
def test_lines_are_not_shuffled_for_core_tables(spark, little_room, build):
    plan = plan_text(build(staging_from_tables(spark, data_dir("sf0.01"))))
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_products_are_picked_as_they_are_built(spark):
    staging = staging_from_tables(spark, data_dir("sf0.001"))
    picked, built = core.pick_dim_product(staging), core.build_dim_product(staging)
    assert picked.columns == built.columns
    assert sorted(map(repr, picked.collect())) == sorted(map(repr, built.collect()))
