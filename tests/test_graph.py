from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.operators.graph import linked_components
from shelfline.plans import core
from shelfline.sources.csv_feed import read_feed_csv
from shelfline.schemas import FEED_COLUMNS


def test_long_chains_and_hubs_settle(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    hub = [(5, i) for i in range(10, 400)]
    odd = [(2, 2), (None, 3), (5, 10), (7000, 6999)]
    edges = spark.createDataFrame(chain + hub + odd, "a long, b long")
    found = {r.node: r.component for r in linked_components(edges, "a", "b").collect()}
    expected = {i: 1000 for i in range(1000, 1301)} | {5: 5} | {i: 5 for i in range(10, 400)}
    assert found == expected | {2: 2, 7000: 6999, 6999: 6999}
    assert linked_components(edges.limit(0), "a", "b").count() == 0


def test_review_lists_are_unpacked_to_the_length_of_their_ids(spark):
    listed = spark.createDataFrame(
        [(1, "P", "a,b,c,d", ["r1", None, "r3"], ["u1"], None, ["t"] * 9, ["c"] * 50), (2, "P", None, None, None, None, None, None)],
        "source_row_id long, product_id string, review_content_raw string, review_id array<string>, user_id array<string>,"
        " user_name array<string>, review_title array<string>, review_content array<string>",
    )
    rows = core._unpack(listed).orderBy("review_ordinal").collect()
    assert [(r.review_ordinal, r.review_id, r.user_id, r.review_title) for r in rows] == [(1, "r1", "u1", "t"), (3, "r3", None, "t")]


def test_csv_columns_beyond_the_first_file_are_kept(spark, scratch_dir):
    narrow = [c for c in FEED_COLUMNS if c != "product_link"]
    for name, columns in (("a.csv", narrow), ("b.csv", [*FEED_COLUMNS, "note"])):
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(",".join(columns) + "\n" + ",".join(f"{c} of {name}" for c in columns) + "\n")
    rows = read_feed_csv(spark, [scratch_dir]).rows.orderBy("feed_file")
    assert [r.product_link for r in rows.select(F.col("product_link")).collect()] == [None, "product_link of b.csv"]
