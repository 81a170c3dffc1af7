"""Erasing reviewers; all people and reviews are made up for the test."""

from __future__ import annotations

import os

from edge_feed import edge_feed, edge_rows

from shelfline.operators.store import Warehouse
from shelfline.plans import changes, erasure
from shelfline.plans.review_texts import CORPUS, build_review_corpus
from shelfline.plans.staging import stage_listing_lines


def test_ids_beside_a_reviewer_go_everywhere(spark):
    own = edge_rows()[:5]
    lists = [("u1, uZ ,u3", "r1,r2,r3"), ("u4", "x, r2"), ("u5,u6", "r5"), (None, None), ("uZ", None)]
    for row, (users, reviews) in zip(own, lists):
        row.update(user_id=users, review_id=reviews, user_name="N", review_title="T", review_content="C")
    staging = stage_listing_lines(edge_feed(spark, own))
    people = spark.createDataFrame([("uZ",), ("nobody",), (None,)], "user_id string")
    erased = erasure.erase_from_staging(staging, people)
    assert erased.columns == staging.columns
    got = [tuple(r) for r in erased.orderBy("source_row_id").select("user_id", "review_id", "user_name").collect()]
    assert got == [("u1,,u3", "r1,,r3", None), ("u4", "x,", None), ("u5,u6", "r5", "N"), (None, None, "N"), ("", None, None)]


def test_no_stored_file_holds_an_erased_id(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    changes.refresh(spark, edge_feed(spark), wh)
    texts = wh.write(build_review_corpus(wh.table(changes.STAGING)), CORPUS, "texts")
    wh.publish(CORPUS, texts, "texts")
    products = sorted(map(repr, wh.table("dim_product").collect()))
    people = spark.createDataFrame([("u1",)], "user_id string")
    assert erasure.erase_reviewers(wh, people) == []
    assert sorted(map(repr, wh.table("dim_product").collect())) == products
    facts = wh.table("fact_review").orderBy("review_sk").collect()
    assert [r.review_sk for r in facts] == list(range(1, len(facts) + 1))
    # u1 wrote r1 and r6; r1 also stands in a line without u1.
    assert [r.review_id for r in facts] == ["r2", "r2", "r3", "r5", "r7", "r8", "r9"]
    for table in ("stage_listing_feed", "fact_review"):
        stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/tables/{table}")
        assert stored.where("concat(',', user_id, ',') LIKE '%,u1,%'").isEmpty()
    corpus = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/tables/{CORPUS}")
    assert sorted(r.review_id for r in corpus.collect()) == ["r2", "r3", "r5", "r7", "r8", "r9"]
    copies = spark.read.option("recursiveFileLookup", "true").text(f"{wh.root}/tables/staging_csv")
    assert copies.count() and copies.where("value RLIKE '\\\\bu1\\\\b'").isEmpty()
