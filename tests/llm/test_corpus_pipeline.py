"""The whole corpus pipeline on the smallest tables: each stage works on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir
from pyspark.sql import functions as F

from shelfline.llm import decontamination
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table


def test_stages_follow_each_other(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, kept, left = docs.columns, [docs.count()], docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, folder), "stage-result")
        assert left.columns == columns, name
        assert left.join(docs, "doc_id", "left_anti").isEmpty() and left.count() == left.select("doc_id").distinct().count()
        kept.append(left.count())
    assert sorted(kept, reverse=True) == kept and kept[0] > kept[-1] > kept[0] // 3
    assert decontamination.contaminated(left, read_table(spark, folder, "benchmark")).isEmpty()

    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.select("doc_id").distinct().count() == kept[-1]
    # Sequences are filled from their start without gaps.
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("sum"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("sum != end OR end > 4096").isEmpty()
