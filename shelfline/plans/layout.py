"""Physical layout of the review fact for joins by product and lookups by review.

The fact is stored bucketed by ``product_id`` into a fixed number of buckets
and sorted by ``review_id`` inside each bucket. Spark then joins or groups
the stored fact on ``product_id`` without a shuffle. A lookup by ``review_id``
reads few row groups: sorted statistics rule out most of them, and Bloom filters
those whose range covers the id but which do not hold it, as in every other bucket.
Pick the bucket count so that one bucket file stays near a few hundred MB.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans import core, jobs
from shelfline.plans.staging import staging_from_tables
from shelfline.schemas import FACT_REVIEW_COLUMNS

DEFAULT_BUCKETS = 64
KEYED_TABLE = "fact_review_keyed"
# Rows of one line repeat its review text, but lie apart in this order: a large dictionary holds each text once.
TEXT_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(16 * 2**20)}
# Parquet picks a filter's size by the number of ids that it meets.
BLOOM_OPTIONS = {"parquet.bloom.filter.enabled#review_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def write_keyed_fact(
    spark: SparkSession, fact: DataFrame, path: str, table: str = KEYED_TABLE, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Store ``fact`` as a bucketed, sorted table at a new ``path`` and read it back.

    Rewriting points the catalog entry at the new folder; the previous
    folder is left as it was.
    """
    # Tasks take ranges of (bucket, review_id): a large bucket becomes several files in order.
    bucket = F.pmod(F.hash("product_id"), F.lit(buckets))
    (
        fact.repartitionByRange(bucket, "review_id").write.bucketBy(buckets, "product_id")
        .sortBy("review_id")
        .options(**BLOOM_OPTIONS, **TEXT_OPTIONS)
        .option("path", path)
        .mode("overwrite")
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)


def fact_review_keyed_layout(spark: SparkSession, source_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    wh = jobs.warehouse_for(spark, source_dir)
    fact = core.build_fact_review(staging_from_tables(spark, source_dir))
    path = wh.new_location(KEYED_TABLE, uuid.uuid4().hex[:8])
    stored = write_keyed_fact(spark, fact, path, buckets=buckets)
    return stored.select(*FACT_REVIEW_COLUMNS)
