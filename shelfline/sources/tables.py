"""Readers for the landed input tables.

Each input is one Parquet table in a folder: ``listing_feed`` (one row per
landed CSV line), ``partner_feed`` (the same of a second shop), ``feed_manifest``
(one row per announced file) and ``analyst_requests`` (logged ad-hoc SQL). Only the columns a plan uses are
read, and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def listing_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listing_feed")


def partner_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing lines of a second shop, with the columns of ``listing_feed``."""
    return read_table(spark, source_dir, "partner_feed")


def feed_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feed_manifest")


def analyst_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "analyst_requests")
