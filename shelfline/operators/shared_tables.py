"""Intermediate tables in the cluster's shared folder.

A step whose result is read more than once, or that must not be recomputed
after an executor is lost, is written once as Parquet into a fresh folder under
``spark.checkpoint.dir`` and read back from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder that no earlier or parallel run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and read back from a shared Parquet table."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
