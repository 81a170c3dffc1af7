"""Loading the staging table into an external relational database over JDBC.

The target database keeps its own copy of staging for tools that read SQL
directly. Spark's JDBC writer inserts in batches of ``batch_size`` rows per
statement from every partition in parallel; ``numPartitions`` caps how many
connections write at once so the database is not overrun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_SIZE = 500
SCHEMA = "analytics"
STAGING_TABLE = f"{SCHEMA}.stg_listing_feed"


def create_schema(spark: SparkSession, url: str, properties: dict[str, str], schema: str = SCHEMA) -> None:
    """Create ``schema`` if it is missing, through a session-start statement."""
    opts = dict(properties)
    opts["sessionInitStatement"] = f"CREATE SCHEMA IF NOT EXISTS {schema}"
    spark.read.format("jdbc").options(url=url, query="SELECT 1 AS one", **opts).load().collect()


def load_staging(
    df: DataFrame,
    url: str,
    properties: dict[str, str],
    table: str = STAGING_TABLE,
    batch_size: int = BATCH_SIZE,
    max_connections: int = 8,
) -> None:
    """Replace ``table`` with every row of ``df``, ``batch_size`` rows per insert."""
    create_schema(df.sparkSession, url, properties, table.split(".")[0])
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size),
                 numPartitions=str(max_connections), **properties)
        .mode("overwrite")
        .save()
    )


def read_table(spark: SparkSession, url: str, properties: dict[str, str], table: str = STAGING_TABLE) -> DataFrame:
    return spark.read.format("jdbc").options(url=url, dbtable=table, **properties).load()
