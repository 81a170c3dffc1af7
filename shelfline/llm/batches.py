"""How many texts are worked on at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT = "10000"
TEXT_ROWS = "1000"


def limit_text_batches(spark: SparkSession) -> None:
    """Use smaller batches in this session, unless it has a number of its own.

    Spark's default of 10,000 rows suits numbers; as many whole texts take some
    hundred megabytes of every Python worker.
    """
    if spark.conf.get(ROWS_SETTING) == SPARK_DEFAULT:
        spark.conf.set(ROWS_SETTING, TEXT_ROWS)


def in_equal_bytes(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items with at most ``limit`` bytes each; a larger item stands alone."""
    start = held = at = 0
    for at, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, at
            start, held = at, 0
        held += max(size, 1)
    if held:
        yield start, at + 1
