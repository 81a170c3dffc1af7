"""Structured Streaming jobs over landed feed files.

Landed files arrive in a landing folder as Parquet files of raw feed lines
(the schema of :data:`shelfline.schemas.RAW_FEED_SCHEMA`), one file per
landed feed file. The file source takes whole files, oldest first. A running
job takes a file as soon as it lands; files that have piled up while it stood
still are taken up to ``FILES_PER_BATCH`` at a time, as every micro-batch has a
fixed cost. Late and re-sent files are simply files that land later, so nothing
is dropped as late.

Every job keeps a checkpoint, so a stopped job restarts where it left off:

* staging lines go to a Parquet file sink, which commits each batch exactly
  once;
* running aggregates run in update mode and each batch's updated rows are
  appended to a changelog folder. A re-run batch writes the same values again,
  so reading the newest row per key gives the current table either way.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfline.functions import text as tx
from shelfline.functions.time import feed_date_from_path, utc_date
from shelfline.plans import core
from shelfline.plans.staging import stage_listing_lines
from shelfline.schemas import RAW_FEED_SCHEMA, STAGING_COLUMNS
from shelfline.sources import csv_feed

BATCH_COL = "_batch_id"
#: Landed files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def landed_lines(spark: SparkSession, landing_glob: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming raw feed lines from the landed Parquet files, oldest first."""
    return (
        spark.readStream.schema(RAW_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_glob)
    )


def _start(df: DataFrame, checkpoint: str, mode: str, sink=None, path: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format("parquet").start(path)


def changelog_writer(path: str):
    """foreachBatch function appending a batch's updated rows with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table of a changelog: each key's row from its newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


# Jobs -----------------------------------------------------------------------------


def start_staging_stream(spark: SparkSession, landing_glob: str, sink: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Stage every landed line and append it to the staging folder exactly once."""
    staged = stage_listing_lines(landed_lines(spark, landing_glob, files_per_batch))
    return _start(staged, checkpoint, "append", path=sink, available_now=available_now)


def start_csv_staging_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Stage every line of landed CSV files and append it to the staging folder exactly once.

    A line is known by its ``feed_file`` and ``line_no``, which do not depend on the order
    in which files land.
    """
    lines = csv_feed.stream_feed_csv(spark, landing, files_per_batch)
    numbered = lines.withColumnsRenamed({"line_no": "source_row_id", "modified_at": "landed_at"})
    staged = stage_listing_lines(numbered).withColumn("line_no", F.col("source_row_id").cast("int"))
    columns = ["feed_file", "line_no", *[c for c in STAGING_COLUMNS if c not in ("source_row_id", "feed_file", "landed_at")]]
    return _start(staged.select(*columns), checkpoint, "append", path=sink, available_now=available_now)


def review_items_per_line(staged: DataFrame) -> DataFrame:
    """(product_id, reviews) per line with a product: its non-blank review ids."""
    items = F.transform(tx.split_items("review_id", core.LIST_SEP), lambda x: F.nullif(F.trim(x), F.lit("")))
    n = F.size(F.filter(items, lambda x: x.isNotNull()))
    return core.with_product(staged).select("product_id", n.cast("long").alias("reviews"))


def start_review_count_stream(spark: SparkSession, landing_glob: str, changelog: str,
                              checkpoint: str, available_now: bool = True,
                              files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep each product's review count current; products without reviews count 0."""
    staged = stage_listing_lines(landed_lines(spark, landing_glob, files_per_batch))
    counts = review_items_per_line(staged).groupBy("product_id").agg(
        F.sum("reviews").cast("long").alias("review_count")
    )
    return _start(counts, checkpoint, "update", sink=changelog_writer(changelog),
                  available_now=available_now)


def start_top_category_stream(spark: SparkSession, landing_glob: str, changelog: str,
                              checkpoint: str, available_now: bool = True,
                              files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the distinct product count of each top category current."""
    staged = stage_listing_lines(landed_lines(spark, landing_glob, files_per_batch))
    pairs = core.top_items(staged).dropDuplicates(["top_category", "product_id"])
    counts = pairs.groupBy("top_category").agg(F.count(F.lit(1)).alias("product_count"))
    return _start(counts, checkpoint, "update", sink=changelog_writer(changelog),
                  available_now=available_now)


DAILY_OUTPUT = "feed_date date, files long, lines long, late_lines long, last_landed_us long"
DAILY_STATE = "files string, lines long, late_lines long, last_landed_us long"


def _update_day(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Fold a feed date's newly landed lines into its running totals.

    The state keeps the date's distinct file names (a handful per day) and
    three counters, so it stays small however many lines a date has.
    """
    if state.exists:
        files_json, lines, late, last = state.get
        files = set(json.loads(files_json))
    else:
        files, lines, late, last = set(), 0, 0, None
    for pdf in batches:
        files.update(pdf["feed_file"].tolist())
        lines += len(pdf)
        late += int(pdf["late"].sum())
        top = int(pdf["landed_us"].max())
        last = top if last is None else max(last, top)
    state.update((json.dumps(sorted(files)), lines, late, last))
    yield pd.DataFrame(
        {"feed_date": [key[0]], "files": [len(files)], "lines": [lines],
         "late_lines": [late], "last_landed_us": [last]}
    )


def start_daily_volume_stream(spark: SparkSession, landing_glob: str, changelog: str,
                              checkpoint: str, available_now: bool = True,
                              files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Lines, files and late lines per feed date, updated when late files land."""
    raw = landed_lines(spark, landing_glob, files_per_batch)
    day = feed_date_from_path("feed_file")
    lines = raw.select(
        day.alias("feed_date"),
        "feed_file",
        F.unix_micros("landed_at").alias("landed_us"),
        (utc_date("landed_at") > day).alias("late"),
    )
    totals = lines.groupBy("feed_date").applyInPandasWithState(
        _update_day, DAILY_OUTPUT, DAILY_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return _start(totals, checkpoint, "update", sink=changelog_writer(changelog),
                  available_now=available_now)


def read_daily_volume(spark: SparkSession, changelog: str) -> DataFrame:
    cur = read_changelog(spark, changelog, ["feed_date"])
    return cur.select(
        "feed_date", "files", "lines", "late_lines",
        F.timestamp_micros("last_landed_us").alias("last_landed_at"),
    )
