"""A whole refresh from a folder of landed CSV files.

The files are read once. Lines that break a staging rule are set aside with the rules they
break; all others become staging, and the core tables and marts are built from them. All
tables are published in one step, after the core and mart gates have passed on the stored
rows, so a failed run leaves every published table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import checks as ck
from shelfline.operators.keys import prefix_offsets
from shelfline.operators.shared_tables import stored
from shelfline.operators.store import Warehouse, new_run_id
from shelfline.plans import jobs, quality
from shelfline.plans.staging import stage_listing_lines
from shelfline.schemas import FEED_COLUMNS
from shelfline.sources import csv_feed


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``source_row_id``: 1 for the first line of the first file, by name, and so on.

    Only one row per file is sorted; each line's number is its own in the file plus the
    number of lines in all files before. These rows are stored, so that Spark knows how few
    they are and sends them to the lines.
    """
    files = lines.groupBy("feed_file").agg(F.max("line_no").cast("long").alias("lines"))
    before = stored(prefix_offsets(files, "feed_file", "lines", "lines_before"), "lines-before")
    numbered = lines.join(before, "feed_file")
    return numbered.withColumn("source_row_id", F.col("lines_before") + F.col("line_no")).drop("lines_before")


def landed_lines(lines: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Numbered raw lines with their landing time.

    ``landings`` (feed_file, landed_at) tells when files landed; for a file it does not
    name, or without it, the file's own time stamp counts.
    """
    numbered = number_lines(lines)
    if landings is not None:
        times = stored(landings.groupBy("feed_file").agg(F.min("landed_at").alias("landed_at")), "landing-times")
        numbered = numbered.join(times, "feed_file", "left")
        landed = F.coalesce("landed_at", "modified_at")
    else:
        landed = F.col("modified_at")
    return numbered.select("source_row_id", "feed_file", landed.alias("landed_at"), *FEED_COLUMNS)


def refresh_from_csv(
    spark: SparkSession, locations: Sequence[str], wh: Warehouse, landings: DataFrame | None = None
) -> dict[str, str]:
    """Bring all tables up to date with the files in the first existing location.

    Returns the folder of each published table: staging and its CSV copy, the lines set
    aside, the core tables and the marts. Raises
    :class:`~shelfline.operators.checks.GateFailure` if a gate fails.
    """
    run_id = new_run_id()
    lines = landed_lines(csv_feed.load_feed_csv(spark, locations), landings)
    set_aside, good = quality.build_quarantine(stage_listing_lines(lines))
    paths = {
        "quarantined_lines": wh.write(set_aside, "quarantined_lines", run_id),
        "stage_listing_feed": wh.write(good, "stage_listing_feed", run_id),
        "staging_csv": wh.new_location("staging_csv", run_id),
    }
    staging = wh.read_path(paths["stage_listing_feed"])
    csv_feed.write_staging_csv(staging, paths["staging_csv"])

    core_paths = jobs.write_core(wh, staging, run_id)
    t = jobs.stored(wh, core_paths)
    ck.enforce(quality.build_core_report(*(t[name] for name in jobs.CORE_TABLES)), "core gate")
    mart_paths = jobs.write_marts(wh, core_paths, run_id)
    m = jobs.stored(wh, mart_paths)
    ck.enforce(quality.build_mart_report(*(m[name] for name, _ in quality.MART_KEYS)), "mart gate")
    paths |= core_paths | mart_paths
    wh.publish_all(paths, run_id, {"staging_csv": "csv"})
    return paths
