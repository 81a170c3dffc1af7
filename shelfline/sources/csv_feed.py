"""CSV landing files: reading raw feed files and writing the staging CSV copy.

Landed files follow the usual spreadsheet dialect: a header row, fields with
commas, quotes or line breaks in double quotes, inner quotes doubled, and an
empty field for a missing value. Files are read whole (``multiLine``) because
a quoted field may span lines; each file is one input split, so a folder of
many files still reads in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as tx
from shelfline.operators.shared_tables import stored
from shelfline.schemas import FEED_COLUMNS, STAGING_SCHEMA

log = logging.getLogger(__name__)

# Reader settings: keep padding, honour doubled quotes and quoted newlines, and
# list nested folders without reading ``key=value`` names as partition columns.
READ_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}

# Writer settings: quote what needs quoting, double inner quotes, keep padding,
# write both null and the empty string as an empty field, keep microseconds.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Columns that a landed file may have; a wider header is an error, not cut off.
MAX_COLUMNS = 64


@dataclass
class FeedRead:
    """Raw feed rows, where they came from and how much was read.

    ``lines_read()`` is filled in by Spark while the first action over ``rows`` runs, at
    no extra pass over the files.
    """

    rows: DataFrame
    location: str
    columns: int
    observation: Observation

    def lines_read(self) -> int:
        return int(self.observation.get["lines"])


def first_existing(spark: SparkSession, locations: Sequence[str]) -> str:
    """The first location that Spark can list."""
    errors = []
    for loc in locations:
        try:
            spark.read.options(**READ_OPTIONS).schema("line string").csv(loc)
            return loc
        except AnalysisException as exc:
            errors.append(f"{loc}: {exc.getCondition() or exc}")
    raise FileNotFoundError("no feed location exists: " + "; ".join(errors))


def _positions(max_columns: int) -> list[str]:
    """Names of the cells of a row; one more than allowed, to notice a header that is too wide."""
    return [f"_c{i}" for i in range(max_columns + 1)]


def feed_rows(cells: DataFrame, location: str) -> DataFrame:
    """Feed rows from header-less cells, read as a table or as a stream of whole files.

    See :func:`read_feed_csv` for the columns.
    """
    positions = [c for c in cells.columns if c.startswith("_c")]
    bound = bind_by_header(
        cells.select(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"), *positions), location
    )
    return bound.select(
        "feed_file", "line_no", "modified_at", *[tx.null_word_to_null(c).alias(c) for c in FEED_COLUMNS]
    )


def read_feed_csv(spark: SparkSession, locations: Sequence[str], max_columns: int = MAX_COLUMNS) -> FeedRead:
    """All-text feed rows bound by each file's own header.

    Returns ``feed_file`` (path relative to the location), ``line_no`` (1-based
    among the file's data lines), ``modified_at`` (the file's time stamp) and the sixteen
    feed columns, with whole-cell null words turned into null and every other cell kept
    exactly. A column that a file lacks is null; columns of other names are left out.
    """
    loc = first_existing(spark, locations)
    schema = ", ".join(f"{c} string" for c in _positions(max_columns))
    rows = feed_rows(spark.read.options(**READ_OPTIONS).schema(schema).csv(loc), loc)
    observation = Observation("feed_lines_read")
    rows = rows.observe(observation, F.count(F.lit(1)).alias("lines"))
    return FeedRead(rows, loc, len(FEED_COLUMNS), observation)


def stream_feed_csv(
    spark: SparkSession, location: str, files_per_batch: int, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """The rows of :func:`read_feed_csv` as a stream of files, oldest first.

    A file is taken whenever it lands, whatever its time stamp.
    """
    schema = ", ".join(f"{c} string" for c in _positions(max_columns))
    reader = spark.readStream.options(**READ_OPTIONS, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return feed_rows(reader.schema(schema).csv(location), location)


def bind_by_header(raw: DataFrame, location: str) -> DataFrame:
    """Name the cells of header-less rows (path, time, cells...) by their file's first row.

    A file is one split and its rows arrive in order, so each header is met before the
    lines it names: one pass, no shuffle, and whole Arrow columns are moved, not cells.
    """
    root = location.rstrip("/").split("://")[-1].removeprefix("file:") + "/"

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, lines, places = None, 0, {}
        for batch in batches:
            files = pc.run_end_encode(batch.column(0))
            start = 0
            for name, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
                if name != path:
                    header = [c[start].as_py() for c in batch.columns[2:]]
                    if header[-1] is not None:
                        raise ValueError(f"{name} has more than {len(header) - 1} columns")
                    header[0] = (header[0] or "").removeprefix("\ufeff")  # byte order mark
                    places = {c: i for i, c in reversed([*enumerate(header, 2)])}
                    path, lines, start = name, 0, start + 1
                n = end - start
                if n:
                    part = batch.slice(start, n)
                    cells = [part.column(places[c]) if c in places else pa.nulls(n, pa.string()) for c in FEED_COLUMNS]
                    feed_file = unquote(name).split(root, 1)[-1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([feed_file] * n), pa.array(range(lines + 1, lines + n + 1), pa.int32()), part.column(1), *cells],
                        names=["feed_file", "line_no", "modified_at", *FEED_COLUMNS],
                    )
                lines, start = lines + n, end

    schema = "feed_file string, line_no int, modified_at timestamp, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    return raw.mapInArrow(bind, schema)


def load_feed_csv(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read landed files once into a shared table, and report how much was read."""
    read = read_feed_csv(spark, locations)
    lines = stored(read.rows, "feed-lines")
    log.info("read %d lines with %d columns from %s", read.lines_read(), read.columns, read.location)
    return lines


def write_staging_csv(staging: DataFrame, path: str) -> None:
    """Write staging as a headered UTF-8 CSV folder at a new ``path``."""
    staging.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging CSV folder back with the staging column types."""
    opts = {k: v for k, v in READ_OPTIONS.items() if k != "pathGlobFilter"}
    return (
        spark.read.options(**opts)
        .option("header", "true")
        .option("timestampFormat", WRITE_OPTIONS["timestampFormat"])
        .schema(STAGING_SCHEMA)
        .csv(path)
    )
