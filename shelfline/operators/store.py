"""A versioned table store on shared storage.

Every write goes to a fresh folder; a table is *published* by appending one
row to an append-only log that names the folder. Readers follow the newest
entry, so a published table is always complete: a stopped or failed write
leaves an unreferenced folder behind and never a half-written or doubled
table. Old versions stay until an operator prunes them, unless
:meth:`Warehouse.retire_older` takes them out of use.

A second append-only log records finished steps of a run, so a stopped run
can be resumed with the same run id and skip what it already finished.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import checks as ck

PUBLISHED_SCHEMA = "table_name string, path string, fmt string, run_id string, seq long, published_at timestamp"
STEPS_SCHEMA = "run_id string, step string, detail string, seq long, finished_at timestamp"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """Published tables, exports and run logs under one shared ``root`` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # Paths -------------------------------------------------------------------

    @property
    def published_log(self) -> str:
        return f"{self.root}/_published"

    @property
    def steps_log(self) -> str:
        return f"{self.root}/_steps"

    def new_location(self, name: str, run_id: str) -> str:
        """A folder no earlier write has used."""
        path = f"{self.root}/tables/{name}/{run_id}-{uuid.uuid4().hex[:8]}"
        self._written.add(path)
        return path

    # Logs --------------------------------------------------------------------

    def _append(self, path: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)

    def read_log(self, path: str, schema: str) -> DataFrame:
        """An append-only log folder, or an empty frame if nothing was logged yet."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # Tables ------------------------------------------------------------------

    def write(self, df: DataFrame, name: str, run_id: str, fmt: str = "parquet", **options) -> str:
        """Write ``df`` to a new folder (not yet published); returns the folder."""
        path = self.new_location(name, run_id)
        if fmt == "parquet":
            options = {"compression": "zstd", **options}  # review texts take half the room
        df.write.format(fmt).options(**options).mode("errorifexists").save(path)
        return path

    def publish(self, name: str, path: str, run_id: str, fmt: str = "parquet") -> None:
        """Make ``path`` the current version of ``name``."""
        self.publish_all({name: path}, run_id, {name: fmt})

    def publish_all(
        self, paths: dict[str, str], run_id: str, fmts: dict[str, str] | None = None
    ) -> None:
        """Publish several tables with one log append, so they switch together."""
        now = dt.datetime.now(dt.timezone.utc)
        seq = time.time_ns()
        rows = [
            (name, path, (fmts or {}).get(name, "parquet"), run_id, seq, now)
            for name, path in paths.items()
        ]
        self.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.published_log)

    def current(self, name: str) -> tuple[str, str] | None:
        """(path, fmt) of the current version of ``name``, or None."""
        log = self.read_log(self.published_log, PUBLISHED_SCHEMA).where(F.col("table_name") == name)
        rows = log.orderBy(F.col("seq").desc()).limit(1).collect()
        return (rows[0].path, rows[0].fmt) if rows else None

    def read_path(self, path: str, fmt: str = "parquet") -> DataFrame:
        """Read a stored version; a comma-joined path is a union of folders."""
        return self.spark.read.format(fmt).load(path.split(","))

    def table(self, name: str) -> DataFrame:
        found = self.current(name)
        if found is None:
            raise KeyError(f"table {name} has not been published")
        return self.read_path(*found)

    def has(self, name: str) -> bool:
        return self.current(name) is not None

    def published_together(self, names: list[str]) -> dict[str, str] | None:
        """Folders of the current versions, if the same run published all these tables last."""
        log = self.read_log(self.published_log, PUBLISHED_SCHEMA).where(F.col("table_name").isin(names))
        newest = log.groupBy("table_name").agg(F.max_by(F.struct("path", "run_id"), "seq").alias("last")).collect()
        one_run = len({r["last"].run_id for r in newest}) == 1
        return {r.table_name: r["last"].path for r in newest} if one_run and len(newest) == len(names) else None

    def with_folder(self, path: str) -> DataFrame:
        """A stored version with the name of the folder that holds each row, as ``folder``."""
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return self.read_path(path).select("*", folder.alias("folder"))

    def split_folders(self, path: str, rows: DataFrame) -> tuple[str, str]:
        """The folders of a stored version without any of ``rows``, and those with some.

        ``rows`` are taken from :meth:`with_folder`.
        """
        names = {r.folder for r in rows.select("folder").distinct().collect()}
        sides: tuple[list[str], list[str]] = [], []
        for folder in path.split(","):
            sides[folder.rstrip("/").rsplit("/", 1)[-1] in names].append(folder)
        return ",".join(sides[0]), ",".join(sides[1])

    def write_checked(
        self,
        df: DataFrame,
        name: str,
        run_id: str,
        checks: Callable[[DataFrame], list[DataFrame]] | None = None,
    ) -> str:
        """Write to a new folder and check the stored rows; raises on violations.

        The folder is not published; publish it (with its siblings) afterwards.
        """
        path = self.write(df, name, run_id)
        if checks is not None:
            reports = checks(self.read_path(path))
            if reports:
                ck.enforce(ck.union_reports(reports), f"{name} constraints")
        return path

    def retire_older(self, names: list[str]) -> list[str]:
        """Delete the folders that only older versions of these tables use.

        Only folders written through this object are deleted. The others are returned, so
        that whoever owns the storage can remove them.
        """
        log = self.read_log(self.published_log, PUBLISHED_SCHEMA).where(F.col("table_name").isin(names))
        ever = {folder for r in log.select("path").distinct().collect() for folder in r.path.split(",")}
        used = {folder for name in names if (found := self.current(name)) for folder in found[0].split(",")}
        older = sorted(ever - used)
        for folder in set(older) & self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return [folder for folder in older if folder not in self._written]

    # Run steps ----------------------------------------------------------------

    def finished_steps(self, run_id: str) -> dict[str, dict]:
        log = self.read_log(self.steps_log, STEPS_SCHEMA).where(F.col("run_id") == run_id)
        return {r.step: json.loads(r.detail) for r in log.orderBy("seq").collect()}

    def record_step(self, run_id: str, step: str, detail: dict) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self._append(
            self.steps_log, STEPS_SCHEMA, (run_id, step, json.dumps(detail), time.time_ns(), now)
        )
