from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfline.config import ensure_checkpoint_dir


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfline-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shelfline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "catalog"))
        .config("spark.shelfline.warehouse", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfline-case-", dir="/tmp")


@pytest.fixture()
def little_room(spark):
    """Only tables of a few kilobytes are small enough to be sent to the rows."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20KB")
    yield
    spark.conf.set(setting, before)
