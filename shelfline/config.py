"""Session settings and shared locations.

Jobs write intermediate and published data only under a shared folder that
every executor can reach. That folder is the cluster's ``spark.checkpoint.dir``
unless ``spark.shelfline.warehouse`` names another one; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.shelfline.warehouse"

# Settings the jobs rely on; a cluster's own values for anything else win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    On a cluster an unset ``spark.checkpoint.dir`` is an error. A local-mode
    session (one machine, as in tests) gets a fresh scratch folder instead.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and spark.sparkContext.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="shelfline-checkpoints-")
        if not d:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(d or fallback)
    return spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published tables, run logs and exports."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/shelfline-warehouse"


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime SQL settings above where they are changeable."""
    for k, v in RECOMMENDED_CONF.items():
        if k == "spark.ui.enabled":
            continue
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change on a live session
            pass
