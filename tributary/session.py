"""Session construction and the shared scratch folder.

Jobs that write intermediate or final files (exports, archives, stream
checkpoints, catalog tables) put them under the folder named by
``spark.checkpoint.dir``: on a cluster this is a shared, fault-tolerant file
system path. Only when the setting is absent (local runs and tests) does
:func:`scratch_root` create a private temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def build_session(app: str = "tributary", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Jobs label seconds and days in UTC whatever the cluster default is."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state on the executors' disks, unless the session names another store.

    Streams that remember every record would outgrow the executors' memory.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tributary-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the scratch root for one job run."""
    return f"{scratch_root(spark)}/tributary/{name}-{uuid.uuid4().hex[:12]}"
