"""Spark session defaults and the shared storage folder for stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Where and how join state is kept; fixed for a checkpoint once it is created.
JOIN_STATE = {
    # RocksDB keeps it off the JVM heap, so a large state does not press on executor memory.
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit a changelog per batch instead of uploading a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows would take a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # One store for each partition of a join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

#: Settings every fleetlens job relies on.  Times in the payloads carry their
#: own zone, but timestamps without one are read as UTC, and AQE is what turns
#: small lookup joins into broadcasts and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split hot keys in chained joins too, at the price of another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **JOIN_STATE,
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the fleetlens defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", settings["spark.sql.session.timeZone"])
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder that stored tables and checkpoints go under.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or set
    through ``SparkContext.setCheckpointDir``).  Only a local session with no
    such folder gets a fresh scratch folder of its own; a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's tables and checkpoints."""
    return f"{storage_root(spark)}/fleetlens/{job}-{uuid.uuid4().hex[:12]}"
