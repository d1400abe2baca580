"""Session helpers: a local session for tests and tools, and the shared work folder.

Streaming checkpoints, staged outputs and lineage cuts live under the folder the
cluster names in ``spark.checkpoint.dir``.  It is read from the session; only when
it is unset (a laptop or a test run) does :func:`work_dir` create one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for on a cluster.  Adaptive execution sizes shuffle
# partitions from a generous start (coalescing small ones to the advisory size),
# splits skewed join partitions, and converts joins to broadcasts only when a side's
# measured size is under the threshold.  Running totals keep their state in RocksDB.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("weft")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A session that runs in one
    process may leave it unset: a new temporary folder is then made and registered.  On
    a cluster that would scatter the files over the machines, so it is an error there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of {sc.master} share")
    folder = tempfile.mkdtemp(prefix="weft-work-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A uniquely named folder under the work folder for one job run.

    Only the name is new; Spark's writers create the folder itself.
    """
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: what follows reads the files, also after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
