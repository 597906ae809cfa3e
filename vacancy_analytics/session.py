"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that cut lineage or publish tables write below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vacancy-analytics") -> SparkSession:
    """A local session with the settings the library is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new folder is made and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
            "so checkpoints and published tables survive executor loss"
        )
    path = tempfile.mkdtemp(prefix="vacancy-work-")
    sc.setCheckpointDir(path)
    spark.conf.set(_CHECKPOINT_KEY, path)
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session for streams whose state grows with the data: RocksDB keeps it on disk, not on the heap.

    It is a session of its own, so the setting doesn't leak into the caller's.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    store = "spark.sql.streaming.stateStore"
    session.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    # Reserving disk space ahead takes megabytes for each partition, however little state it holds.
    session.conf.set(f"{store}.rocksdb.allowFAllocate", "false")
    return session


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the work folder and read back.

    This cuts the lineage of iterative jobs and keeps what several later steps
    read from being computed again; it survives the loss of any executor.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
