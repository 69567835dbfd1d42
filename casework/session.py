"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "casework", **conf: str) -> SparkSession:
    """A session with adaptive execution on, the UI off and the session time zone fixed to UTC.

    On a cluster leave `master` unset so the launcher's value is used.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (per-request latest state) can grow with the data: keep it in
        # RocksDB on local disk, checkpointed with each micro-batch, not on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def is_local(master: str) -> bool:
    """Whether the driver runs all tasks itself, so that a local folder is enough."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When a local session names none (a laptop or a test), one is made under the local
    temporary directory and given to the SparkContext. On a cluster, whose executors could
    not see such a folder, a missing setting raises. The setting itself cannot change at run
    time, so it is only read.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not is_local(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="casework-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint, survives lost executors, and computes
    the input only once (a plain checkpoint computes it a second time to save it).
    `discard` removes the folder once nothing reads it any more.
    """
    return materialize_at(df, work_folder(df.sparkSession, name))[0]


def materialize_at(df: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Like `materialize`, writing to `path`; returns the re-read frame and the path."""
    spark = df.sparkSession
    df.write.parquet(path)
    # Spark removes the shuffle files of finished steps only once the driver's JVM has
    # collected their plans, which a mostly idle driver may put off until disks are full.
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a work folder that this library wrote in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


class WorkTables:
    """Tables that a job writes between its steps, each deleted once no later step reads it.

    Like `materialize`, this cuts lineage and survives lost executors, but large tables don't
    stay on disk until the job ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_folder(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return materialize_at(df, f"{self.folder}/{name}")[0]

    def drop(self, *names: str) -> None:
        for name in names:
            discard(self.spark, f"{self.folder}/{name}")
