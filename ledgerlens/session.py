"""Spark session and checkpoint-directory helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    The session time zone is pinned to UTC so that landing timestamps and
    date arithmetic do not depend on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint directory of the session.

    The cluster's ``spark.checkpoint.dir`` is used when set.  Only a local
    session without one gets a fresh private folder, because a machine-local
    folder is not shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the checkpoint directory."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder and free the disk that its shuffles took.

    No later query can use those shuffles, but Spark keeps them until it next collects
    garbage: a job that writes table after table would hold the shuffles of all.
    """
    with setting(df.sparkSession, FREE_SHUFFLES, "true"):
        df.write.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table as compressed Parquet under the checkpoint directory and read it back.

    For tables as long as the lines or orders, of which a checkpoint would keep every
    row uncompressed, and for small ones that are joined: the planner then knows the
    table's true size, so it broadcasts the table while it is small and not when it has grown.
    """
    path = scratch_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the reliable checkpoint directory.

    Used for short intermediate tables read by several branches of one plan, such as
    totals per month or how often each amount occurs.  Reading the staged copy replaces
    working them out per branch, and it cuts the lineage, so a lost executor only
    recomputes from the stage.  A checkpoint keeps Spark's binary rows uncompressed:
    tables as long as the lines go to :func:`store`.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
