"""Session settings, table access and the shared work folder.

Jobs that materialise intermediate tables (to cut lineage or to publish a
result) write them under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting. A local session without that setting gets a
fresh temporary folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "inkframe",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, Arrow, no UI).

    The number of shuffle partitions stays the cluster's own unless it is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables, from the session's settings."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a shared folder; jobs materialise tables there")
    root = tempfile.mkdtemp(prefix="inkframe-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_written(df: DataFrame, path: str) -> DataFrame:
    """Read back what ``df`` wrote to ``path``; also right when it had no rows and left no file."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
