"""Parquet tables of a log warehouse folder and the shared folder for outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sessionlens.schema import LOG_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (``<name>.parquet``) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a warehouse folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed access log (``access_log.parquet``) with its 15 columns in log order."""
    return read_table(spark, data_dir, "access_log").select(*LOG_COLUMNS)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the one
    set on the context).  A local-mode session without one gets a fresh
    temporary folder; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sessionlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later steps neither compute it again nor need the executors that made it."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
