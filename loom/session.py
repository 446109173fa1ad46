"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "loom") -> SparkSession:
    """A session with the settings these jobs assume (AQE on, UTC, no UI).

    ``master=None`` keeps the master given by the environment (``spark-submit``).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (
        builder
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    Uses the context's checkpoint directory, else the ``spark.checkpoint.dir``
    setting. When neither is set, a local session gets a private folder, registered so
    that later calls reuse it; on a cluster, whose machines share no local disk, this
    is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="loom-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def cut_lineage(df, name: str = "lineage"):
    """``df`` written once as a Parquet table in a fresh folder under the shared
    checkpoint folder and read back: later steps start from the table (it survives
    lost executors), and the data is computed in a single pass."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_by_key(df, key: str, name: str = "lineage"):
    """Like ``cut_lineage``, for a table that later steps join or group by ``key`` again and again.

    The table is bucketed by ``key`` into as many buckets as a shuffle has partitions, so those
    steps need not shuffle it. ``df`` should come dealt by ``key`` (``shuffle_parts``): each task then
    writes one bucket."""
    with growing_table(df.sparkSession, key, name) as add:
        return add(df)


@contextmanager
def growing_table(spark: SparkSession, key: str, name: str = "lineage"):
    """A function that adds rows to a new table as ``cut_by_key`` stores them and returns the whole table."""
    table, path = f"loom_{uuid.uuid4().hex}", work_dir(spark, name)

    def add(df):
        df.write.mode("append").bucketBy(shuffle_parts(spark), key).saveAsTable(table, format="parquet", path=path)
        return spark.table(table)

    try:
        yield add
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # only its name: the files are outside the warehouse


def shuffle_parts(spark: SparkSession) -> int:
    """Partitions of a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "loom", job, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
