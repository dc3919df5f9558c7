"""Session settings and scratch locations shared by the jobs.

All timestamps in this library are UTC instants. Jobs pin the session time zone to UTC so
that dates, months and rendered timestamps do not depend on the machine they run on.

Scratch data (landing tables, lineage cuts, streaming checkpoints) lives under the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
and Spark runs in local mode does the library create a private folder for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already given to the SparkContext). If it is
    unset, a local-mode session gets a fresh private folder; any other session must be
    configured, because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="ticketlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df, purpose: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage (later actions do not recompute the inputs) and survives the loss of
    executors, unlike a cache.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create database ``name`` in the session's warehouse unless it exists.

    Published tables have to outlast the scratch data under the checkpoint root.
    """
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
