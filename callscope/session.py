"""Where jobs keep what must outlive a task: tables, model files and stream checkpoints.

Everything goes below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Only a local-mode session without that
setting gets a private temporary folder, so tests run without configuration;
on a cluster the setting is required, because a machine-local folder would
not be visible to other executors or survive their loss.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up for local runs only when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None)
    if not root:
        try:
            root = spark.conf.get(_CONF)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set: jobs need a shared folder for tables, models and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="callscope-")
        sc.setCheckpointDir(root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def source_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, so tables of different inputs never mix."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of a persistent table derived from the tables in ``data_dir``."""
    return f"{shared_root(spark)}/callscope/tables/{name}-{source_tag(data_dir)}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one run of a job."""
    return f"{shared_root(spark)}/callscope/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df, name: str, by: str | None = None):
    """Write ``df`` as Parquet to a fresh folder of this run in the shared folder and read it back.

    Cuts the lineage (a lost executor recomputes nothing upstream) and lets
    several passes over an intermediate result scan columnar files instead
    of recomputing it; Parquet scans are vectorised, unlike reading back an
    RDD checkpoint. With ``by``, the last column, each of its values has its own
    files, and a filter on it reads only those.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    if by:
        df.write.mode("errorifexists").partitionBy(by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
