"""Reducing loaded versions of a record to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str = "contact_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``; all columns unchanged.

    Rows that tie on ``(key, order)`` must be exact copies, so any of them
    serves. The reduction is the maximum of ``struct(order, *others)``: an
    aggregate that Spark combines map-side before the shuffle, so a key with
    very many copies collapses inside each task. Project the columns you need before
    calling, so the scan stays pruned.
    """
    others = [c for c in df.columns if c not in (key, order)]
    reduced = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return reduced.select(*[F.col(key) if c == key else F.col("_latest")[c].alias(c) for c in df.columns])


def valid_calls(calls: DataFrame) -> DataFrame:
    """The current version of every call: latest ``loaded_at`` per ``contact_id``."""
    return latest_rows(calls, "contact_id", "loaded_at")


def with_validity(df: DataFrame, key: str = "contact_id", order: str = "loaded_at") -> DataFrame:
    """Every version once, with ``valid_to``: the ``order`` of the version that replaced it, null for the latest.

    Rows that tie on ``(key, order)`` must be exact copies; they collapse
    before the shuffle, so only different versions of a record meet in a task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    once = df.groupBy(key, order).agg(F.max(F.struct(*others)).alias("_row")).select(key, order, "_row.*")
    return once.withColumn("valid_to", F.lead(order).over(Window.partitionBy(key).orderBy(order)))
