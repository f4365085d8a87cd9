"""Every version of every call with the period in which it was valid.

The stored table is a set of Parquet folders, one per load, that together hold
each version once. Periods follow from the versions when the table is read, so
a version that arrives late or twice changes nothing but its neighbours'
periods, whatever the order of the loads. A read as of one moment needs no
periods: the versions loaded later are skipped in the files, and the latest of
the others counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.versions import latest_rows, with_validity
from callscope.sources.call_table import file_system, table_folders


def stored_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored versions, or None before the first load."""
    names = sorted(table_folders(spark, path))
    return spark.read.parquet(*[f"{path.rstrip('/')}/{n}" for n in names]) if names else None


def add_versions(spark: SparkSession, loaded: DataFrame, path: str, key: str = "contact_id", order: str = "loaded_at") -> int:
    """Add the versions of ``loaded`` that are not stored yet; returns how many."""
    rows = loaded.dropDuplicates([key, order])
    stored = stored_versions(spark, path)
    if stored is not None:
        rows = rows.select(*stored.columns).join(stored.select(key, order), [key, order], "left_anti").select(*stored.columns)
    target = f"{path.rstrip('/')}/load-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(target)
    written = spark.read.schema(rows.schema).parquet(target).count()
    if not written and stored is not None:
        fs, place, _ = file_system(spark, target)
        fs.delete(place, True)
    return written


def version_history(spark: SparkSession, path: str, key: str = "contact_id", order: str = "loaded_at") -> DataFrame:
    """Every version with ``valid_to``, when the next one replaced it, and ``is_current`` for the last one."""
    # Loads that ran at the same time may both have stored a version.
    return with_validity(stored_versions(spark, path), key, order).withColumn("is_current", F.col("valid_to").isNull())


def calls_at(spark: SparkSession, path: str, moment: dt.datetime, key: str = "contact_id", order: str = "loaded_at") -> DataFrame:
    """All calls as they stood at ``moment``: the latest version loaded by then."""
    known = stored_versions(spark, path).where(F.col(order) <= F.lit(moment).cast("timestamp_ntz"))
    return latest_rows(known, key, order)
