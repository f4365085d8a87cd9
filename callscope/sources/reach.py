"""Distinct clients of any period, from one small stored sketch per day.

A sketch (HyperLogLog) stands for the set of clients called on a day. The
sketch of a period is the union of its days' sketches, so a client called on
several days counts once, rows that arrive twice change nothing, and no
period needs the calls again. With 2**14 registers the estimate is within 1 %
in two of three cases, and nearly exact below a thousand clients.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.call_table import table_folders

REGISTERS = 14


def add_reach(calls: DataFrame, path: str, client: str = "client_id", moment: str = "call_ts") -> None:
    """Add the daily sketches of ``calls`` to those stored in ``path``."""
    daily = calls.groupBy(F.to_date(moment).alias("day")).agg(F.hll_sketch_agg(client, F.lit(REGISTERS)).alias("clients"))
    daily.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/load-{uuid.uuid4().hex}")


def stored_reach(spark: SparkSession, path: str) -> DataFrame:
    """``day`` and ``clients`` (a sketch), one row per day and load."""
    return spark.read.parquet(*[f"{path.rstrip('/')}/{n}" for n in sorted(table_folders(spark, path))])


def clients_between(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> int:
    """About how many different clients were called from ``first`` to ``last``, both included."""
    days = stored_reach(spark, path).where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("clients"))).first()[0] or 0


def clients_by_period(spark: SparkSession, path: str) -> DataFrame:
    """``from_month``, ``to_month`` and ``clients`` for every pair of months with calls."""
    month = F.trunc("day", "month").alias("month")
    monthly = stored_reach(spark, path).groupBy(month).agg(F.hll_union_agg("clients").alias("clients"))
    # One array of months, as many as the calendar has.
    known = monthly.agg(F.collect_set("month")).first()[0]
    if not known:
        return spark.createDataFrame([], "from_month date, to_month date, clients bigint")
    months = F.array(*map(F.lit, sorted(known)))
    spread = monthly.select("month", "clients", F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month"))
    spread = spread.select("clients", "from_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))).alias("to_month"))
    return spread.groupBy("from_month", "to_month").agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients"))
