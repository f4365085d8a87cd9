"""Sessions of close contact: runs of one client's calls with short breaks, from calls that arrive as a stream.

The stream keeps a narrow table of current calls (``sources.call_table``), so
corrections, copies and late calls need no care of their own: a late call that
closes a gap joins two sessions the next time the sessions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.columns import label_from_outcome
from callscope.streaming.call_loads import start_current_calls


def start_session_calls(source: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep what ``client_sessions`` needs of every current call in the table at ``table``."""
    rows = source.select("contact_id", "loaded_at", "client_id", "campaign_id", "call_ts", label_from_outcome("y").alias("label"))
    return start_current_calls(rows, table, checkpoint, available_now=available_now)


def client_sessions(calls: DataFrame, gap_days: int = 7) -> DataFrame:
    """One row per longest run of a client's calls with at most ``gap_days`` (one or more) between neighbours.

    Calls of one day always belong together, so they are combined before the
    shuffle, and a client has at most one row per day to sort.
    """
    days = calls.groupBy("client_id", F.to_date("call_ts").alias("day")).agg(
        F.min("call_ts").alias("first_call"), F.max("call_ts").alias("last_call"), F.count("*").alias("n_calls"),
        F.collect_set("campaign_id").alias("campaigns"), F.coalesce(F.bool_or(F.col("label") == 1), F.lit(False)).alias("got_yes"))
    in_order = Window.partitionBy("client_id").orderBy("day")
    apart = F.col("first_call") > F.lag("last_call").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    numbered = days.withColumn("apart", apart).withColumn("session", F.count_if("apart").over(in_order))
    return numbered.groupBy("client_id", "session").agg(
        F.min("first_call").alias("first_call"), F.max("last_call").alias("last_call"), F.sum("n_calls").alias("n_calls"),
        F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("bigint").alias("n_campaigns"),
        F.bool_or("got_yes").alias("got_yes")).drop("session")
