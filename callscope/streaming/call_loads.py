"""Streams of call loads: keep the current call table, and daily outcome counts.

``start_current_calls`` records each micro-batch as a folder of the persistent
current-call table (``sources.call_table``), so a batch costs in proportion to
its own size, and joins small folders every few batches. A folder is named by
the stream's own id and the batch number: a batch replayed after a failure
finds itself written already, while another stream, or the same one begun
anew, never takes its place.

``start_daily_outcomes`` keeps the same kind of table with four narrow columns,
and ``daily_counts`` counts it per day. Copies, corrections and late rows need
no special care, because the table holds each call once, in its latest version.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.columns import label_from_outcome
from callscope.sources.call_table import append_changes, compact, read_current


def start_current_calls(
    source: DataFrame,
    table: str,
    checkpoint: str,
    key: str = "contact_id",
    order: str = "loaded_at",
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Upsert every micro-batch of ``source`` into the current-call table at ``table``."""
    spark = source.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Spark writes the stream's id into its checkpoint before the first batch.
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        append_changes(spark, batch, table, f"{stream}-{batch_id:09d}", key, order)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table, key, order)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_outcomes(source: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep call day, load time and outcome of every current call in a small table for ``daily_counts``."""
    rows = source.select("contact_id", "loaded_at", F.to_date("call_ts").alias("call_date"), label_from_outcome("y").alias("label"))
    return start_current_calls(rows, table, checkpoint, available_now=available_now)


def daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current calls, labelled calls and subscriptions per call day."""
    return read_current(spark, table).groupBy("call_date").agg(
        F.count("*").alias("n_calls"), F.count("label").alias("n_labelled"), F.count_if(F.col("label") == 1.0).alias("n_yes"))
