"""Ingest export files as they land in a folder: typed calls and quarantine, each file once.

The folder is read by Spark's file stream source, which records in its
checkpoint which files it has taken, so a restart never reprocesses a
file. Each file is read whole (line numbers need the whole file) and split
into lines; the same validation as the batch load
(``sources.exports``) splits good lines from malformed ones. Two file-sink
queries, one per output table, each commit every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.sources.exports import good_lines, lines_from_text, quarantine


def export_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of ``(file_name, line_no, line)`` rows from the export files arriving in ``landing``."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(landing)
    return lines_from_text(raw.select(F.col("_metadata.file_path").alias("path"), "value"))


def _sink(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_export_ingest(
    spark: SparkSession,
    landing: str,
    calls_out: str,
    quarantine_out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two sinks: good lines typed into ``calls_out``, malformed ones into ``quarantine_out``."""
    lines = export_file_stream(spark, landing, files_per_batch)
    return [
        _sink(good_lines(lines), calls_out, f"{checkpoint}/calls", available_now),
        _sink(quarantine(lines), quarantine_out, f"{checkpoint}/quarantine", available_now),
    ]
