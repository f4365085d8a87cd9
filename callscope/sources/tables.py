"""Readers for the stored call tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.columns import PREDICTORS

# Columns of the stored call table, in stored order.
CALL_COLUMNS = [
    "contact_id",
    "client_id",
    "campaign_id",
    "call_ts",
    "loaded_at",
    *PREDICTORS,
    "y",
    "agent_note",
]

# Columns of the pending (unlabelled) call table, in stored order.
PENDING_COLUMNS = ["pending_id", "client_id", "campaign_id", "call_ts", *PREDICTORS]


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, projecting ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def campaign_calls(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Every loaded version of every finished call, as stored."""
    return read_table(spark, data_dir, "campaign_calls", columns)


def pending_calls(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Finished calls whose outcome is not yet recorded."""
    return read_table(spark, data_dir, "pending_calls", columns)


def campaigns(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The campaign calendar: windows, products, channels and targets."""
    return read_table(spark, data_dir, "campaigns", columns)


def export_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw lines of the semicolon-separated export files."""
    return read_table(spark, data_dir, "export_lines", columns)
