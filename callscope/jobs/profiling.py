"""Profiling jobs over the call table: shape, summaries, missing values, balances, frequencies.

Every job takes ``(spark, data_dir)``, reads the stored tables below
``data_dir`` and returns a DataFrame. "Valid calls" are the current versions
(latest load per ``contact_id``); "labelled" calls are those whose outcome
reads yes or no after trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import CATEGORICAL, NUMERIC, PREDICTORS
from callscope.jobs.common import current_calls, labelled_calls
from callscope.operators import profile
from callscope.operators.cleaning import ordinal_encode, preview
from callscope.operators.distributions import scatter_by_class as scatter_counts
from callscope.session import run_path
from callscope.sources.tables import campaign_calls


def job_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which jobs respond: labelled calls, subscriptions and response rate per stored job value."""
    calls = labelled_calls(spark, data_dir, ["job"])
    return profile.response_rates(calls, "job")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (every stored row, copies and versions included) and columns of the call table."""
    return profile.table_shape(campaign_calls(spark, data_dir))


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric predictor columns of every stored row, identifiers excluded."""
    return profile.select_by_type(campaign_calls(spark, data_dir), "numeric",
                                  exclude=("contact_id", "client_id", "campaign_id"))


def project_label_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled valid calls with the label first, then the key and the 20 predictors."""
    calls = labelled_calls(spark, data_dir, PREDICTORS)
    return calls.select("label", "contact_id", *PREDICTORS)


def responders_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid calls whose outcome reads yes, with the outcome as stored."""
    calls = labelled_calls(spark, data_dir, ["client_id", "campaign_id"])
    return calls.where(F.col("label") == 1.0).select("contact_id", "client_id", "campaign_id", "y")


def preview_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten valid calls by call time and key."""
    calls = current_calls(spark, data_dir, ["call_ts", "age", "job", "duration", "y"])
    return preview(calls, ["call_ts", "contact_id"], 10).select("contact_id", "call_ts", "age", "job", "duration", "y")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and range of each numeric predictor of valid calls."""
    return profile.describe_numeric(current_calls(spark, data_dir, NUMERIC), NUMERIC)


def transpose_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary sideways: one row per (feature, statistic)."""
    desc = profile.describe_numeric(current_calls(spark, data_dir, NUMERIC), NUMERIC)
    return profile.transpose_long(desc, "feature", ["n", "mean", "stddev", "min", "max"])


def quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with exact linear quartiles."""
    return profile.quartile_summary(current_calls(spark, data_dir, NUMERIC), NUMERIC)


def approx_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each numeric predictor with rank error at most n / 10,000."""
    return profile.approx_quartile_summary(current_calls(spark, data_dir, NUMERIC), NUMERIC)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the call table as loaded."""
    return profile.missing_profile(campaign_calls(spark, data_dir))


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spelling of the outcome with its count and normalised form."""
    from callscope.operators.audits import label_spelling_audit as audit

    return audit(campaign_calls(spark, data_dir, ["y"]))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid calls per stored outcome value and each one's share."""
    return profile.class_balance(current_calls(spark, data_dir, ["y"]), "y")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of every categorical predictor of valid calls, ranked."""
    return profile.category_frequencies(current_calls(spark, data_dir, CATEGORICAL), CATEGORICAL)


def positive_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of marital, month, job and education among subscribers."""
    cols = ["marital", "month", "job", "education"]
    return profile.positive_class_counts(labelled_calls(spark, data_dir, cols), cols)


def category_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored month value: calls and the max, total and mean contacts in the campaign."""
    return profile.category_measure(current_calls(spark, data_dir, ["month", "campaign"]), "month", "campaign")


def scatter_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per (contacts, duration, label) point of labelled valid calls with a duration."""
    calls = labelled_calls(spark, data_dir, ["campaign", "duration"]).where(F.col("duration").isNotNull())
    return scatter_counts(calls, "campaign", "duration", "label")


def response_by_prior_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate by the outcome of the previous campaign."""
    return profile.response_rates(labelled_calls(spark, data_dir, ["poutcome"]), "poutcome")


def response_rate_by_contact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate by contacts in the campaign, 10 and more pooled."""
    calls = labelled_calls(spark, data_dir, ["campaign"])
    calls = calls.withColumn("contacts", F.least(F.col("campaign"), F.lit(10)).cast("int"))
    return profile.response_rates(calls, "contacts")


def response_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and mean call length by age decade (null age is its own band)."""
    calls = labelled_calls(spark, data_dir, ["age", "duration"])
    calls = calls.withColumn("band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    out = calls.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1.0).alias("n_yes"),
        F.avg("duration").alias("mean_duration"),
    )
    return out.select("band", "n", "n_yes", (F.col("n_yes") / F.col("n")).alias("response_rate"), "mean_duration")


def education_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education as stored and its ordinal code 0 to 7 (exact match) for each valid call."""
    calls = current_calls(spark, data_dir, ["education"])
    return ordinal_encode(calls, "education", "education_group").select("contact_id", "education", "education_group")


def campaign_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile, written as a set of tables; returns their index.

    The current calls are computed once and written below a fresh folder of
    this run in the shared checkpoint folder; every part of the profile is
    then computed from that table (or from the table as loaded, for the
    load-level parts), written next to it, and listed with its row count.
    """
    from callscope.functions.columns import INDICATORS, label_from_outcome
    from callscope.operators import distributions as dist
    from callscope.operators.audits import label_spelling_audit as spelling
    from callscope.operators.versions import valid_calls

    root = run_path(spark, "campaign_profile_report")
    loaded = campaign_calls(spark, data_dir)
    valid_calls(loaded.select("contact_id", "loaded_at", *PREDICTORS, "y")) \
        .write.mode("errorifexists").parquet(f"{root}/current_calls")
    valid = spark.read.parquet(f"{root}/current_calls").withColumn("label", label_from_outcome("y"))
    labelled = valid.where(F.col("label").isNotNull())
    parts = {
        "table_shape": lambda: profile.table_shape(loaded),
        "missing_profile": lambda: profile.missing_profile(loaded),
        "label_spelling_audit": lambda: spelling(loaded.select("y")),
        "describe_numeric": lambda: profile.describe_numeric(valid, NUMERIC),
        "quartile_summary": lambda: profile.quartile_summary(valid, NUMERIC),
        "class_balance": lambda: profile.class_balance(valid, "y"),
        "category_frequencies": lambda: profile.category_frequencies(valid, CATEGORICAL),
        "positive_class_counts": lambda: profile.positive_class_counts(
            labelled, ["marital", "month", "job", "education"]),
        "category_measure": lambda: profile.category_measure(valid, "month", "campaign"),
        "response_by_prior_outcome": lambda: profile.response_rates(labelled, "poutcome"),
        "histogram": lambda: dist.histogram(valid, NUMERIC, 10),
        "density_histogram": lambda: dist.density_histogram(valid, INDICATORS, 50),
        "kde_curve": lambda: dist.kde_curve(valid, INDICATORS, 200, 3.0),
        "pair_density": lambda: dist.pair_density(valid, NUMERIC, 20),
        "correlation_matrix": lambda: dist.correlation_matrix(valid, NUMERIC),
        "grouped_box_stats": lambda: dist.grouped_box_stats(valid, "duration", ["job", "y"]),
        "grouped_violin": lambda: dist.grouped_violin(valid, "cons_price_idx", "marital", 100, 2.0),
        "scatter_by_class": lambda: scatter_counts(
            labelled.where(F.col("duration").isNotNull()), "campaign", "duration", "label"),
    }
    index = []
    for name, build in parts.items():
        path = f"{root}/{name}"
        build().write.mode("errorifexists").parquet(path)
        index.append((name, path))
    counts = None
    for name, path in index:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("part"), F.lit(path).alias("path"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
