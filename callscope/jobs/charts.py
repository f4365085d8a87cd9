"""Jobs returning the numbers behind the exploratory charts of valid calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.columns import INDICATORS, NUMERIC
from callscope.jobs.common import current_calls
from callscope.operators import distributions as dist


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histogram of every numeric predictor."""
    return dist.histogram(current_calls(spark, data_dir, NUMERIC), NUMERIC, bins=10)


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-area histograms of the five indicators, bins by the Freedman-Diaconis rule (at most 50)."""
    return dist.density_histogram(current_calls(spark, data_dir, INDICATORS), INDICATORS, max_bins=50)


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of the five indicators on 200 points."""
    return dist.kde_curve(current_calls(spark, data_dir, INDICATORS), INDICATORS, points=200, cut=3.0)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on a 20 x 20 grid for every pair of numeric predictors."""
    return dist.pair_density(current_calls(spark, data_dir, NUMERIC), NUMERIC, bins=20)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric predictors."""
    return dist.correlation_matrix(current_calls(spark, data_dir, NUMERIC), NUMERIC)


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which numeric predictors to keep when |r| above 0.9 with an earlier kept one drops a column."""
    return dist.drop_correlated(current_calls(spark, data_dir, NUMERIC), NUMERIC, threshold=0.9)


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of call duration per stored job and outcome."""
    return dist.grouped_box_stats(current_calls(spark, data_dir, ["job", "y", "duration"]), "duration", ["job", "y"])


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose duration lies outside the whiskers of their job and outcome box."""
    calls = current_calls(spark, data_dir, ["job", "y", "duration"])
    return dist.box_outliers(calls, "duration", ["job", "y"], keep=["contact_id"])


def grouped_violin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curve, quartiles and mean of the consumer price index per stored marital status."""
    calls = current_calls(spark, data_dir, ["marital", "cons_price_idx"])
    return dist.grouped_violin(calls, "cons_price_idx", "marital", points=100, cut=2.0)
