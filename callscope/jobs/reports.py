"""Operational reports and data-quality audits over calls, campaigns and export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.columns import INDICATORS
from callscope.jobs.common import current_calls, labelled_calls
from callscope.operators import audits
from callscope.operators.profile import response_rates
from callscope.session import run_path
from callscope.sources import reach
from callscope.sources.tables import campaign_calls, campaigns, export_lines


def response_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly call volume and response rate by the calendar month of the call."""
    calls = labelled_calls(spark, data_dir, ["call_ts"], only_labelled=False)
    return audits.monthly_response(calls, "call_ts", "label")


def response_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign of the calendar: product, channel, calls, response rate and share of calls."""
    calls = labelled_calls(spark, data_dir, ["campaign_id"], only_labelled=False)
    return audits.campaign_rates(calls, campaigns(spark, data_dir))


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, labelled calls, subscriptions and total duration per calendar day of the call."""
    calls = labelled_calls(spark, data_dir, ["call_ts", "duration"], only_labelled=False)
    return audits.daily_volume(calls, "call_ts", "label", "duration")


def duplicate_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls stored more than once: copies, versions, load span and whether the outcome changed."""
    return audits.duplicate_versions_report(campaign_calls(spark, data_dir, ["contact_id", "loaded_at", "y"]))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: stored rows, rows loaded over 48 hours after the call, and the longest delay."""
    rows = campaign_calls(spark, data_dir, ["campaign_id", "call_ts", "loaded_at"])
    return audits.late_arrival_report(rows, "campaign_id", "call_ts", "loaded_at", 48.0)


def client_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: calls, campaigns, first and last call, ever subscribed, total duration."""
    calls = labelled_calls(spark, data_dir, ["client_id", "campaign_id", "call_ts", "duration"], only_labelled=False)
    return audits.client_history(calls, "client_id", "label")


def level_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of job, marital, education and y that differ from their canonical form."""
    cols = ["job", "marital", "education", "y"]
    return audits.level_hygiene_report(campaign_calls(spark, data_dir, cols), cols)


def indicator_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where an economic indicator has other than one value, or missing cells."""
    rows = campaign_calls(spark, data_dir, ["call_ts", *INDICATORS])
    return audits.indicator_consistency(rows, INDICATORS, "call_ts")


def approx_distinct_clients_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and an estimate of distinct clients per campaign (HyperLogLog++, 1% error)."""
    rows = campaign_calls(spark, data_dir, ["campaign_id", "client_id"])
    return audits.approx_distinct_by(rows, "campaign_id", "client_id", rsd=0.01)


def campaign_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid calls dated outside their campaign's window by more than a day, or of no known campaign."""
    calls = current_calls(spark, data_dir, ["campaign_id", "call_ts"])
    return audits.window_violations(calls, campaigns(spark, data_dir), slack_days=1)


def campaign_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's valid calls against its planned target."""
    calls = current_calls(spark, data_dir, ["campaign_id"])
    return audits.target_attainment(calls, campaigns(spark, data_dir))


def export_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data lines sent more than once, with where they first occur."""
    return audits.resent_lines(export_lines(spark, data_dir))



def repeat_contact_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate by how many earlier calls the same client had received (10 and more pooled).

    Earlier calls are the client's valid calls with a strictly earlier call
    time, across all campaigns. They are counted with distributed running
    totals per client over call time, so a client with a very large share of
    the calls is split over time ranges instead of landing in one task.
    """
    from pyspark.sql import functions as F

    from callscope.operators.joins import join_on_keys
    from callscope.operators.ranks import running_totals

    calls = labelled_calls(spark, data_dir, ["client_id", "call_ts"], only_labelled=False)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    calls = calls.withColumn("t_us", F.timestamp_diff("MICROSECOND", epoch, F.col("call_ts").cast("timestamp_ntz")))
    per_time = calls.groupBy("client_id", "t_us").agg(F.count(F.lit(1)).alias("cnt"))
    before = running_totals(per_time, ["client_id"], "t_us", ["cnt"]).select("client_id", "t_us", "cnt_before")
    joined = join_on_keys(calls.where(F.col("label").isNotNull()), before, ["client_id", "t_us"])
    grouped = joined.withColumn("prior_calls", F.least(F.col("cnt_before"), F.lit(10)).cast("int"))
    return response_rates(grouped, "prior_calls")


def agent_note_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, how many current calls have a note on a callback, a complaint or a competitor's offer."""
    return audits.note_mentions(current_calls(spark, data_dir, ["campaign_id", "agent_note"]))


def client_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many different clients were called in every period of whole months, from daily summaries."""
    path = run_path(spark, "client_reach")
    reach.add_reach(campaign_calls(spark, data_dir, ["client_id", "call_ts"]), path)
    return reach.clients_by_period(spark, path)
