"""Data-quality audits and operational reports over loaded call records.

These look at the table as loaded (copies, versions, late loads, stray
spellings) or summarise current calls by day, month, client or campaign.
Each is a grouped aggregate; joins to the campaign calendar use its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import canonical_text
from callscope.operators.joins import checked_small
from callscope.operators.profile import unpivot_text


def label_spelling_audit(df: DataFrame, outcome: str = "y", valid: Sequence[str] = ("yes", "no")) -> DataFrame:
    """Every stored spelling of the outcome with its count, its normalised form and whether that is valid."""
    counts = df.groupBy(outcome).agg(F.count(F.lit(1)).alias("n"))
    norm = canonical_text(outcome)
    return counts.select(outcome, "n", norm.alias("normalised"),
                         F.coalesce(norm.isin(*valid), F.lit(False)).alias("valid"))


def duplicate_versions_report(df: DataFrame, key: str = "contact_id", order: str = "loaded_at",
                              outcome: str = "y") -> DataFrame:
    """Keys stored in more than one row: rows, distinct versions, first and last load, outcome change.

    ``y_changed`` compares the outcome of the earliest and the latest version
    after trimming and lower-casing; null if either is null. Single aggregate,
    combined map-side.
    """
    o = canonical_text(outcome)
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(order).alias("n_versions"),
        F.min(order).alias("first_loaded"),
        F.max(order).alias("last_loaded"),
        F.min_by(F.struct(o.alias("o")), F.col(order)).alias("_first"),
        F.max_by(F.struct(o.alias("o")), F.col(order)).alias("_last"),
    ).where(F.col("n_rows") > 1)
    changed = F.when(F.col("_first.o").isNotNull() & F.col("_last.o").isNotNull(),
                     F.col("_first.o") != F.col("_last.o"))
    return agg.select(key, "n_rows", "n_versions", "first_loaded", "last_loaded", changed.alias("y_changed"))


def late_arrival_report(df: DataFrame, by: str = "campaign_id", event: str = "call_ts", loaded: str = "loaded_at",
                        late_hours: float = 48.0) -> DataFrame:
    """Per group: rows, rows loaded more than ``late_hours`` after the event, their share, the longest delay."""
    delay_h = F.timestamp_diff("MICROSECOND", F.col(event), F.col(loaded)) / 3.6e9
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_h > late_hours).alias("n_late"),
        F.max(delay_h).alias("max_delay_hours"),
    )
    return agg.select(by, "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                      "max_delay_hours")


def level_hygiene_report(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = ("NULL", "None")) -> DataFrame:
    """Spellings that differ from their canonical form (trimmed, lower-cased), are empty, or are null tokens."""
    long = unpivot_text(df, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    canon = canonical_text("value")
    flagged = (F.col("value") != canon) | (F.col("value") == F.lit("")) | F.col("value").isin(*tokens)
    return counts.where(flagged).select("feature", "value", canon.alias("canonical"), "n")


def indicator_consistency(df: DataFrame, cols: Sequence[str], ts: str = "call_ts") -> DataFrame:
    """Months where an indicator does not have exactly one usable value, or has missing cells."""
    month = F.trunc(F.to_date(F.col(ts)), "month")
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]
    long = df.select(month.alias("month_start"), F.inline(F.array(*items)))
    missing = F.col("v").isNull() | F.isnan(F.col("v"))
    agg = long.groupBy("feature", "month_start").agg(
        F.count_distinct(F.when(~missing, F.col("v"))).alias("n_values"),
        F.count_if(missing).alias("n_missing"),
    )
    return agg.where((F.col("n_values") != 1) | (F.col("n_missing") > 0))


def approx_distinct_by(df: DataFrame, by: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct ``value`` per group (relative error ``rsd``)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(value, rsd).alias("clients"),
    )


def daily_volume(df: DataFrame, ts: str = "call_ts", label: str = "label", duration: str | None = "duration") -> DataFrame:
    """Per calendar day of the call: calls, labelled calls, subscriptions and total duration."""
    aggs = [
        F.count(F.lit(1)).alias("n_calls"),
        F.count(label).alias("n_labelled"),
        F.count_if(F.col(label) == 1.0).alias("n_yes"),
    ]
    if duration:
        aggs.append(F.coalesce(F.sum(duration), F.lit(0)).cast("bigint").alias("total_duration"))
    return df.groupBy(F.to_date(F.col(ts)).alias("call_date")).agg(*aggs)


def monthly_response(df: DataFrame, ts: str = "call_ts", label: str = "label") -> DataFrame:
    """Per calendar month of the call: calls, labelled calls, subscriptions and the response rate."""
    agg = df.groupBy(F.trunc(F.to_date(F.col(ts)), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(label).alias("n_labelled"),
        F.count_if(F.col(label) == 1.0).alias("n_yes"),
    )
    return agg.select("month_start", "n_calls", "n_labelled", "n_yes",
                      F.when(F.col("n_labelled") > 0, F.col("n_yes") / F.col("n_labelled")).alias("response_rate"))


def client_history(df: DataFrame, client: str = "client_id", label: str = "label") -> DataFrame:
    """Per client: calls, distinct campaigns, first and last call, ever subscribed, total duration."""
    return df.groupBy(client).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.min("call_ts").alias("first_call"),
        F.max("call_ts").alias("last_call"),
        F.coalesce(F.max(F.col(label) == 1.0), F.lit(False)).alias("ever_yes"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_duration"),
    )


def campaign_rates(calls: DataFrame, campaigns: DataFrame, label: str = "label") -> DataFrame:
    """Per campaign of the calendar: calls, subscriptions, response rate and share of matched calls.

    Calls are aggregated per campaign first (one row per campaign), then
    joined to the calendar, so the join never sees call rows.
    """
    per = calls.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(label).alias("_n_lab"),
        F.count_if(F.col(label) == 1.0).alias("n_yes"),
    )
    known = campaigns.select("campaign_id", "code", "product", "channel")
    out = known.join(per, "campaign_id", "left").fillna(0, ["n_calls", "_n_lab", "n_yes"])
    total = F.sum("n_calls").over(Window.partitionBy())
    return out.select(
        "campaign_id", "code", "product", "channel",
        F.col("n_calls").cast("bigint").alias("n_calls"), F.col("n_yes").cast("bigint").alias("n_yes"),
        F.when(F.col("_n_lab") > 0, F.col("n_yes") / F.col("_n_lab")).alias("response_rate"),
        F.when(total > 0, F.col("n_calls") / total).alias("call_share"),
    )


def target_attainment(calls: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign of the calendar: planned target, calls made, attainment and the window length in days."""
    per = calls.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_calls"))
    out = campaigns.select("campaign_id", "target_calls", "starts_on", "ends_on").join(per, "campaign_id", "left")
    n = F.coalesce(F.col("n_calls"), F.lit(0)).cast("bigint")
    return out.select(
        "campaign_id", "target_calls", n.alias("n_calls"),
        F.when(F.col("target_calls") > 0, n / F.col("target_calls")).alias("attainment"),
        (F.datediff("ends_on", "starts_on") + 1).cast("int").alias("days"),
    )


def window_violations(calls: DataFrame, campaigns: DataFrame, slack_days: int = 1) -> DataFrame:
    """Calls outside their campaign's window by more than ``slack_days``, or naming no known campaign.

    The calendar is small (one row per campaign); it is broadcast after a
    size check, so the campaign key, which may hold a third of all calls,
    never drives a shuffle join.
    """
    cal, small = checked_small(campaigns.select("campaign_id", "starts_on", "ends_on"))
    cal = F.broadcast(cal) if small else cal
    d = F.to_date(F.col("call_ts"))
    joined = calls.select("contact_id", "campaign_id", d.alias("call_date")).join(cal, "campaign_id", "left")
    reason = (
        F.when(F.col("starts_on").isNull(), F.lit("unknown_campaign"))
        .when(F.col("call_date") < F.date_sub("starts_on", slack_days), F.lit("before_start"))
        .when(F.col("call_date") > F.date_add("ends_on", slack_days), F.lit("after_end"))
    )
    return joined.select("contact_id", "campaign_id", "call_date", reason.alias("reason")) \
                 .where(F.col("reason").isNotNull())


def resent_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose exact text occurs more than once: count, files, and the first place it occurs."""
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != F.lit("")))
    agg = data.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("file_name").alias("n_files"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
    ).where(F.col("n") > 1)
    return agg.select("line", "n", "n_files", F.col("_first.file_name").alias("first_file"),
                      F.col("_first.line_no").alias("first_line_no"))


def note_mentions(calls: DataFrame) -> DataFrame:
    """Per campaign: calls, calls with an agent note, and notes on callbacks, complaints and competitors' offers.

    Words are runs of letters and digits; case and what stands between them
    do not matter. A call counts once per column.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower("agent_note"), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    said = {
        "n_callback": words.rlike(" (callback|call back) "),
        "n_complaint": words.contains(" complain"),
        "n_competitor": words.rlike(" (elsewhere|competitors?) "),
    }
    flagged = said["n_callback"] | said["n_complaint"] | said["n_competitor"]
    return calls.groupBy("campaign_id").agg(
        F.count("*").alias("n_calls"), F.count("agent_note").alias("n_notes"),
        *[F.count_if(c).alias(name) for name, c in said.items()], F.count_if(flagged).alias("n_flagged"),
    )
