"""Stored histories and summaries: the same whatever the order of the loads, and right for any moment or period."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from callscope.jobs import forecasts
from callscope.operators.versions import latest_rows
from callscope.sources import call_history, reach
from callscope.sources.tables import campaign_calls


def test_history_does_not_depend_on_the_loads(spark, small_dir):
    calls = campaign_calls(spark, small_dir, ["contact_id", "loaded_at", "y", "duration"])
    whole, parts = (tempfile.mkdtemp(prefix="history-") + "/table" for _ in range(2))
    n = call_history.add_versions(spark, calls, whole)
    assert n == calls.distinct().count()
    # Newer versions first, one part twice.
    late = F.col("loaded_at") > F.lit(dt.datetime(2009, 1, 1)).cast("timestamp_ntz")
    assert call_history.add_versions(spark, calls.where(late), parts) + call_history.add_versions(spark, calls, parts) == n
    assert call_history.add_versions(spark, calls.where(~late), parts) == 0
    one, two = (sorted(map(tuple, call_history.version_history(spark, p).select("contact_id", "loaded_at", "valid_to", "is_current").collect()), key=str) for p in (whole, parts))
    assert one == two and len(one) == n
    for moment in (dt.datetime(2007, 1, 1), dt.datetime(2009, 3, 3), dt.datetime(2030, 1, 1)):
        then = F.lit(moment).cast("timestamp_ntz")
        valid = call_history.version_history(spark, parts).where((F.col("loaded_at") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        expected = sorted(map(tuple, latest_rows(calls.where(F.col("loaded_at") <= then)).select("contact_id", "loaded_at").collect()))
        assert sorted(map(tuple, call_history.calls_at(spark, parts, moment).select("contact_id", "loaded_at").collect())) == expected
        assert sorted(map(tuple, valid.select("contact_id", "loaded_at").collect())) == expected


def test_client_reach(spark, small_dir):
    calls = campaign_calls(spark, small_dir, ["client_id", "call_ts", "contact_id"])
    path = tempfile.mkdtemp(prefix="reach-") + "/daily"
    reach.add_reach(calls.where("contact_id % 2 = 0"), path)
    reach.add_reach(calls, path)
    rows = calls.select("client_id", F.to_date("call_ts").alias("day")).distinct().collect()

    def exact(first, last):
        return len({r.client_id for r in rows if first <= r.day <= last})

    def near(found, true):
        return abs(found - true) <= (0.05 * true if true >= 1000 else 10)

    found = reach.clients_by_period(spark, path).collect()
    months = sorted({r.day.replace(day=1) for r in rows})
    assert {(r.from_month, r.to_month) for r in found} == {(a, b) for a in months for b in months if a <= b}
    assert all(near(r.clients, exact(r.from_month, r.to_month + dt.timedelta(days=31 - 1 if r.to_month.month in (1, 3, 5, 7, 8, 10, 12) else 27))) for r in found
               if r.to_month.month in (1, 3, 5, 7, 8, 10, 12))
    for first, last in ((dt.date(2008, 6, 3), dt.date(2008, 8, 20)), (dt.date(2009, 1, 1), dt.date(2010, 12, 31)), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))):
        assert near(reach.clients_between(spark, path, first, last), exact(first, last))


def test_calibrated_scores(spark, mid_dir):
    scored = forecasts.calibrate_call_scores(spark, mid_dir).toPandas()
    test = scored[scored.source == "test"]
    assert len(test) and test.label.notna().all() and scored.calibrated.between(0, 1).all()
    assert (scored.source == "pending").sum() == spark.read.parquet(f"{mid_dir}/pending_calls.parquet").count()
    assert abs(test.calibrated.mean() - test.label.mean()) <= 0.03
    ordered = scored.sort_values("score")
    assert (ordered.calibrated.diff().dropna() >= -1e-12).all()
    assert (scored.groupby("score").calibrated.nunique() == 1).all()
