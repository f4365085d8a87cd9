"""Property checks on generated tables: exact answers from the distributed algorithms, whatever the data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callscope.operators import distributions, ranks

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

scores = st.lists(
    st.tuples(st.integers(min_value=0, max_value=12), st.booleans()),
    min_size=1, max_size=60,
)


def brute_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@SETTINGS
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=80),
       buckets=st.integers(min_value=1, max_value=9))
def test_running_totals_any_bucketing(spark, values, buckets):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").groupBy("v").count()
    out = ranks.running_totals(df, [], "v", ["count"], buckets=buckets).collect()
    for r in out:
        assert r.count_before == sum(1 for v in values if v < r.v)
        assert r.count_total == len(values)


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=1, max_size=60))
def test_histogram_counts_every_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = distributions.histogram(df, ["x"], 10).collect()
    assert len(rows) == 10 and sum(r.n for r in rows) == len(values)


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60))
def test_quartiles_match_numpy(spark, values):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    row = ranks.exact_quartiles(df, ["g"], "v").collect()[0]
    q = np.percentile(np.array(values, dtype=float), [25, 50, 75])
    assert (row.q1, row.median, row.q3) == pytest.approx(tuple(q))
    assert not math.isnan(row.median)
