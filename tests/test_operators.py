"""Operators on small hand-built tables: edge cases, and brute-force checks of the distributed algorithms."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from callscope.operators import distributions, profile, ranks
from callscope.operators.sampling import keyed_split, oversample_minority
from callscope.operators.versions import latest_rows
from callscope.plans import models
from callscope.plans.features import fit_scaler, level_table, one_hot_long, preparation_stages


def test_linear_quartiles(spark):
    df = spark.createDataFrame([(x,) for x in [1, 2, 3, 4]], "x int")
    row = profile.quartile_summary(df, ["x"]).collect()[0]
    assert row.q1 == pytest.approx(1.75) and row.median == pytest.approx(2.5) and row.q3 == pytest.approx(3.25)


def test_quartiles_match_numpy_on_random_groups(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), float(rnd.randint(0, 40))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in ranks.exact_quartiles(df, ["g"], "v").collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        q = np.percentile(vals, [25, 50, 75])
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx(tuple(q))


@pytest.mark.parametrize("ranges", [{"buckets": 7}, {}, {"per_range": 5}])
def test_running_totals_match_brute_force(spark, ranges):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), float(rnd.randint(0, 300)), rnd.randint(1, 5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double, c long").groupBy("g", "v").agg(F.sum("c").alias("c"))
    out = ranks.running_totals(df, ["g"], "v", ["c"], descending=True, **ranges).collect()
    table = {}
    for r in df.collect():
        table.setdefault(r.g, []).append((r.v, r.c))
    for r in out:
        vals = table[r.g]
        assert r.c_before == sum(c for v, c in vals if v > r.v)
        assert r.c_total == sum(c for _, c in vals)


def test_missing_profile_rules(spark):
    # made-up text values chosen to hit each branch of the rule
    texts = ["ok", None, "", "None", "NULLABLE", "null", "unknown", "NaN", " ", "nonexistent"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert profile.missing_profile(df).collect()[0].n_missing == 4
    nums = spark.createDataFrame([(1, 1.0), (None, float("nan")), (3, None)], "i int, d double")
    got = {r.feature: r.n_missing for r in profile.missing_profile(nums).collect()}
    assert got == {"i": 1, "d": 2}


def test_histogram_bins_and_empty_bins(spark):
    df = spark.createDataFrame([(x,) for x in [0, 1, 2, 5, 9, 10]], "x int")
    got = [r.n for r in distributions.histogram(df, ["x"], 10).orderBy("bin").collect()]
    assert got == [1, 1, 1, 0, 0, 1, 0, 0, 0, 2]


def test_histogram_constant_column_and_nulls(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,), (float("nan"),)], "x double")
    rows = distributions.histogram(df, ["x"], 10).orderBy("bin").collect()
    assert sum(r.n for r in rows) == 2 and rows[5].n == 2
    assert rows[0].lo == pytest.approx(2.5) and rows[-1].hi == pytest.approx(3.5)


def test_density_histogram_integrates_to_one(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 5, 9, 10]], "x double")
    rows = distributions.density_histogram(df, ["x"], 50).collect()
    assert len(rows) == 2
    assert all(r.density == pytest.approx(0.1) for r in rows)
    assert sum(r.density * (r.hi - r.lo) for r in rows) == pytest.approx(1.0)


def test_kde_matches_direct_formula(spark):
    xs = [1, 2, 3, 3, 7]
    df = spark.createDataFrame([(x,) for x in xs], "x int")
    rows = distributions.kde_curve(df, ["x"], points=50, cut=3.0).orderBy("point").collect()
    h = np.std(xs, ddof=1) * len(xs) ** (-0.2)
    for r in rows:
        expect = sum(math.exp(-(((r.x - x) / h) ** 2) / 2) for x in xs) / (len(xs) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(expect, rel=1e-9)
    assert rows[0].x == pytest.approx(min(xs) - 3 * h) and rows[-1].x == pytest.approx(max(xs) + 3 * h)
    one = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    h3 = distributions.kde_curve(one, ["x"], points=200).collect()
    assert len(h3) == 200
    assert np.std([1, 2, 3], ddof=1) * 3 ** (-0.2) == pytest.approx(0.802742, rel=1e-5)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "x int, c int")
    got = {(r.feature_x, r.feature_y): r.r for r in distributions.correlation_matrix(df, ["x", "c"]).collect()}
    assert got[("x", "c")] is None and got[("c", "c")] is None and got[("x", "x")] == 1.0


def test_correlation_matches_numpy(spark):
    rnd = random.Random(1)
    rows = [(rnd.random(), rnd.random()) for _ in range(200)]
    rows = [(a, a * 0.5 + b) for a, b in rows]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r.feature_x, r.feature_y): r.r for r in distributions.correlation_matrix(df, ["a", "b"]).collect()}
    expect = np.corrcoef(np.array(rows).T)[0, 1]
    assert got[("a", "b")] == pytest.approx(expect) and got[("b", "a")] == pytest.approx(expect)


def test_drop_correlated_keeps_first(spark):
    rows = [(float(i), 2.0 * i + 1, float((i * 7) % 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r.feature: (r.kept, r.partner) for r in distributions.drop_correlated(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (True, None), "b": (False, "a"), "c": (True, None)}


@pytest.mark.parametrize("values, expect", [
    ([1, 2, 3, 4, 5, 6, 100], (2.0, 4.0, 6.0, 1, 6)),
    ([1, 2, 3, 4, 5, 6], (2.0, 3.5, 5.0, 1, 6)),
    ([7], (7.0, 7.0, 7.0, 7, 7)),
])
def test_grouped_box_stats(spark, values, expect):
    df = spark.createDataFrame([("g", v) for v in values], "g string, x int")
    r = distributions.grouped_box_stats(df, "x", ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi) == expect


def test_box_outliers_null_group(spark):
    rows = [(None, v) for v in [1, 2, 3, 4, 5, 6, 100]] + [("a", 1)]
    df = spark.createDataFrame(rows, "g string, x int")
    out = distributions.box_outliers(df, "x", ["g"]).collect()
    assert [(r.g, r.x, r.side) for r in out] == [(None, 100, "high")]


def test_keyed_split_is_stable_and_complete(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "contact_id")
    a = keyed_split(df, "contact_id").collect()
    b = keyed_split(df.repartition(7), "contact_id").collect()
    assert sorted(a) == sorted(b)
    share = sum(r.is_train for r in a) / len(a)
    assert abs(share - 0.7) < 0.01
    folds = [r.fold for r in a if r.is_train]
    assert all(abs(folds.count(k) / len(folds) - 0.2) < 0.01 for k in range(5))
    assert all(r.fold is None for r in a if not r.is_train)


def test_oversample_copies(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 3 else 0.0) for i in range(10)], "contact_id long, label double")
    out = oversample_minority(df, "label").collect()
    pos = [r for r in out if r.label == 1.0]
    assert len(pos) == 3 * 2 and len([r for r in out if r.label == 0.0]) == 7
    assert {r.copy for r in pos} == {1, 2}


def test_latest_rows_hot_key(spark):
    rows = [(1, i % 3, f"v{i % 3}") for i in range(3000)] + [(2, 5, "x")]
    df = spark.createDataFrame(rows, "contact_id long, loaded_at int, y string")
    got = {r.contact_id: (r.loaded_at, r.y) for r in latest_rows(df).collect()}
    assert got == {1: (2, "v2"), 2: (5, "x")}


def test_levels_and_one_hot(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None)], "contact_id long, v string")
    levels = {r.value: r.idx for r in level_table(df, ["v"]).collect()}
    assert levels == {"c": 0, "a": 1, "b": 2}
    hot = {r.contact_id: (r.width, r.hot_slot) for r in one_hot_long(df, "contact_id", ["v"]).collect()}
    assert hot == {1: (2, None), 2: (2, 1), 3: (2, 0), 4: (2, 0), 5: (2, None)}


def test_unseen_level_is_all_zeros(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    train = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 1.0), ("c", 1.0)], "v string, x double")
    prep = Pipeline(stages=preparation_stages(["v"], ["x"], keep_unseen=True)).fit(train)
    new = spark.createDataFrame([("z", 2.0), (" C", 3.0)], "v string, x double")
    got = [list(r.f) for r in prep.transform(new).select(vector_to_array("features").alias("f")).collect()]
    assert got == [[0.0, 0.0, 0.0, 2.0], [1.0, 0.0, 0.0, 3.0]]


def test_scaler_divides_without_centring(spark):
    df = spark.createDataFrame([(Vectors.dense([2.0, 5.0]),), (Vectors.dense([4.0, 5.0]),),
                                (Vectors.dense([6.0, 5.0]),)], ["features"])
    out = fit_scaler(df).transform(df).collect()
    assert [list(r.scaled) for r in out] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_silhouette_example(spark):
    rows = [(Vectors.dense([0.0, 0.0]), 0), (Vectors.dense([2.0, 0.0]), 0),
            (Vectors.dense([10.0, 0.0]), 1), (Vectors.dense([12.0, 0.0]), 1)]
    df = spark.createDataFrame(rows, ["f", "cluster"])
    assert models.silhouette(df, "f", "cluster") == pytest.approx(0.959216, abs=1e-6)


def test_empty_input_gives_zero_counts(spark):
    df = spark.createDataFrame([], "x int, y double")
    rows = {r.feature: r for r in profile.describe_numeric(df, ["x", "y"]).collect()}
    assert rows["x"].n == 0 and rows["x"].mean is None
    assert distributions.histogram(df, ["x"]).count() == 0
    assert profile.table_shape(df).collect()[0].n_rows == 0


def test_train_test_split_is_disjoint_and_complete(spark):
    from callscope.operators.sampling import train_test_split

    df = spark.range(0, 5000).withColumnRenamed("id", "contact_id")
    for key in ("contact_id", None):
        train, test = train_test_split(df, (0.7, 0.3), 2018, key)
        a = {r.contact_id for r in train.collect()}
        b = {r.contact_id for r in test.collect()}
        assert not (a & b) and len(a | b) == 5000 and abs(len(a) / 5000 - 0.7) < 0.03


def test_approx_quartiles_rank_error(spark):
    rnd = random.Random(9)
    values = [rnd.gauss(0, 1) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = profile.approx_quartile_summary(df, ["x"]).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        ranks_of_q = [i + 1 for i, v in enumerate(ordered) if v == q]
        assert ranks_of_q and min(abs(r - p * n) for r in ranks_of_q) <= 0.001 * n
    assert row.n == n and row.q1 <= row.median <= row.q3


def test_ranges_of_unusual_numbers(spark):
    values = [-math.inf, -1.0, 0.0, 2.0, 5.0, math.inf, math.nan]
    df = spark.createDataFrame([(v, 1) for v in values], "x double, n int")
    for descending in (False, True):
        rows = sorted(ranks.running_totals(df, [], "x", ["n"], descending, buckets=5).collect(), key=lambda r: r.n_before)
        assert [str(r.x) for r in rows] == [str(v) for v in (reversed(values) if descending else values)]
