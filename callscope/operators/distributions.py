"""The numbers behind distribution charts, computed as Spark aggregates.

Each chart of an exploratory profile (histograms, density curves, scatter
matrices, box and violin plots) contains an aggregation; these operators
return that aggregation as a small table instead of drawing it. Per-column
bounds and bandwidths are computed first, joined back as a broadcast table
whose size is the number of columns (or groups x grid points), and the rows
are then counted in one grouped pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import bin_index, usable_number
from callscope.operators.joins import checked_small, join_on_keys
from callscope.operators.profile import unpivot_values
from callscope.operators.ranks import (
    exact_quartiles,
    value_counts,
    values_at_positions,
)

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _range_bounds(stats: DataFrame) -> DataFrame:
    """Add the bin range ``lo``/``hi``: ``[min, max]``, widened to ``x +- 0.5`` for a constant column."""
    const = F.col("min") == F.col("max")
    return stats.withColumn("lo", F.when(const, F.col("min") - 0.5).otherwise(F.col("min"))) \
                .withColumn("hi", F.when(const, F.col("max") + 0.5).otherwise(F.col("max")))


def _binned_counts(long: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per ``(keys, bin)`` of the usable values, bins from ``stats`` (``lo``, ``hi``, ``bins``)."""
    joined = long.where(F.col("v").isNotNull()).join(F.broadcast(stats.select(*keys, "lo", "hi", "bins")), list(keys))
    return joined.select(*keys, bin_index(F.col("v"), F.col("lo"), F.col("hi"), F.col("bins")).alias("bin")) \
                 .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))


def _all_bins(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``(keys, bin)`` for bins ``0 .. bins - 1``, with the bin edges."""
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    grid = stats.select(*keys, "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.select(
        *keys, "bin", "bins",
        (F.col("lo") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("hi"))
         .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("hi"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column over its usable values: ``(feature, bin, lo, hi, n)``.

    Every bin from 0 to ``bins - 1`` has a row (empty bins count 0); a column
    with no usable value has no rows.
    """
    long = unpivot_values(df, cols)
    stats = long.groupBy("feature").agg(F.min("v").alias("min"), F.max("v").alias("max")) \
                .where(F.col("min").isNotNull())
    stats = _range_bounds(stats).withColumn("bins", F.lit(bins))
    counts = _binned_counts(long, stats, ["feature"])
    grid = _all_bins(stats, ["feature"])
    out = grid.join(counts, ["feature", "bin"], "left")
    return out.select("feature", F.col("bin").cast("int").alias("bin"), "lo", "hi",
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def density_histogram(df: DataFrame, cols: Sequence[str], max_bins: int = 50) -> DataFrame:
    """Unit-area histogram with the Freedman-Diaconis bin count: ``(feature, bin, lo, hi, density)``.

    ``bins = ceil((max - min) / (2 * IQR * n^(-1/3)))``, or ``floor(sqrt(n))``
    when the IQR is 0, clamped to ``1 .. max_bins``; the IQR uses linear
    quartiles. ``density = count / (n * width)``.
    """
    long = unpivot_values(df, cols)
    base = long.groupBy("feature").agg(F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max")) \
               .where(F.col("n") > 0)
    quart = exact_quartiles(long, ["feature"], "v").select("feature", "q1", "q3")
    stats = base.join(quart, "feature")
    iqr = F.col("q3") - F.col("q1")
    fd = F.ceil((F.col("max") - F.col("min")) / (2.0 * iqr * F.pow(F.col("n").cast("double"), -1.0 / 3.0)))
    raw = F.when(iqr > 0, fd).otherwise(F.floor(F.sqrt(F.col("n").cast("double"))))
    stats = _range_bounds(stats).withColumn("bins", F.least(F.greatest(raw, F.lit(1)), F.lit(max_bins)).cast("int"))
    counts = _binned_counts(long, stats, ["feature"])
    grid = _all_bins(stats, ["feature"]).join(F.broadcast(stats.select("feature", "n")), "feature")
    out = grid.join(counts.withColumnRenamed("n", "cnt"), ["feature", "bin"], "left")
    dens = F.coalesce(F.col("cnt"), F.lit(0)) / (F.col("n") * (F.col("hi") - F.col("lo")))
    return out.select("feature", F.col("bin").cast("int").alias("bin"), "lo", "hi", dens.alias("density"))


def _kde(counts: DataFrame, stats: DataFrame, keys: Sequence[str], points: int, cut: float) -> DataFrame:
    """Gaussian density on an even grid per group, from value counts and ``n``, ``sd``, ``min``, ``max``.

    Each distinct value contributes ``cnt * exp(-((g - x) / h)^2 / 2)`` to
    each grid point ``g``; ``h = sd * n^(-1/5)``. The grid is generated
    inside each row (``points`` per distinct value) and summed by a grouped
    aggregate, so only distinct values, never all rows, meet the grid.
    """
    h = F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)
    st = stats.where((F.col("n") >= 2) & F.col("sd").isNotNull()).withColumn("h", h).where(F.col("h") > 0)
    st = st.withColumn("g0", F.col("min") - cut * F.col("h")) \
           .withColumn("step", ((F.col("max") + cut * F.col("h")) - (F.col("min") - cut * F.col("h"))) / (points - 1))
    joined = join_on_keys(counts, st.select(*keys, "h", "g0", "step", "n"), keys)
    grid = joined.select(*keys, "v", "cnt", "h", "g0", "step", "n",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = F.col("g0") + F.col("point") * F.col("step")
    contrib = F.col("cnt") * F.exp(-F.pow((g - F.col("v")) / F.col("h"), 2) / 2.0)
    summed = grid.groupBy(*keys, "point").agg(
        F.sum(contrib).alias("_s"),
        F.first("h").alias("h"), F.first("g0").alias("g0"), F.first("step").alias("step"), F.first("n").alias("n"),
    )
    return summed.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.col("_s") / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI))).alias("density"),
    )


def kde_curve(df: DataFrame, cols: Sequence[str], points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of each column on ``points`` grid values: ``(feature, point, x, density)``.

    Bandwidth ``h = stddev_samp * n^(-1/5)`` (Scott); the grid runs from
    ``min - cut * h`` to ``max + cut * h``. Columns with ``n < 2`` or ``h = 0``
    have no rows.
    """
    long = unpivot_values(df, cols).where(F.col("v").isNotNull())
    stats = long.groupBy("feature").agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max"))
    counts = value_counts(long, ["feature"], "v")
    return _kde(counts, stats, ["feature"], points, cut)


def grouped_violin(df: DataFrame, value: str, by: str, points: int = 100, cut: float = 2.0) -> DataFrame:
    """Density curve per group plus its linear quartiles and mean (the numbers of a violin plot).

    Groups are the stored values of ``by`` (null is a group). Returns
    ``(by, point, x, density, q1, median, q3, mean)``.
    """
    long = df.select(F.col(by), usable_number(df, value).alias("v")).where(F.col("v").isNotNull())
    stats = long.groupBy(by).agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("min"),
        F.max("v").alias("max"), F.avg("v").alias("mean"))
    counts = value_counts(long, [by], "v")
    curve = _kde(counts, stats, [by], points, cut)
    quart = exact_quartiles(long, [by], "v").drop("n")
    extra = join_on_keys(quart, stats.select(by, "mean"), [by])
    out = join_on_keys(curve, extra, [by], "left")
    return out.select(by, "point", "x", "density", "q1", "median", "q3", "mean")


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid for every unordered pair of columns.

    Returns ``(feature_x, feature_y, bin_x, bin_y, n)`` for non-empty cells,
    ``feature_x`` listed before ``feature_y``. A row counts for a pair when
    both values are usable. Rows that fall into the same bins of all columns
    are counted first, inside each task, and only these counts are spread over
    the pairs. The column bounds are a subquery of the same plan, which reuses
    the shuffle below ``df``.
    """
    usable = [usable_number(df, c) for c in cols]
    # One array, so that the plan holds a single subquery.
    bounds = df.agg(F.array(*[F.struct(F.min(v).alias("mn"), F.max(v).alias("mx")) for v in usable])).scalar()

    def bin_of(v: Column, b: Column) -> Column:
        half = F.when(b["mn"] == b["mx"], 0.5).otherwise(0.0)
        return bin_index(v, b["mn"] - half, b["mx"] + half, bins)

    rows = df.select(F.array(*usable).alias("values"), bounds.alias("bounds"))
    alike = rows.select(F.zip_with("values", "bounds", bin_of).alias("bins")).groupBy("bins").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[
        F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"), F.get("bins", F.lit(i)).alias("bin_x"), F.get("bins", F.lit(j)).alias("bin_y"))
        for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j
    ])
    return alike.select(F.inline(cells), "n").where("bin_x is not null and bin_y is not null") \
                .groupBy("feature_x", "feature_y", "bin_x", "bin_y").agg(F.sum("n").alias("n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson's r for every ordered pair, over rows where both values are usable.

    Returns ``(feature_x, feature_y, n, r)``; ``r`` is null when ``n < 2`` or a
    column is constant on those rows (never a division error). Rows are grouped
    by which of their values are usable, which gives few groups; each holds the
    means and covariances of all columns, computed in one pass. A pair then
    combines the groups in which both columns are usable.
    """
    usable = {c: usable_number(df, c) for c in cols}
    values = df.select(*[usable[c].alias(f"v{i}") for i, c in enumerate(cols)])
    pattern = F.concat(*[F.when(F.col(f"v{i}").isNull(), "0").otherwise("1") for i in range(len(cols))])
    at = range(len(cols))
    groups = values.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"v{i}").alias(f"m{i}") for i in at],
        *[F.var_pop(f"v{i}").alias(f"c{i}_{i}") for i in at],
        *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i in at for j in at if i < j],
    )
    items = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"m{i}").alias("mx"), F.col(f"m{j}").alias("my"),
                 F.col(f"c{i}_{i}").alias("cxx"), F.col(f"c{j}_{j}").alias("cyy"), F.col(f"c{i}_{j}").alias("cxy"))
        for i in at for j in at if i <= j
    ])
    # One row per pair and pattern; a group's covariance counts around the pair's overall means.
    parts = groups.select("n", F.inline(items)).withColumn("n", F.when(F.col("cxy").isNotNull(), F.col("n")).otherwise(0))
    pair = Window.partitionBy("i", "j")
    for m in ("mx", "my"):
        parts = parts.withColumn(f"{m}_off", F.col(m) - F.sum(F.col(m) * F.col("n")).over(pair) / F.nullif(F.sum("n").over(pair), F.lit(0)))

    def total(c: str, a: str, b: str) -> Column:
        return F.sum(F.col("n") * (F.col(c) + F.col(f"{a}_off") * F.col(f"{b}_off"))).alias(c)

    mom = parts.groupBy("i", "j").agg(F.sum("n").alias("n"), total("cxx", "mx", "mx"), total("cyy", "my", "my"), total("cxy", "mx", "my"))
    ok = (F.col("n") >= 2) & (F.col("cxx") > 0) & (F.col("cyy") > 0)
    r = F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        ok, F.least(F.greatest(F.col("cxy") / F.sqrt("cxx") / F.sqrt("cyy"), F.lit(-1.0)), F.lit(1.0)))
    both = F.array_distinct(F.array(F.struct(F.col("i").alias("x"), F.col("j").alias("y")), F.struct(F.col("j").alias("x"), F.col("i").alias("y"))))
    names = F.array(*map(F.lit, cols))
    return mom.select(F.inline(both), F.col("n").cast("bigint").alias("n"), r.alias("r")).select(
        F.get(names, F.col("x")).alias("feature_x"), F.get(names, F.col("y")).alias("feature_y"), "n", "r")


def drop_correlated(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Decide which columns to keep: a column is dropped when ``|r| > threshold`` with an earlier kept one.

    Returns ``(feature, kept, partner)``; ``partner`` is the first earlier
    kept column over the threshold. The walk runs on the bounded correlation
    matrix (columns squared rows), not on the data.
    """
    spark = df.sparkSession
    rows = correlation_matrix(df, cols).collect()
    r = {(x["feature_x"], x["feature_y"]): x["r"] for x in rows}
    kept: list[str] = []
    out = []
    for c in cols:
        partner = next((k for k in kept if r.get((k, c)) is not None and abs(r[(k, c)]) > threshold), None)
        if partner is None:
            kept.append(c)
        out.append((c, partner is None, partner))
    return spark.createDataFrame(out, "feature string, kept boolean, partner string")


def scatter_by_class(df: DataFrame, x: str, y: str, label: str) -> DataFrame:
    """Calls per distinct ``(x, y, label)`` point; equal points collapse to a count."""
    return df.groupBy(x, y, label).agg(F.count(F.lit(1)).alias("n"))


def _avg2(a: str, b: str) -> Column:
    return (F.col(a).cast("double") + F.col(b).cast("double")) / 2.0


def _box_positions() -> dict[str, Column]:
    n = F.col("n")
    m = F.greatest(F.floor(n / 2), F.lit(1))
    mid = F.floor((n - 1) / 2), F.ceil((n - 1) / 2)
    half = F.floor((m - 1) / 2), F.ceil((m - 1) / 2)
    return {
        "_med_lo": mid[0], "_med_hi": mid[1],
        "_q1_lo": half[0], "_q1_hi": half[1],
        "_q3_lo": n - m + half[0], "_q3_hi": n - m + half[1],
    }


def grouped_box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group with exclusive quartiles and Tukey whiskers.

    ``q1`` and ``q3`` are the medians of the lowest and highest
    ``max(floor(n / 2), 1)`` values (an odd sample's middle value belongs to
    neither half). Whiskers are the most extreme values inside
    ``[q1 - 1.5 IQR, q3 + 1.5 IQR]``. Groups keep null keys as groups.
    Returns ``(*by, n, q1, median, q3, whisker_lo, whisker_hi)``.
    """
    by = list(by)
    long = df.select(*by, F.col(value).alias("v")).where(F.col("v").isNotNull())
    counts = value_counts(long, by, "v")
    found = values_at_positions(counts, by, "v", _box_positions())
    quart = found.select(*by, "n", _avg2("_q1_lo", "_q1_hi").alias("q1"),
                         _avg2("_med_lo", "_med_hi").alias("median"), _avg2("_q3_lo", "_q3_hi").alias("q3"))
    fences = quart.select("*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("fence_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("fence_hi"))
    inside = join_on_keys(counts, fences.select(*by, "fence_lo", "fence_hi"), by) \
        .where((F.col("v") >= F.col("fence_lo")) & (F.col("v") <= F.col("fence_hi"))) \
        .groupBy(*by).agg(F.min("v").alias("whisker_lo"), F.max("v").alias("whisker_hi"))
    vtype = df.schema[value].dataType.simpleString()
    out = join_on_keys(quart, inside, by, "left")
    return out.select(*by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      F.col("whisker_lo").cast(vtype).alias("whisker_lo"),
                      F.col("whisker_hi").cast(vtype).alias("whisker_hi"))


def box_outliers(df: DataFrame, value: str, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` lies outside their group's Tukey fences, with ``side`` 'low' or 'high'."""
    by = list(by)
    stats = grouped_box_stats(df, value, by)
    fences = stats.select(*by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("fence_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("fence_hi"))
    rows = df.select(*keep, *by, value).where(F.col(value).isNotNull())
    fences, small = checked_small(fences)
    joined = join_on_keys(rows, fences, by, broadcast=small)
    side = F.when(F.col(value) < F.col("fence_lo"), F.lit("low")).when(F.col(value) > F.col("fence_hi"), F.lit("high"))
    return joined.select(*keep, *by, value, side.alias("side")).where(F.col("side").isNotNull())
