"""Table profile: shape, numeric summaries, missing values, class balance and frequencies.

Each operator is one or two aggregates over the input and returns a small
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StringType

from callscope.functions.columns import is_missing, usable_number
from callscope.operators.ranks import exact_quartiles


def unpivot_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), usable: bool = True) -> DataFrame:
    """Long form ``(*keep, feature, v)`` of numeric columns, ``v`` as double.

    With ``usable``, NaN becomes null. Rows are produced inside the scan's
    code-generated stage (``inline`` of an array of structs), with no shuffle.
    """
    items = [
        F.struct(F.lit(c).alias("feature"),
                 (usable_number(df, c) if usable else F.col(c).cast("double")).alias("v"))
        for c in cols
    ]
    return df.select(*keep, F.inline(F.array(*items)))


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*keep, feature, value)`` of text columns; nulls kept as values."""
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(*keep, F.inline(F.array(*items)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row) and ``n_cols``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the columns of one kind, in table order: ``string``, ``integer``, ``double`` or ``numeric``."""
    kinds = {
        "string": StringType,
        "integer": IntegralType,
        "double": FractionalType,
        "numeric": NumericType,
    }
    if kind not in kinds:
        raise ValueError(f"unknown kind {kind!r}; expected one of {sorted(kinds)}")
    wanted = kinds[kind]
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in set(exclude)]
    return df.select(*cols)


def _wide_to_long(df: DataFrame, cols: Sequence[str], stats: dict) -> DataFrame:
    """One global aggregate of ``stats[name](usable column)`` for every column, reshaped to one row per column.

    A global aggregate returns one row even on empty input, so every column
    gets its row (zero count, null statistics) without a join.
    """
    usable = {c: usable_number(df, c) for c in cols}
    wide = df.agg(*[fn(usable[c]).alias(f"{name}_{i}") for i, c in enumerate(cols) for name, fn in stats.items()])
    items = [F.struct(F.lit(c).alias("feature"), *[F.col(f"{name}_{i}").alias(name) for name in stats])
             for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*items)))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``n`` usable values (neither null nor NaN), mean, sample stddev, min and max."""
    return _wide_to_long(df, cols, {
        "n": F.count,
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    })


def quartile_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``describe_numeric`` plus exact linear quartiles ``q1``, ``median``, ``q3``."""
    desc = describe_numeric(df, cols)
    q = exact_quartiles(unpivot_values(df, cols), ["feature"], "v").drop("n")
    out = desc.join(q, "feature", "left")
    return out.select("feature", "n", "mean", "stddev", "min", "q1", "median", "q3", "max")


def approx_quartile_summary(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact ``n`` and approximate quartiles with rank error at most ``n / accuracy``.

    Each quartile is a value present in the column. The sketch keeps bounded
    memory per column, so it suits columns with very many distinct values.
    """
    out = _wide_to_long(df, cols, {
        "n": F.count,
        "q": lambda c: F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy),
    })
    return out.select("feature", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column, the count of missing values (null, NaN, empty text or a null token)."""
    cols = list(cols) if cols is not None else df.columns
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*items)))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per stored ``label`` value (null is its own row) and its share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def category_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Value counts of each column, ``rank`` 1 for the most frequent; ties by value, null last."""
    counts = unpivot_text(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return counts.select("feature", "value", "n", F.row_number().over(w).alias("rank"))


def positive_class_counts(df: DataFrame, cols: Sequence[str], label: str = "label", positive: float = 1.0) -> DataFrame:
    """Value counts of ``cols`` among rows of the positive class; absent levels have no row."""
    pos = df.where(F.col(label) == F.lit(positive))
    return unpivot_text(pos, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_measure(df: DataFrame, by: str, value: str) -> DataFrame:
    """Per ``by`` value: row count, max, total and mean of ``value``."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(value).alias("max"),
        F.sum(value).cast("bigint").alias("total"),
        F.avg(value).alias("mean"),
    )


def response_rates(df: DataFrame, by: Sequence[str] | str, label: str = "label") -> DataFrame:
    """Per group of labelled rows: ``n``, ``n_yes`` (label 1) and ``response_rate``."""
    by = [by] if isinstance(by, str) else list(by)
    lab = df.where(F.col(label).isNotNull())
    out = lab.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1.0).alias("n_yes"),
    )
    return out.select(*by, "n", "n_yes", (F.col("n_yes") / F.col("n")).alias("response_rate"))


def transpose_long(df: DataFrame, key: str, stats: Sequence[str]) -> DataFrame:
    """Turn a summary sideways: one row per ``(key, statistic)`` with ``value`` as double."""
    items = [F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats]
    return df.select(F.col(key), F.inline(F.array(*items)))
