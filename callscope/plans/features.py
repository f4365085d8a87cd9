"""Feature preparation: level indexes, one-hot blocks, assembled vectors and scaling.

The preparation is a ``pyspark.ml`` pipeline (one multi-column
``StringIndexer``, one ``OneHotEncoder``, one ``VectorAssembler``), so fitting
it is a handful of distributed count jobs and applying it is a narrow
projection. Two layouts exist:

* ``drop_last=True``: a column with k levels gives k - 1 slots and its last
  level is all zeros; unseen levels are an error. This is the layout of a
  preparation fitted on all rows.
* ``keep_unseen=True``: levels come from the rows the pipeline is fitted on
  (the training rows); every level keeps a slot (k slots), and a level not
  seen in fitting, or a null, gives all zeros. This is the layout for
  models that will score new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import CATEGORICAL, NUMERIC, WHITE_SPACE, canonical_text, usable_number
from callscope.operators.joins import checked_small
from callscope.operators.profile import unpivot_text

LEVEL_PREFIX = "="


def preparation_stages(
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    keep_unseen: bool = True,
    features: str = "features",
    normalise: bool = True,
) -> list:
    """The stages that turn categories and numbers into one vector column.

    Levels are indexed with a one-character prefix (``=``), because ML
    attribute metadata cannot name a level by the empty string, which is a
    stored value; the prefix keeps the alphabetical tie order and is removed
    again in ``slot_names``. With ``normalise`` the levels are trimmed and
    lower-cased first (an empty value becomes null), inside the pipeline, so
    a saved preparation applies the same rule to new rows.
    """
    lvl = [f"{c}__lvl" for c in categorical]
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]

    def level(c: str) -> str:
        if normalise:
            return f"nullif(lower(btrim(`{c}`, '{WHITE_SPACE}')), '')"
        return f"`{c}`"

    prefixed = ", ".join(f"concat('{LEVEL_PREFIX}', {level(c)}) AS `{c}__lvl`" for c in categorical)
    prefix = SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=lvl, outputCols=idx,
        handleInvalid="keep" if keep_unseen else "error",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True)
    assembler = VectorAssembler(inputCols=[*vec, *numeric], outputCol=features, handleInvalid="keep")
    return [prefix, indexer, encoder, assembler]


def fit_preparation(
    train: DataFrame,
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    keep_unseen: bool = True,
    normalise: bool = True,
) -> PipelineModel:
    """Fit the preparation on ``train`` (levels and slot layout come from these rows only)."""
    return Pipeline(stages=preparation_stages(categorical, numeric, keep_unseen, normalise=normalise)).fit(train)


def with_canonical_levels(df: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Categories as the preparation reads them: trimmed, lower-cased, null when empty."""
    return df.withColumns({c: F.nullif(canonical_text(c), F.lit("")) for c in categorical})


def fit_on_canonical(train: DataFrame, categorical: Sequence[str] = CATEGORICAL,
                     numeric: Sequence[str] = NUMERIC) -> tuple[PipelineModel, PipelineModel]:
    """Fit the preparation on rows from ``with_canonical_levels``: one for such rows, and the same for rows as stored.

    Cleaning the text costs as much as all else in the preparation, so rows
    that are prepared several times are cleaned once.
    """
    quick = fit_preparation(train, categorical, numeric, normalise=False)
    return quick, PipelineModel([preparation_stages(categorical, numeric)[0], *quick.stages[1:]])


def slot_names(prep: PipelineModel, categorical: Sequence[str] = CATEGORICAL,
               numeric: Sequence[str] = NUMERIC) -> list[str]:
    """Names of the vector slots: ``column=level`` for one-hot slots, the column name for numbers."""
    indexer = prep.stages[1]
    encoder = prep.stages[2]
    names: list[str] = []
    for c, labels, size in zip(categorical, indexer.labelsArray, encoder.categorySizes):
        width = size - 1 if encoder.getDropLast() else size
        names += [f"{c}={labels[i][len(LEVEL_PREFIX):]}" for i in range(width)]
    return names + list(numeric)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where none of ``cols`` is null or NaN."""
    return df.where(complete_flag(df, cols))


def complete_flag(df: DataFrame, cols: Sequence[str]):
    """Column that is true when none of ``cols`` is null or NaN."""
    cond = None
    for c in cols:
        ok = usable_number(df, c).isNotNull() if _is_numeric(df, c) else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


def _is_numeric(df: DataFrame, c: str) -> bool:
    from pyspark.sql.types import NumericType

    return isinstance(df.schema[c].dataType, NumericType)


def level_table(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Levels of each column numbered by descending count, ties by value: ``(feature, value, n, idx)``.

    Nulls are not levels. This is the mapping the frequency-ordered indexer
    applies, computed as one grouped count over all columns.
    """
    counts = unpivot_text(df, cols).where(F.col("value").isNotNull()) \
        .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("feature", "value", "n", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Per ``(key, feature)``: block ``width`` (k - 1) and the ``hot_slot`` set to 1.

    The last level (index k - 1) and nulls set no slot (``hot_slot`` null).
    The level table (one row per level) is broadcast after a size check, and
    the widths (one row per column) always, so a frequent level never sends
    its rows to a single join task.
    """
    levels = level_table(df, cols)
    widths = levels.groupBy("feature").agg((F.count(F.lit(1)) - 1).cast("int").alias("width"))
    table, small = checked_small(levels.select("feature", "value", "idx"))
    rows = unpivot_text(df, cols, keep=[key])
    joined = rows.join(F.broadcast(table) if small else table, ["feature", "value"], "left") \
                 .join(F.broadcast(widths), "feature", "left")
    hot = F.when(F.col("idx") < F.col("width"), F.col("idx"))
    return joined.select(key, "feature", F.coalesce(F.col("width"), F.lit(-1)).alias("width"),
                         hot.alias("hot_slot"))


def to_array(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace a vector column by ``array<double>``."""
    return df.withColumn(out or col, vector_to_array(F.col(col)))


def fit_scaler(df: DataFrame, features: str = "features", out: str = "scaled"):
    """Per-slot sample standard deviation scaling without centring; constant slots become 0."""
    return StandardScaler(inputCol=features, outputCol=out, withMean=False, withStd=True).fit(df)
