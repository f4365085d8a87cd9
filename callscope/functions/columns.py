"""Row-level rules of the call data, as native Spark column expressions.

Everything here stays inside whole-stage code generation: no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# The ten categorical predictors, in the order the feature vector uses them.
CATEGORICAL = [
    "job",
    "marital",
    "education",
    "default",
    "housing",
    "loan",
    "contact",
    "month",
    "day_of_week",
    "poutcome",
]

# The five monthly economic indicators.
INDICATORS = ["emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]

# The ten numeric predictors, in the order the feature vector uses them.
NUMERIC = ["age", "duration", "campaign", "pdays", "previous", *INDICATORS]

# The twenty predictors in stored (table) order.
PREDICTORS = [
    "age",
    "job",
    "marital",
    "education",
    "default",
    "housing",
    "loan",
    "contact",
    "month",
    "day_of_week",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
    *INDICATORS,
]

# Ordered education levels and their ordinal codes; anything else is 0.
EDUCATION_LEVELS = {
    "illiterate": 1,
    "basic.4y": 2,
    "basic.6y": 3,
    "basic.9y": 4,
    "high.school": 5,
    "professional.course": 6,
    "university.degree": 7,
}

# Case-sensitive tokens that mark a text value as missing.
NULL_TOKENS = ("None", "NULL")

# What is removed around text values.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_text(c: str | Column) -> Column:
    """Surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.btrim(_col(c), F.lit(WHITE_SPACE)))


def label_from_outcome(c: str | Column, positive: str = "yes", negative: str = "no") -> Column:
    """1.0 for the positive outcome, 0.0 for the negative one, null otherwise.

    The stored text is compared after ``canonical_text``, so ``' Yes'`` counts
    as yes. The positive class is fixed by name, never by class frequency.
    """
    t = canonical_text(c)
    return (
        F.when(t == F.lit(positive), F.lit(1.0))
        .when(t == F.lit(negative), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def usable_number(df: DataFrame, name: str) -> Column:
    """The column as double, with NaN turned into null (integers pass through)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def is_missing(df: DataFrame, name: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The missing-value rule of a profile.

    Null always counts. Floating columns also count NaN. Text columns also
    count the empty string and any value containing one of ``tokens`` as a
    case-sensitive substring (so ``NULLABLE`` counts, ``null`` does not).
    Other types never match the text rules.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    cond = c.isNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        cond = cond | F.isnan(c)
    if isinstance(dtype, StringType):
        cond = cond | (c == F.lit(""))
        for tok in tokens:
            cond = cond | c.contains(tok)
    return F.coalesce(cond, F.lit(True))


def education_ordinal(c: str | Column, levels: dict[str, int] = EDUCATION_LEVELS, default: int = 0) -> Column:
    """Exact, case-sensitive mapping of ordered levels to codes; anything else is ``default``."""
    col = _col(c)
    expr = None
    for level, code in levels.items():
        expr = (F.when(col == F.lit(level), F.lit(code)) if expr is None
                else expr.when(col == F.lit(level), F.lit(code)))
    return expr.otherwise(F.lit(default)).cast("int")


def is_integer_text(c: str | Column) -> Column:
    """Optional sign followed by digits only."""
    return F.coalesce(_col(c).rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    """Optional sign, digits, a point and digits (a decimal comma does not match)."""
    return F.coalesce(_col(c).rlike(r"^[+-]?[0-9]+\.[0-9]+$"), F.lit(False))


def bin_index(x: Column, lo: Column, hi: Column, bins: Column | int) -> Column:
    """Equal-width bin of ``x`` over ``[lo, hi]``: closed on the left, the last bin holds ``hi``.

    ``lo`` and ``hi`` are the bin range after the constant-column widening
    (callers pass ``min - 0.5`` and ``max + 0.5`` when min equals max).
    """
    b = bins if isinstance(bins, Column) else F.lit(bins)
    # ``least`` skips nulls, so a missing value must be kept null explicitly
    return F.when(x.isNotNull(), F.least(F.floor((x - lo) * b / (hi - lo)), b - 1)).cast("int")
