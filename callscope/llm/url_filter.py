"""URL filtering: host and path rules first, boosted trees on the URL's spelling for the rest.

The labelled URLs are those that a rule decides. The trees see length, path
depth, digit share, character entropy, parameter count and how often URLs of
the same top-level domain are allowed; they never see the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["chars", "depth", "digit_share", "entropy", "n_params", "host_labels", "suffix_allowed"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without a scheme or URL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is ``(verdict, "host/path")``. It fits its host and every
    subdomain when the URL's path starts with the rule's path.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, said).otherwise(verdict)
    return found, verdict


def lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    chars = F.greatest(F.length(url), F.lit(1)).cast("double")
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))

    def surprise(total: Column, char: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, char))) / chars
        return total - share * F.log2(share)

    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "chars": chars,
        "depth": (F.size(F.filter(F.split(path, "/"), lambda s: s != ""))).cast("double"),
        "digit_share": digits / chars,
        "entropy": F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0), surprise),
        "n_params": F.size(F.filter(F.split(query, "&"), lambda s: s != "")).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
    }


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", most_labelled: int = 50_000, otherwise: str = "allow"
) -> DataFrame:
    """``host``, ``path``, ``rule``, ``score`` and ``verdict`` for every row; the other columns stay.

    The verdict is the longest fitting rule's, else that of boosted trees
    trained on URLs that rules decide. The trees are fitted on a hash-chosen
    sample of about ``most_labelled`` labelled rows; the domain statistics
    come from all. Columns with the result's names are replaced. A null URL
    counts as empty. Without labelled URLs of both kinds ``otherwise``
    applies to every URL without a rule. Equal URLs get equal verdicts.
    """
    own = ["host", "path", "rule", "score", "verdict"]
    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in own]
    host, path = host_and_path(F.col(url))
    parsed = pages.select(*rest, host.alias("host"), path.alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "__said": said, "__suffix": F.substring_index("host", ".", -1)})

    labelled = parsed.where(F.col("__said").isNotNull())
    one = F.when(F.col("__said") == "allow", 1.0).otherwise(0.0)
    suffixes = labelled.groupBy("__suffix").agg(F.avg(one).alias("__share"), F.count("*").alias("__n"))
    n, share = labelled.agg(F.count("*"), F.avg(one)).first()
    if not n or share in (0.0, 1.0):
        return parsed.withColumn("score", F.lit(None).cast("double")).withColumn(
            "verdict", F.coalesce("__said", F.lit(otherwise))
        ).drop("__said", "__suffix")

    # A domain's share moves towards the overall share when few URLs back it.
    backed = (F.coalesce("__share", F.lit(0.0)) * F.coalesce("__n", F.lit(0)) + 20 * share) / (F.coalesce("__n", F.lit(0)) + 20)
    spelled = F.coalesce(F.col(url), F.lit(""))
    features = parsed.join(suffixes, "__suffix", "left").withColumns(
        {**{f"__{k}": v for k, v in lexical(spelled, F.col("host"), F.col("path")).items()}, "__suffix_allowed": backed}
    )
    sample = features.where(F.col("__said").isNotNull() & (F.pmod(F.xxhash64(url), F.lit(-(-n // most_labelled))) == 0))
    trees = GBTClassifier(featuresCol="__features", labelCol="__label", predictionCol="__guess", maxIter=10, maxDepth=4, seed=7)
    trees = trees.setRawPredictionCol("__raw").setProbabilityCol("__probability")
    assembled = VectorAssembler(inputCols=[f"__{c}" for c in FEATURES], outputCol="__features")
    model = Pipeline(stages=[assembled, trees]).fit(sample.select(*[f"__{c}" for c in FEATURES], one.alias("__label")))
    judged = model.transform(features)
    guess = F.when(F.col("__guess") == 1.0, "allow").otherwise("block")
    return judged.select(
        *rest, "host", "path", "rule", vector_to_array("__probability")[1].alias("score"),
        F.coalesce("__said", guess).alias("verdict"),
    )
