"""The corpus pipeline: documents in, packed training sequences out.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before kept and the folder of the stored tables, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run``
writes every stage's result as Parquet in the shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import decontamination, language, packing, passages, similarity_join
from callscope.llm.jobs import vocabulary_file
from callscope.session import materialise
from callscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; text without letters or a main language goes.

    Without any labelled document nothing can be judged, and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    judged = language.identify(docs, model)
    return judged.where("lang_pred != 'und' and score >= 0.4").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    grouped = similarity_join.near_duplicates(docs)
    return docs.join(grouped.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stood earlier; documents of which nothing is left go."""
    left = passages.remove_repeats(docs)
    kept = left.where("n_removed = 0 or n_removed < n_words")
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        *[F.col(c).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; a few letters that any text may hold are no sign of one."""
    items = read_table(spark, data_dir, "benchmark", ["item_id", "text"]).where(F.octet_length(F.trim("text")) >= decontamination.SHORT)
    found = decontamination.find_items(docs, items)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens, stored in order with their token ids."""
    return packing.packed_sequences(docs, vocabulary_file(), 1024, end_id=2)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
