"""Ready-made corpus jobs: each applies one operator to a whole stored table.

Every job takes the session and the folder of the stored tables and returns a
DataFrame that carries ids, counts and digests instead of the texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (
    decontamination, divergence, language, line_cleaning, packing, passages, resharding, similarity_join, simhash, token_counts, url_filter,
    vector_codes,
)
from callscope.operators.joins import bounded_broadcast
from callscope.session import materialise, run_path
from callscope.sources.tables import read_table

# Allowed and blocked parts of the web; the longest fitting rule wins.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it survives line cleaning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return line_cleaning.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    counted = token_counts.count_tokens(docs, vocabulary_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = packing.tokenized_pieces(docs, vocabulary_file(), most=1024, end_id=2)
    return packing.pack_pieces(pieces, 1024)


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents moved from the files that hold them to 24 shards of near equal bytes.

    The shards that change are written to the shared folder, and what is
    returned of their documents is read from there.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size")
    digest = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "_metadata.file_path", "_metadata.row_index"])
    docs = resharding.number_files(docs, "file_path", "old_shard")
    # Places are found without the texts, which then follow by file and row: keys may repeat or be null.
    placed = resharding.reshard(docs.select("doc_id", size, digest, "row_index", "old_shard"), "old_shard", "size", 24)
    placed = materialise(placed, "placement")
    places = placed.select("doc_id", "old_shard", "row_index", "shard", "slot").hint("merge")
    moved = docs.select("old_shard", "row_index", "text").join(places, ["old_shard", "row_index"])
    written = resharding.rewrite_changed(moved, "old_shard", run_path(spark, "shards"))
    unchanged = placed.join(F.broadcast(written.select("shard").distinct()), "shard", "left_anti")
    columns = ["doc_id", "size", "text_crc32", "shard", "slot", "old_shard"]
    return written.select("doc_id", size, digest, "shard", "slot", "old_shard").unionByName(unchanged.select(*columns)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decontamination.find_items(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the last third is held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    judged = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return judged.select("doc_id", "held_out", "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: shingles of five words, similarity of 0.8 or more."""
    return similarity_join.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because 20 consecutive ones stood earlier, and a digest of the rest."""
    left = passages.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    coded, codebooks = vector_codes.compress(vectors, keep=("vec_id", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error")
    by_label = bounded_broadcast(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of terms, and the terms that mark each source."""
    return divergence.divergences(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))


def group_near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of documents within three bits of each other."""
    return simhash.near_fingerprints(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
