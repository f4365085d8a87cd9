"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much text.

Everything is a Spark SQL expression on the text column, so no Python runs on
the executors and a document never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Phrases of site furniture, matched in lower case anywhere in a line.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "accept cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "click here",
    "sign in to",
    "subscribe to our newsletter",
    "share this article",
    "enable javascript",
    "lorem ipsum",
)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def split_words(text: Column) -> Column:
    """Runs of characters other than space and the control characters from tab to carriage return."""
    return F.filter(F.split(text, r"[ \x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, n: int = WINDOW) -> Column:
    """How many words lie in an ``n``-word window that occurs at least twice in the document."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.when(
        F.size(h) >= n,
        F.transform(F.sequence(F.lit(1), F.size(h) - (n - 1)), lambda i: F.xxhash64(F.slice(h, i, n))),
    ).otherwise(F.array().cast("array<bigint>")))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        places = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, i: F.coalesce(F.get(s, i - 1)["k"] == e["k"], F.lit(False))
                     | F.coalesce(F.get(s, i + 1)["k"] == e["k"], F.lit(False))),
            lambda e: e["i"],
        )))
        start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("until"))
        return F.aggregate(
            places, start,
            lambda a, i: F.struct(
                (a["total"] + n - F.greatest(a["until"] - i, F.lit(0))).alias("total"), (i + n).alias("until")
            ),
            lambda a: a["total"],
        )

    return let(windows, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0).cast("bigint")).otherwise(covered(k)))


def line_passes(line: Column) -> Column:
    """Whether a line reads as running text.

    Fails: no sentence mark at all (punctuation rule), at most four words
    without a closing mark or three or more menu separators (navigation
    rule), a tenth of its characters symbols, or a boilerplate phrase.
    """
    solid = F.length(without(line, SPACES))
    closed = line.rlike(r"[.!?;:…。！？؟।][\"'»”’)\]]*[ \x09-\x0D]*$")
    marked = line.rlike(r"[.!?,;:…、。，！？؟।]")
    short = ~line.rlike(r"(?:[^ \x09-\x0D]+[ \x09-\x0D]+){4}[^ \x09-\x0D]")
    menu = line.rlike(r"(?:[|>»›•].*){3}")
    symbols = solid - F.length(without(line, SPACES + SYMBOLS))
    phrase = F.lower(line).rlike("|".join(BOILERPLATE))
    return marked & ~(short & ~closed) & ~menu & (symbols * 10 < solid) & ~phrase


def clean_lines(
    docs: DataFrame, text: str = "text", least_words: int = 20, most_repeated: int = 30, most_lost: int = 50
) -> DataFrame:
    """Line-cleaned text, counts and verdict for every row of ``docs``; all its other columns stay.

    Adds ``clean_text`` (the passing lines, in order), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows) and ``kept``: not
    base_failed, and at most ``most_lost`` percent of the word characters
    stood on failing lines. Columns of these names in ``docs`` are replaced.

    A null or blank text has no words, an empty ``clean_text``, and is not
    kept. Repeated rows get equal results; an empty table gives an empty one.
    """
    own = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rest = [c for c in docs.columns if c.lower() not in own]
    body = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(F.split(body, "\n"), lambda line: without(line, SPACES) != "")
    parts = docs.select(*[F.col(f"`{c}`") for c in rest], F.struct(
        body.alias("text"), split_words(body).alias("words"), filled.alias("lines")
    ).alias("__parts"))
    p = F.col("__parts")
    counted = parts.select(
        *[F.col(f"`{c}`") for c in rest],
        F.array_join(F.filter(p["lines"], line_passes), "\n").alias("clean_text"),
        F.size(p["words"]).cast("bigint").alias("n_words"),
        F.length(without(p["text"], SPACES)).cast("bigint").alias("word_chars"),
        (F.length(p["text"]) - F.length(without(p["text"], SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size(p["lines"]) - F.size(F.array_distinct(p["lines"]))).cast("bigint").alias("n_dup_lines"),
        repeated_words(p["words"]).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    left = F.length(without(F.col("clean_text"), SPACES))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left * 100 >= F.col("word_chars") * (100 - most_lost))
    )
