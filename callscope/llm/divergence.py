"""Source divergence audit: how differently the sources of each language use its terms.

A source is compared with every other source of its language over all kept
terms. What a term adds to the comparison depends only on how often the two
sources use it, so the terms need not be priced one by one. For a block of
terms, an indicator matrix has one column per source and count level that
occurs, with a one where a term has that level in that source. The matrix
multiplied by its transpose holds, for every pair of sources, the joint table
of their levels; each cell is priced once. Blocks of terms and of sources keep
the matrices small, and the numbers are whole throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.words import slices
from callscope.operators.joins import bounded_broadcast
from callscope.session import materialise

# Letters and all bytes of characters beyond ASCII belong to a term; A-Z count as a-z, all else parts terms.
_TERM = np.full(256, 32, np.uint8)
_TERM[97:123] = _TERM[65:91] = np.arange(97, 123)
_TERM[128:] = np.arange(128, 256)
TERMS_AT_ONCE = 256


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in order, and the text that each stands in."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())]).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_TERM[raw]))
    found = pc.ascii_split_whitespace(plain)
    words, text = found.flatten(), pc.list_parent_indices(found)
    full = pc.not_equal(words, "")
    return words.filter(full), text.filter(full).to_numpy()


def count_terms(docs: DataFrame, text: str, groups: list[str]) -> DataFrame:
    """``n`` occurrences and ``docs`` holding it of every ``term`` in every group; ``groups`` are two text columns."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body", 4_000_000):
                words, doc = terms(part["body"])
                words = words.dictionary_encode()
                kinds = max(len(words.dictionary), 1)
                names = [part[g].dictionary_encode() for g in groups]
                width = max(len(names[1].dictionary), 1)
                group = names[0].indices.to_numpy().astype(np.int64) * width + names[1].indices.to_numpy()
                in_doc, n = np.unique(doc.astype(np.int64) * kinds + words.indices.to_numpy(), return_counts=True)
                key = group[in_doc // kinds] * kinds + in_doc % kinds
                order = np.argsort(key, kind="stable")
                key, first, n_docs = np.unique(key[order], return_index=True, return_counts=True)
                total = np.add.reduceat(n[order], first) if len(first) else n
                group, term = key // kinds, key % kinds
                yield pa.RecordBatch.from_arrays([
                    names[0].dictionary.take(pa.array(group // width)), names[1].dictionary.take(pa.array(group % width)),
                    words.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(total.astype(np.int64)), pa.array(n_docs.astype(np.int64)),
                ], [*groups, "term", "n", "docs"])

    rows = docs.select(*groups, F.col(text).alias("body"))
    found = rows.mapInArrow(count, f"{groups[0]} string, {groups[1]} string, term string, n long, docs long")
    return found.groupBy(*groups, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count, total) -> F.Column:
    """A term's smoothed share of all occurrences, in billionths and at least one; exact at any size."""
    return (F.lit(1) + F.expr(f"cast(1000000000 as decimal(10, 0)) * cast({count} + 1 as decimal(20, 0)) div cast({total} as decimal(20, 0))")).cast("bigint")


def joint_prices(shares: np.ndarray) -> np.ndarray:
    """Sum over terms of floor((p - q)**2 / q) for all pairs of columns of ``shares`` (term, source); p is the row's."""
    n = shares.shape[1]
    out = np.zeros((n, n), np.int64)
    first = np.arange(n, dtype=np.int64) << 31
    # Rare terms next to each other share their few levels, which keeps the tables small.
    shares = shares[np.argsort(shares.sum(axis=1), kind="stable")]
    step = max(1, min(TERMS_AT_ONCE, math.isqrt((1 << 25) // n)))
    for a in range(0, len(shares), step):
        some = shares[a : a + step]
        levels, column = np.unique(some | first, return_inverse=True)
        one_hot = np.zeros((len(some), len(levels)), np.float32)
        one_hot[np.arange(len(some))[:, None], column.reshape(some.shape)] = 1
        source, price = levels >> 31, levels & ((1 << 31) - 1)
        starts = np.searchsorted(levels, first)
        rows = max(1, (1 << 20) // len(levels))
        for b in range(0, len(levels), rows):
            joint = (one_hot[:, b : b + rows].T @ one_hot).astype(np.int64)
            p = price[b : b + rows, None]
            np.add.at(out, source[b : b + rows], np.add.reduceat(joint * ((p - price) ** 2 // price), starts, axis=1))
    return out


def _compare(table: pa.Table) -> pa.Table:
    """Prices of the source pairs of one block; rows without a term list its sources with the share of an absent term.

    Terms that none of these sources uses are not among the rows. ``value`` is
    what the others cost beyond absent terms, and ``absent`` what all kept
    terms of the language would cost if both sources lacked them.
    """
    listed = pc.is_null(table["term"])
    known = table.filter(listed)
    names = known["source"].combine_chunks()
    used = table.filter(pc.invert(listed))
    term = used["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(known["p"].to_numpy()[None], len(term.dictionary), axis=0)
    shares[term.indices.to_numpy(), pc.index_in(used["source"], names).to_numpy()] = used["p"].to_numpy()
    p = known["p"].to_numpy()
    lacking = (p[:, None] - p) ** 2 // p
    price = joint_prices(shares) - len(shares) * lacking
    tile = known["tile"].to_numpy()
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    mine = (np.minimum.outer(tile, tile) == i) & (np.maximum.outer(tile, tile) == j) & ~np.eye(len(tile), dtype=bool)
    a, b = np.nonzero(mine)
    return pa.table({
        "lang": pa.repeat(table["lang"][0].as_py(), len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
        "value": price[a, b], "absent": known["n_terms"][0].as_py() * lacking[a, b],
    })


def divergences(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 3, most_terms: int = 200,
    terms_together: int = 8192, sources_together: int = 256,
) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. A
    language keeps the terms found in ``least_docs`` of its documents. With p
    the term's smoothed share in the source and q its share elsewhere, in
    billionths, a term weighs ``floor((p - q)**2 / q)``. Part ``pair`` ranks all
    other sources of the language by the sum over all kept terms; part ``term``
    lists up to ``most_terms`` terms that the source uses more than its language
    does. Equal values rank by name.

    Null texts, languages and sources count as empty text. A source without
    terms takes part like any other; a language with no kept terms gives pairs
    of value 0. Repeated rows count as documents of their own, an empty table
    gives an empty result, and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counted = count_terms(docs, "text", ["lang", "source"])
    of_term = Window.partitionBy("lang", "term")
    kept = counted.select(
        "lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("n_lang"),
        (F.col("source") == F.min("source").over(of_term)).alias("leads"),
    ).where(F.col("docs") >= least_docs).drop("docs")
    kept = materialise(kept, "term_counts")

    # One row per source: the occurrences of kept terms there and in its language, and the number of kept terms.
    groups = docs.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("led")), ["lang", "source"], "left"
    ).fillna(0, ["total", "led"])
    in_lang = Window.partitionBy("lang")
    groups = groups.select(
        "lang", "source", "total", F.sum("total").over(in_lang).alias("total_lang"), F.sum("led").over(in_lang).alias("n_terms"),
        F.ceil(F.count("*").over(in_lang) / sources_together).cast("int").alias("tiles"),
    )
    groups = groups.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int")).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / terms_together)).cast("int")
    )
    groups = bounded_broadcast(groups)
    used = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total + n_terms"))

    q = share("n_lang", "total_lang + n_terms")
    weight = F.expr("(p - q) * (p - q) div q")
    marked = used.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), weight.alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most_terms)

    # A source meets its own block of sources and all others: once for every unordered pair of blocks.
    tiles = F.explode(F.expr("sequence(0, tiles - 1)")).alias("other")
    block = F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block")
    absent = F.when(F.col("n_terms") > 0, share("0", "greatest(total + n_terms, 1)")).otherwise(1).alias("p")
    listed = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), absent, "n_terms", "tile", "tiles", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")
    )
    entries = used.select("lang", "source", "term", "p", "n_terms", "tile", "tiles", block).unionByName(listed).select("*", tiles)
    entries = entries.select("lang", "block", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "source", "term", "p", "n_terms", "tile")
    priced = entries.groupBy("lang", "block", "i", "j").applyInArrow(_compare, "lang string, source string, item string, value long, absent long")
    pairs = priced.groupBy("lang", "source", "item").agg((F.sum("value") + F.max("absent")).alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    return pairs.unionByName(marked)
