"""Token counts by a two-tier lookup of pre-token lengths, with no shuffle of pre-tokens.

A text's count is the sum over its pre-tokens. The lengths of the corpus's
most frequent words come from a small broadcast table; every other pre-token
is encoded once by the worker that meets it and remembered there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.tokens import SPLIT, encoder
from callscope.llm.words import Words, slices


def frequent_words(docs: DataFrame, text: str = "text", most: int = 32_768, per_task: int = 4_096) -> list[str]:
    """About the ``most`` most frequent space-separated words of all documents.

    Every task counts all its words and passes on its ``per_task`` most
    frequent, so what is shuffled and what reaches the driver are bounded.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for part in slices(batch, text):
                words = Words(part[text])
                _, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                top = np.argsort(-n, kind="stable")[:per_task]
                raw = words.bytes.tobytes()
                for i, k in zip(first[top].tolist(), n[top].tolist()):
                    total[raw[words.start[i] : words.end[i]]] += k
            if len(total) > 50 * per_task:
                total = Counter(dict(total.most_common(10 * per_task)))
        top_words = [(w.decode("utf-8", "replace"), n) for w, n in total.most_common(per_task)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top_words], pa.string()), pa.array([n for _, n in top_words], pa.int64())], ["word", "n"]
        )

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()
    return [r["word"] for r in rows]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", most_cached: int = 500_000) -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    ``vocabulary`` is the path of a tokenizers JSON file that every machine
    can read. Counts equal that library's, without begin or end tokens. A
    null text counts as empty: zero bytes, zero tokens. Existing columns of
    the result's names are replaced. Repeated rows get equal counts.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    known = encoder(vocabulary)
    table: dict[str, int] = {}
    if known.length:
        import regex

        for word in frequent_words(docs, text):
            for piece in regex.findall(SPLIT, " " + word):
                table.setdefault(piece, known.length(piece))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    rest = [c for c in docs.columns if c != text and c.lower() not in ("n_bytes", "n_tokens")]
    schema = StructType([*docs.select(*[F.col(f"`{c}`") for c in rest]).schema.fields,
                         StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        if encode.length:
            import regex

            split = regex.compile(SPLIT).findall
            cut = regex.compile("|".join(map(regex.escape, encode.special)) or r"(?!)")

            class Lengths(dict):
                def __missing__(self, piece: str) -> int:
                    if len(self) > most_cached:
                        self.clear()
                        self.update(shared.value)
                    n = encode.length(piece)
                    if len(piece) < 64:
                        self[piece] = n
                    return n

            length = Lengths(shared.value).__getitem__

            def n_tokens(body: str) -> int:
                if not cut.search(body):
                    return sum(map(length, split(body)))
                parts = cut.split(body)
                return len(parts) - 1 + sum(sum(map(length, split(p))) for p in parts)
        else:
            n_tokens = lambda body: len(encode.ids(body))
        for batch in batches:
            body = pc.fill_null(batch[text], "")
            sizes = pc.cast(pc.binary_length(body), pa.int64())
            counts = pa.array((n_tokens(t.as_py()) for t in body), pa.int64(), size=len(body))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in rest], sizes, counts], names=[*rest, "n_bytes", "n_tokens"])

    return docs.select(*[F.col(f"`{c}`") for c in rest], F.col(text)).mapInArrow(count, schema)
