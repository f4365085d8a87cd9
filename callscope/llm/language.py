"""Language identification of whole texts, also of texts that mix languages.

Every word gets a score under every language from its letter trigrams. The
word's script narrows the languages that can explain it. A Viterbi path with
a penalty for each switch then labels spans of words, so one foreign word
changes nothing and a foreign passage becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.words import _LOWER, Words, slices

BUCKETS = 1 << 16
# First code points of script ranges; the range before the first one is Latin.
SCRIPT_STARTS = {
    0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic", 0x900: "Indic",
    0xE00: "Thai", 0xE80: "other", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other",
}
SCRIPTS = ["none", "Latin", *dict.fromkeys(s for s in SCRIPT_STARTS.values() if s != "Latin")]


def trigram_codes(words: Words) -> np.ndarray:
    """A bucket for each byte of each word with its neighbours; spaces around a word count, other bytes do not."""
    chars = _LOWER[words.bytes].astype(np.uint32)
    before, after = np.roll(chars, 1), np.roll(chars, -1)
    before[words.start], after[words.end - 1] = 32, 32
    return (((before << 16) | (chars << 8) | after) * np.uint32(2654435761)) >> np.uint32(16)


def word_scripts(words: Words) -> np.ndarray:
    """The number in ``SCRIPTS`` of each word's script; a letter outside Latin decides."""
    raw = words.bytes
    at_byte = np.zeros(len(raw) + 3, np.uint8)
    at_byte[: len(raw)] = (_LOWER[raw] >= 97) & (_LOWER[raw] <= 122)
    lead = np.flatnonzero(raw >= 0xC3)
    padded = np.concatenate([raw, np.zeros(3, np.uint8)]).astype(np.uint32)
    a, b, c = padded[lead], padded[lead + 1] & 63, padded[lead + 2] & 63
    point = np.where(a < 0xE0, ((a & 31) << 6) | b, ((a & 15) << 12) | (b << 6) | c)
    point[a >= 0xF0] = 0xD7B0
    names = ["Latin", *SCRIPT_STARTS.values()]
    number = np.array([SCRIPTS.index(s) for s in names], np.uint8)
    at_byte[lead] = number[np.searchsorted(list(SCRIPT_STARTS), point, side="right")]
    return np.maximum.reduceat(at_byte[: len(raw)], words.start) if len(words.start) else np.zeros(0, np.uint8)


@dataclass
class LanguageModel:
    """Trigram log-probabilities per language (one row each) and the scripts each language is written in."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-probability of every word (rows) under every language (columns)."""
        if not len(words.start):
            return np.zeros((0, len(self.languages)), np.float32)
        codes = trigram_codes(words).astype(np.int64)
        space = np.ones(len(codes), bool)
        inside = np.zeros(len(codes) + 1, np.int8)
        inside[words.start] += 1
        np.subtract.at(inside, words.end, 1)
        space = np.cumsum(inside[:-1], dtype=np.int8) == 0
        codes[space] = BUCKETS
        scores = np.stack([np.add.reduceat(row[codes], words.start) for row in self.trigrams], axis=1)
        # A word that some language's script explains is not open to the others.
        return scores - 50.0 * (~self.scripts[:, word_scripts(words)].T)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", most_rows: int = 20_000) -> LanguageModel:
    """Learn trigram and script counts from rows whose ``lang`` is not null.

    Fitted on a hash-chosen sample of about ``most_rows`` rows; what reaches
    the driver is at most one row per language and trigram bucket.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text), F.col(lang))
    step = -(-rows.count() // most_rows) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, text):
                said = part[lang].to_numpy(zero_copy_only=False)
                words = Words(part[text])
                of_word = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                codes, scripts = trigram_codes(words), word_scripts(words)
                length = words.end - words.start
                inside = np.repeat(words.start - np.cumsum(length) + length, length) + np.arange(length.sum())
                of_byte = np.repeat(of_word, length)
                for name in set(said):
                    mine = said == name
                    total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    total[:BUCKETS] += np.bincount(codes[inside[mine[of_byte]]], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts[mine[of_word]], minlength=len(SCRIPTS))
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["lang", "code", "n"]
            )

    sample = rows.where(F.pmod(F.xxhash64(text), F.lit(step)) == 0)
    counts = sample.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    names = counts["lang"].to_numpy()
    languages = sorted(set(names))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    table[np.searchsorted(languages, names), counts["code"].to_numpy()] = counts["n"].to_numpy()
    seen, scripts = table[:, :BUCKETS] + 0.1, table[:, BUCKETS:]
    trigrams = np.zeros((len(languages), BUCKETS + 1), np.float32)
    trigrams[:, :BUCKETS] = np.log(seen / seen.sum(axis=1, keepdims=True))
    written = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, trigrams, written | ~written.any(axis=0))


def best_path(scores: np.ndarray, penalty: float) -> list[int]:
    """The labels, one per word, with the largest total score less ``penalty`` for each switch."""
    total, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(range(len(total)), key=total.__getitem__)
        switched = total[top] - penalty
        back.append([i if t >= switched else top for i, t in enumerate(total)])
        total = [(t if t >= switched else switched) + s for t, s in zip(total, row)]
    label, path = max(range(len(total)), key=total.__getitem__), []
    for came in reversed(back):
        path.append(label)
        label = came[label]
    return path[::-1]


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of every text's words.

    A text keeps one label throughout if no stretch gains more than half of
    what a switch costs by taking another language: even two such stretches
    that fill the text do not pay for the switch between them. Only the other
    texts need a search.
    """
    n = np.diff(bounds)
    of_word = np.repeat(np.arange(len(n)), n)
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
    single = np.argmax(sums[bounds[1:]] - sums[bounds[:-1]], axis=1)
    labels = single[of_word]
    mixed = np.zeros(len(n), bool)
    own = scores[np.arange(len(labels)), labels]
    for column in range(scores.shape[1]):
        gain = np.cumsum(scores[:, column] - own, dtype=np.float64)
        # Each text starts far below the one before, so that the running minimum starts anew.
        gain -= of_word * (2 * np.abs(gain).max(initial=0) + 1)
        before = np.minimum.accumulate(np.concatenate([[0.0], gain])[:-1])
        first = np.zeros(len(gain), bool)
        first[bounds[:-1][n > 0]] = True
        lift = np.maximum(gain - np.where(first, np.inf, before), scores[:, column] - own)
        np.logical_or.at(mixed, of_word[lift > penalty / 2], True)
        # A stretch that begins with the text's first word starts from that word's own base.
        base = gain[bounds[:-1][n > 0]] - (scores[:, column] - own)[bounds[:-1][n > 0]]
        whole = gain - np.repeat(base, n[n > 0])
        np.logical_or.at(mixed, of_word[whole > penalty / 2], True)
    for i in np.flatnonzero(mixed):
        labels[bounds[i] : bounds[i + 1]] = best_path(scores[bounds[i] : bounds[i + 1]], penalty)
    return labels


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 25.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row of ``docs``.

    ``lang_spans`` lists ``lang``, ``first_word`` and ``n_words`` of each
    span. ``lang_pred`` is the language of the most words and ``score`` their
    share. A text that is null or has no letter is ``und`` with score 0 and
    no spans, and so is every text if the model learned no language. Columns of
    the result's names are replaced; nothing but the text is looked at, so
    repeated texts get equal results.
    """
    own = ["lang_pred", "score", "lang_spans"]
    rest = [c for c in docs.columns if c.lower() not in own]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[F.col(f"`{c}`") for c in rest]).schema)
    schema = f"{fields}, lang_pred string, score double, lang_spans array<struct<lang:string,first_word:int,n_words:int>>"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, text, 3_000_000 // max(4, len(known.languages))):
                words = Words(part[text])
                labels = label_words(known.word_scores(words), words.bounds, penalty)
                letters = (_LOWER[words.bytes] >= 97) & (_LOWER[words.bytes] <= 122)
                lettered = np.diff(np.concatenate([[0], np.cumsum(letters)])[words.edges]) > 0
                guesses, shares, spans = [], [], []
                changes = np.concatenate([[True], labels[1:] != labels[:-1]]) if len(labels) else np.zeros(0, bool)
                changes[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
                turns = np.flatnonzero(changes)
                cuts = np.searchsorted(turns, words.bounds)
                for i, has in enumerate(lettered.tolist()):
                    if not has and not any(c.isalpha() for c in part[text][i].as_py() or ""):
                        guesses.append("und"), shares.append(0.0), spans.append([])
                        continue
                    low, high = words.bounds[i], words.bounds[i + 1]
                    starts = turns[cuts[i] : cuts[i + 1]]
                    size = np.diff(np.append(starts, high))
                    held = np.bincount(labels[starts], weights=size, minlength=len(known.languages))
                    top = int(held.argmax())
                    guesses.append(known.languages[top])
                    shares.append(float(held[top] / (high - low)))
                    spans.append([(known.languages[a], b, c) for a, b, c in zip(
                        labels[starts].tolist(), (starts - low).tolist(), size.tolist())])
                spans = [[dict(zip(("lang", "first_word", "n_words"), s)) for s in row] for row in spans]
                yield pa.RecordBatch.from_arrays([
                    *[part[c] for c in rest], pa.array(guesses, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, spans_type)
                ], names=[*rest, *own])

    if not model.languages:
        nothing = [F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("cast(array() as array<struct<lang:string,first_word:int,n_words:int>>)").alias("lang_spans")]
        return docs.select(*[F.col(f"`{c}`") for c in rest], *nothing)
    needed = rest if text in rest else [*rest, text]
    return docs.select(*[F.col(f"`{c}`") for c in needed]).mapInArrow(judge, schema)
