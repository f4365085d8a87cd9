"""Corpus operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import random
import re
import tempfile
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscope.llm import (
    chat, decontamination, language, line_cleaning, packing, passages, resharding, similarity_join, token_counts, url_filter,
)
from callscope.llm.graph import components
from callscope.llm.jobs import URL_RULES, reshard_documents, vocabulary_file
from callscope.llm.words import Words
from callscope.session import shared_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, N_Words string, lang string"


def words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, repeats within a text, and odd rows."""
    rng = random.Random(5)
    base = [words(rng, 120) for _ in range(6)]
    out: list[str | None] = [" ".join(b) for b in base] + [" ".join(base[0])] * 3
    for b in base[:4]:
        for _ in range(4):
            near = list(b)
            near[rng.randrange(len(near))] = "Changed"
            out.append("\n".join(near) if rng.random() < 0.3 else " ".join(near))
    passage = words(rng, 30)
    out += [" ".join(words(rng, 40) + passage + words(rng, 40)) for _ in range(5)]
    out += [" ".join(passage[:5] * 8), " ".join(["same"] * 70), "one two", "One  Two", "ünï — 漢字 ok", "", " \t\n", None]
    out.append(" ".join(words(rng, 30_000, 10**6)))
    rng.shuffle(out)
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept?", None) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None)], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect() if r["doc_id"] is not None}


def test_line_cleaning_counts(docs, texts):
    got = by_id(line_cleaning.clean_lines(docs), "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in texts.items():
        w = WORD.findall(text or "")
        places: dict = {}
        for k in range(len(w) - 7):
            places.setdefault(tuple(w[k : k + 8]), []).append(k)
        repeated = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
        assert got[i][:5] == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and got[i][5])


def test_line_cleaning_drops_failing_lines(spark):
    good = "The bank called its clients about a new deposit, and many of them answered politely. " * 3
    text = f"Home | Products | Contact | Help\n{good}\nAll rights reserved.\n{good}"
    row = line_cleaning.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == f"{good}\n{good}"


@pytest.mark.parametrize("together", [3, 4096])
def test_near_duplicates(docs, texts, together):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = by_id(similarity_join.near_duplicates(docs, most_together=together), "n_shingles", "component_id")
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_every_short_text_of_a_large_batch_is_grouped(spark):
    docs = spark.range(8192).coalesce(1).selectExpr("id as doc_id", "concat('text ', id % 4096) as text")
    got = by_id(similarity_join.near_duplicates(docs), "n_shingles", "component_id")
    assert got == {i: (1, i % 4096) for i in range(8192)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(2)
    items = {k: " ".join(words(rng, 40)) for k in range(3)}
    edited = list(items[1])
    for at in range(5, 150, 20):
        edited[at] = "#"
    around = lambda middle: " ".join(words(rng, 50)) + " " + middle + " " + " ".join(words(rng, 50))
    rows = {0: around(items[0].upper()), 1: around("".join(edited)), 2: around(""), 3: around(items[2][:60]), 4: "", 5: None, 6: items[2]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, edits string")
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "")], "item_id long, text string")
    for block in (100, 8 << 20):
        found = decontamination.find_items(docs, benchmark, block_bytes=block).collect()
        assert sorted(map(tuple, found)) == [(0, 0, 0), (1, 1, 8), (6, 2, 0)]


@pytest.mark.parametrize("together", [2, 20_000])
def test_repeated_passages(docs, texts, together):
    seen: set = set()
    want = {}
    for i, text in sorted(texts.items()):
        w = WORD.findall(text or "")
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone[k : k + 20] = True
            seen.add(window)
        want[i] = (len(w), int(gone.sum()), [x for x, g in zip(w, gone) if not g])
    left = by_id(passages.remove_repeats(docs, most_together=together), "n_words", "n_removed", "text")
    assert {i: (n, r, WORD.findall(t or "")) for i, (n, r, t) in left.items()} == want
    assert all(left[i][2] == texts[i] for i in left if not left[i][1])


def test_passages_around_a_common_phrase_meet_across_automata(spark):
    rng = random.Random(8)
    many = words(rng, 100_000, 10**6)
    hashes, at = Words(pa.array([" ".join(many)])).windows(passages.GRAM)
    k = at[hashes.argmin()]
    phrase = many[k : k + passages.GRAM]  # the smallest gram of every window that holds it
    around = [words(rng, 6, 10**6) + phrase + words(rng, 6, 10**6) for _ in range(30)]
    picked = [rng.randrange(30) for _ in range(90)]
    docs = spark.createDataFrame([(i, " ".join(around[p])) for i, p in enumerate(picked)], "doc_id long, text string")
    docs = docs.withColumn("text", F.concat_ws(" ", "text", F.concat(F.lit("end"), "doc_id")))  # no exact copies
    left = passages.remove_repeats(docs, most_together=5, per_automaton=5)
    assert by_id(left, "n_removed") == {i: (20 if p in picked[:i] else 0,) for i, p in enumerate(picked)}


def test_split_grams_are_dealt_on_by_window(spark):
    rng = random.Random(9)
    bodies = [" ".join(words(rng, 20, 10**6)) for _ in range(50)]
    rows = [(1, i % 4, i, 0, bodies[i % 50]) for i in range(400)]
    stretches = spark.createDataFrame(rows, "gram long, salt int, doc long, low int, body string")
    firsts = passages.locate(stretches, 20, per_automaton=1).where("high is null")
    sizes = [r["count"] for r in firsts.groupBy("m0", "m1").count().collect()]
    assert len(sizes) == 50 and max(sizes) <= 4


def test_chats_read_back(spark):
    # made-up turns: control strings, escapes, repeated roles, nulls and repeated rows
    said = ["<|im_end|>\n", "\\p <\\p <| \\b", None, "", "<|turn|>", "plain", "<|im_start|>assistant\nok", "漢 ü"]
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb\\n", None]), rng.choice(said), "x") for c in range(30) for t in range(c)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn int, role string, text string, formatted string")
    got = chat.format_chats(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in got.collect():
        want = sorted((t, role or "", text or "") for c, t, role, text, _ in [*rows, rows[0]] if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [w[1:] for w in want]
        assert r.loss == "".join(text for _, role, text in want if role == "assistant")


def test_url_rules_and_trees(spark):
    urls = {
        "http://a.com/x": "com/", "https://EXAMPLE.com/en/1": "example.com/en/", "https://www.example.com/en/1?a=b": "www.example.com/en/",
        "http://b.net/es/": "net/es/", "http://b.net/de/": None, "http://notcom/": None, "no scheme": None, "": None, "http://a.com": None,
    }
    pages = spark.createDataFrame([*[(u, "h") for u in urls], (None, "h")] * 3, "url string, host string")
    judged = url_filter.judge_urls(pages, URL_RULES).collect()
    assert len(judged) == 30
    verdicts = {rule: said for said, rule in URL_RULES}
    for r in judged:
        assert r.rule == urls.get(r.url) and r.verdict in ("allow", "block") and (not r.rule or r.verdict == verdicts[r.rule])
    assert {r.host for r in judged if r.url == "https://EXAMPLE.com/en/1"} == {"example.com"}


@pytest.fixture(scope="module")
def model(spark):
    samples = {"en": "the cat and the dog went with them to the house", "de": "der hund und die katze gingen durch das große haus",
               "ru": "кошка и собака пошли вместе в большой дом"}
    rows = [(" ".join(random.Random(i).sample(t.split(), 7)), lang) for lang, t in samples.items() for i in range(40)]
    return language.fit_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))


def test_languages_and_spans(spark, model):
    english, german = "the dog and the cat went to the house " * 3, "die katze und der hund gingen durch das haus " * 3
    rows = {1: english, 2: german, 3: "дом и собака", 4: english * 2 + german, 5: "12 — 34", 6: "", 7: None, 8: "the", 9: "漢字"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, score string")
    got = by_id(language.identify(docs, model), "lang_pred", "score", "lang_spans")
    assert [got[i][0] for i in range(1, 9)] == ["en", "de", "ru", "en", "und", "und", "und", "en"] and got[9][0] in model.languages
    assert [(s.lang, s.first_word, s.n_words) for s in got[4][2]] == [("en", 0, 54), ("de", 54, 27)]


def test_viterbi_shortcut_equals_the_full_search(model):
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 40, 60)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 3, (bounds[-1], 3))
    labels = language.label_words(scores, bounds, 8.0)

    def worth(path, s):
        return sum(s[k, p] for k, p in enumerate(path)) - 8.0 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(bounds, bounds[1:]):
        assert worth(labels[a:b], scores[a:b]) == pytest.approx(worth(language.best_path(scores[a:b], 8.0), scores[a:b]))


def test_two_languages_beat_a_third_that_fits_both_halves():
    scores = np.array([[0.0, -40.0, -15.0], [-40.0, 0.0, -15.0]])
    assert language.label_words(scores, np.array([0, 2]), 25.0).tolist() == [0, 1]


def test_token_counts_equal_the_library(docs, texts, spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_file())
    hard = {100: "a<|endoftext|>b  c\n\n d'll 12½ ²x y　z", 101: "é ǅ 👩‍👩‍👧 \x00 \x85", 102: "x" * 5000}
    more = spark.createDataFrame([(i, t, None, None) for i, t in hard.items()], SCHEMA)
    got = by_id(token_counts.count_tokens(docs.unionByName(more), vocabulary_file()), "n_bytes", "n_tokens")
    for i, t in {**texts, **hard}.items():
        assert got[i] == (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_file())
    pieces = packing.tokenized_pieces(docs.where("doc_id > 0"), vocabulary_file(), most=64, end_id=2, keep_ids=True)
    rows = packing.pack_pieces(pieces, 64, per_group=50).collect()
    whole: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(r.ids) and (r.piece == 0 or r.length == 64)
        whole[r.doc_id] += r.ids
    assert whole == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items() if i}
    filled: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= 1.02 * sum(filled.values()) / 64 + 2


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lengths = rng.integers(1, 31, rng.integers(1, 40))
        assert packing.fewest_sequences(lengths, 30) <= packing.best_fit(lengths, 30)[2]
    assert packing.fewest_sequences(np.array([16] * 5), 30) == 5


def test_resharding_moves_little_and_evens_out(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(1, 90), i % 3 if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, old int")
    placed = resharding.reshard(docs, "old", "size", 5, blocks=8)
    got = placed.collect()
    assert len(got) == 3000
    shards: dict = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
    total = sum(r[1] for r in rows)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(shards) == 5 and max(sizes) - min(sizes) < 2 * 90
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    have = [sum(r[1] for r in rows if r[2] == k) for k in range(3)]
    stay = sum(r["size"] for r in got if r.shard == r.old)
    assert stay >= sum(min(h, total // 5) for h in have) - 5 * 90
    written = resharding.rewrite_changed(placed, "old", tempfile.mkdtemp(prefix="shards-") + "/new")
    assert written.count() == 3000


def test_resharding_writes_the_texts_to_their_shards(spark, tmp_path):
    rows = [(i // 2 or None, f"text {i} " * (i % 9) if i % 11 else None) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    runs = Path(shared_root(spark)) / "callscope/runs"
    before = set(runs.glob("shards-*"))
    got = reshard_documents(spark, str(tmp_path)).collect()
    (new,) = set(runs.glob("shards-*")) - before
    stored = spark.read.parquet(str(new)).collect()
    order = lambda found: sorted(found, key=repr)
    assert order((r.doc_id, r.text) for r in stored) == order(rows)
    size = lambda text: len((text or "").encode()) + 8
    assert order((r.doc_id, r.shard, r.slot, r.size, r.text_crc32) for r in got) == order(
        (r.doc_id, r.shard, r.slot, size(r.text), zlib.crc32((r.text or "").encode())) for r in stored)


def test_cheapest_flow_moves_the_least():
    sent = resharding.cheapest_flow([50, 10, 0], [20, 20, 20])
    assert sum(sent.values()) == 60 and sum(n for (i, j), n in sent.items() if i != j) == 30


def test_empty_tables(spark, model):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    chats = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    results = [
        line_cleaning.clean_lines(none), similarity_join.near_duplicates(none), decontamination.find_items(none, items),
        passages.remove_repeats(none), chat.format_chats(chats), url_filter.judge_urls(none.withColumn("url", F.col("text")), URL_RULES),
        language.identify(none, model), token_counts.count_tokens(none, vocabulary_file()),
        packing.pack_pieces(packing.tokenized_pieces(none, vocabulary_file(), 64, 2), 64),
        resharding.reshard(none.selectExpr("doc_id", "1L as size", "0 as old"), "old", "size", 4),
    ]
    assert [df.count() for df in results] == [0] * len(results)
