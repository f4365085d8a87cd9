"""Every stage of the corpus pipeline on a small made-up corpus, and the pipeline as a whole."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from callscope.llm.jobs import vocabulary_file
from callscope.llm.tokens import encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SOUNDS = {"aa": "ka lo mi nu ta re", "bb": "sch tz pf ung ich ver"}
ITEM = "which river flows through the largest city of the northern valley and why"


@pytest.fixture(scope="module")
def folder(spark):
    """Documents 0 to 39 in two languages, and one document for each reason to go or to be cut."""
    rng = random.Random(4)

    def prose(lang: str, n: int = 60) -> list[str]:
        sounds = SOUNDS[lang].split()
        return ["".join(rng.choice(sounds) for _ in range(3)) for _ in range(n)]

    texts = [(" ".join(prose(lang)), lang) for lang in ("aa", "bb") for _ in range(20)]
    near = texts[3][0].split()
    near[30] = "lolo"
    passage = " ".join(prose("aa", 25))
    texts += [
        (" ".join(near), "aa"), ("12 34 !", "aa"), (None, "bb"),
        (f"{' '.join(prose('aa'))} {passage} {' '.join(prose('aa'))}", None), (f"{' '.join(prose('aa'))} {passage} {' '.join(prose('aa'))}", None),
        (f"{' '.join(prose('bb'))} {ITEM} {' '.join(prose('bb'))}", "bb"), (" ".join(prose("bb", 900)), "bb"),
    ]
    place = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(texts)], SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, "ka")], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = ids(docs)
    stages = dict(pipeline.STAGES)
    for name, gone in (("language identification", {41, 42}), ("near duplicates", {40}), ("benchmark decontamination", {45})):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns and every - ids(kept) == gone, name
    cut = stages["repeated passages"](spark, docs.where("doc_id > 42"), folder)
    assert cut.schema == docs.schema
    words = {r.doc_id: len(r.text.split()) for r in cut.collect()}
    assert words == {43: 145, 44: 120, 45: 133, 46: 900}


def test_result_holds_the_token_ids_in_order(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(47)) - {40, 41, 42, 45}
    sequences: dict[int, list[int]] = {}
    documents: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences.setdefault(r.sequence_id, [])) and r.length == len(r.ids)
        sequences[r.sequence_id] += r.ids
    assert max(map(len, sequences.values())) <= 1024
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        documents.setdefault(r.doc_id, []).extend(r.ids)
    text = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 46").first().text
    assert documents[46] == np.append(encoder(vocabulary_file()).ids(text), 2).tolist()


def test_empty_and_unlabelled_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, some in (("empty", docs.where(F.lit(False))), ("unlabelled", docs.where("doc_id < 9").withColumn("lang", F.lit(None).cast("string")))):
        some.write.parquet(f"{folder}/{name}/documents.parquet")
        spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{folder}/{name}/benchmark.parquet")
        assert len(ids(pipeline.run(spark, f"{folder}/{name}"))) == (9 if name == "unlabelled" else 0)
        from callscope.llm.jobs import identify_document_languages

        found = identify_document_languages(spark, f"{folder}/{name}").collect()
        assert len(found) == (9 if name == "unlabelled" else 0) and all(r.lang_pred == "und" and r.score == 0 for r in found)
