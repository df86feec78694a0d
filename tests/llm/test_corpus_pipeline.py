"""The corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from dosewise.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, score string, accepted int, lang_pred string, hit string, document string, key int, component_id int"
EXTRA = ("s", 7, "p", "h", "d", 1, 2)
LETTERS = {"one": "abcdefgh", "two": "opqrstuv", "rare": "αβγδεζηθ"}


def say(rng: random.Random, lang: str, words: int = 40) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    rows = [(i, say(rng, lang), lang, "web") for i in range(60) for lang in ("one", "two")]
    passage = say(rng, "one", 15)
    rows += [(500, say(rng, "rare"), "rare", "web"), (501, rows[0][1] + " more", "one", "web"), (502, say(rng, "two") + " " + passage, "two", None),
             (None, say(rng, "one"), None, None), (503, None, "one", "web"), (504, "", None, "web"), (505, "123 ...", "two", "web"), rows[4], rows[4]]
    folder = new_work_dir(spark, "t-corpus")
    spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_rows_and_all_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    gone = []
    for name, apply in corpus_pipeline.STAGES[:3]:
        before = docs.select("doc_id", "text").collect()
        docs = apply(spark, docs, corpus)
        assert docs.columns == spark.read.parquet(f"{corpus}/documents.parquet").columns, name
        kept = docs.collect()
        assert all(tuple(r)[4:] == EXTRA for r in kept), name
        left = [tuple(r)[:2] for r in kept]
        gone.append(sorted((r["doc_id"] for r in before if not left.count(tuple(r)) or left.remove(tuple(r))), key=str))
    assert gone[0] == [503, 504, 505]  # the one text of the rare language is learned and stays
    assert gone[1] == [2, 2, 501] and gone[2] == [502]
    mixed = corpus_pipeline.mixture(spark, docs, corpus)
    assert mixed.columns == docs.columns and {r["text"] for r in mixed.collect()} <= {r["text"] for r in docs.collect()}


def test_whole_pipeline(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    rows = found.collect()
    assert found.columns[-2:] == ["shard", "slot"] and len(rows) > 90 and 502 not in {r["doc_id"] for r in rows}
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_every_stage_takes_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs, corpus).count() == 0, name
