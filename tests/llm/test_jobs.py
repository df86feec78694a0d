"""The jobs' counts, digests and folds against plain Python, over the small tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from dosewise.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def digest(spans: list[tuple]) -> str:
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_counts_and_verdicts(spark, odd, texts):
    for row in jobs.judge_quality(spark, odd).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i: i + 8]), []).append(i)
        repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_shards_hold_each_text_with_its_size(spark, odd, texts):
    rows = jobs.shard_documents(spark, odd).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}


def test_held_out_rows_follow_the_id(spark, odd, texts):
    toxic = jobs.score_toxicity(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in toxic} == {i: fold(i, 3) == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in toxic)
    languages = jobs.identify_languages(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in languages} == {i: fold(i, 5) == 0 for i in texts}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id])) for r in languages)
