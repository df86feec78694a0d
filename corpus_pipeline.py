"""Clean a document table into a shuffled training corpus.

Each stage takes all documents that the one before kept. The results are written and read
again between stages, so a lost executor never replays more than one of them.

Decisions follow a row's own text, never its id, so ids may be missing or repeated. All columns
of the input stay as they are, whatever their names; only the last stage adds two. An empty
table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import decontamination, language_id, mixing, near_duplicates, sharding
from dosewise.session import new_work_dir, stage
from dosewise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or in no language of the corpus; null and empty texts go too.

    The languages are learned from the rows that name theirs. If none does, no text is in a known
    language, and all go.
    """
    model = language_id.fit_language_model(docs.select("text", "lang"))
    rows = docs.select(F.struct("*").alias("document"), "text")
    return language_id.identify_languages(rows, model).where("accepted").select("document.*")


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id. Repeated rows are
    copies. Null and empty texts are copies of nothing and stay."""
    return near_duplicates.keep_one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null and empty texts hold none and stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics weigh more. Null is a source and a
    language of its own. Documents may repeat, and equal rows share their fate."""
    return mixing.sample_mixture(docs)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the corpus into eight shards: every row once, with columns shard and slot, which replace
    columns of those names."""
    return sharding.write_shards(docs, 8, f"{new_work_dir(spark, 'corpus')}/shards")


STAGES = [
    ("language", known_language),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("mixture", mixture),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    path = new_work_dir(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, data_dir), f"{path}/{i}")
    return docs
