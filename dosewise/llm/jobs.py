"""One job per text operator: ``job(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import (
    decontamination, hard_negatives, html_text, language_id, mixing, near_duplicates, periodic_runs, personal_data, quality, secret_scan, sharding,
    toxicity, warc,
)
from dosewise.session import new_work_dir
from dosewise.sources.tables import read_table


def _fold(folds: int) -> Column:
    """Documents are dealt to folds by their id, which keeps held-out rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in 10-word windows of benchmark items."""
    found = decontamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = toxicity.fit_toxicity(docs, labels.where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs, weights)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of every document with the verdict of the web policy."""
    ledger = quality.quality_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base-1")).alias("base_failed"), quality.passes("web-1").alias("kept"), "failures")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents")
    placed = sharding.write_shards(docs, 8, f"{new_work_dir(spark, 'shards')}/documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probabilities that flatten the shares of sources, languages and topics."""
    return mixing.mixing_weights(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(_fold(5) != 0).select("text", "lang"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def extract_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path)


def _places(spans: Column | str, kind: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"], s["end"])), ",")


def _counts(spans: str, field: str, kinds: tuple[str, ...]) -> list[Column]:
    found = F.transform(spans, lambda s: s[field])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and the places of all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *_counts("spans", "kind", personal_data.BASE),
                        F.sha2(_places(F.filter("spans", lambda s: s["base"]), "kind"), 256).alias("base_sha256"), _places("spans", "kind").alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts per main rule and the places of all findings."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_scan.scan_secrets(docs, f"{new_work_dir(spark, 'secret-ledger')}/facts")
    main = ("assign", "access", "hex")
    return found.select(F.col("path").alias("doc_id"), *_counts("findings", "rule", main),
                        F.sha2(_places(F.filter("findings", lambda s: s["rule"].isin(*main)), "rule"), 256).alias("base_sha256"),
                        _places("findings", "rule").alias("spans"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector: of each of its five best positives, three rows of
    other labels that score between 50 and 95 percent of it."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=5, negatives=3, lowest_percent=50, highest_percent=95)


def report_periodic_runs(documents: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, with digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(documents).withColumn("top", periodic_runs.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
