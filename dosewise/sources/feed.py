"""Paged feed responses: choosing deliveries, finding each run's stop, unnesting records.

A fetch run requests offsets 0, 1, 2, ... up to ``max_pages`` and stops at the first page
that is not HTTP 200, whose record array is missing, null or empty, or that never got a
response. Pages before the stop are kept; a short page does not stop a run. A kept page
whose body is not a JSON object fails the whole run, which then yields nothing.

The response log (``run_id, page, status, body, fetched_at``) may hold repeated and
re-fetched deliveries in any order; the earliest delivery of each page counts.

Cost shape: each run has at most ``max_pages`` pages, so the per-run windows are bounded.
The stop flags use JSON tokenizers that build no rows (``json_object_keys``,
``get_json_object``, ``json_array_length``); the full 51-field parse runs once, and only
on kept pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions.json import is_object, numbers_as_text
from dosewise.model import PAGE_MEMBER, RECORD_FIELDS, RECORD_SCHEMA
from dosewise.operators.dedup import keep_first

DEFAULT_MAX_PAGES = 100
GOOD_STATUS = 200

ENVELOPE_SCHEMA = T.StructType([T.StructField(PAGE_MEMBER, T.ArrayType(RECORD_SCHEMA), True)])
PAGE_COLUMNS = ("run_id", "page", "status", "body", "fetched_at")


def requested(responses: DataFrame, max_pages: int | None) -> DataFrame:
    """Deliveries of pages 0 to ``max_pages`` - 1; None sets no end."""
    rows = responses.where(F.col("page") >= 0)
    return rows if max_pages is None else rows.where(F.col("page") < max_pages)


def earliest_deliveries(responses: DataFrame, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """One row per (run_id, page) with page below ``max_pages``: the earliest-fetched delivery,
    its columns unchanged. Identical repeated deliveries count once."""
    rows = requested(responses.select(*PAGE_COLUMNS), max_pages)
    return keep_first(rows, ["run_id", "page"], ["fetched_at"])


def record_count(body: Column) -> Column:
    """Length of the page's record array; null when the member is missing, null or not an array."""
    return F.json_array_length(F.get_json_object(body, f"$.{PAGE_MEMBER}"))


def page_flags(pages: DataFrame) -> DataFrame:
    """(run_id, page, fetched_at, stop, malformed) per delivery, without building any record row."""
    obj = is_object(F.col("body"))
    good = F.col("status") == GOOD_STATUS
    n = record_count(F.col("body"))
    return pages.select(
        "run_id",
        "page",
        "fetched_at",
        ((~good) | (obj & (F.coalesce(n, F.lit(0)) == 0))).alias("stop"),
        (good & ~obj).alias("malformed"),
    )


def page_prefix(responses: DataFrame, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """(run_id, stop_page, kept_pages, failed) per run with a delivery, from its earliest deliveries.

    The bodies are judged where they are read; only the flags are shuffled to pick deliveries.

    ``stop_page`` is the lowest stop: a bad page or the first page number with no
    response; null only if pages 0 to ``max_pages``-1 all pass. ``failed`` is true when a
    kept page (below the stop) is not a JSON object.
    """
    flags = keep_first(page_flags(requested(responses, max_pages)), ["run_id", "page"], ["fetched_at"])
    by_run = Window.partitionBy("run_id")
    # Pages are unique per run here, so page == rank - 1 exactly while there is no gap.
    rank = F.row_number().over(by_run.orderBy("page")) - 1
    with_gap = flags.withColumn("__gap", F.when(F.col("page") != rank, rank))
    per_run = with_gap.groupBy("run_id").agg(
        F.min(F.when(F.col("stop"), F.col("page"))).alias("__bad"),
        F.min("__gap").alias("__gap"),
        F.count(F.lit(1)).alias("__n"),
        F.min(F.when(F.col("malformed"), F.col("page"))).alias("__malformed"),
    )
    first_missing = F.coalesce(F.col("__gap"), F.when(F.lit(True) if max_pages is None else F.col("__n") < max_pages, F.col("__n")))
    stop = F.least(F.col("__bad"), first_missing)
    bound = stop if max_pages is None else F.coalesce(stop, F.lit(max_pages))
    return per_run.select(
        "run_id",
        stop.cast("int").alias("stop_page"),
        bound.cast("int").alias("kept_pages"),
        F.coalesce(F.col("__malformed") < bound, F.lit(False)).alias("failed"),
    )


def run_outcomes(responses: DataFrame, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """:func:`page_prefix` for every run in the response log, including a run with no
    delivery below ``max_pages``: its page 0 has no response, so it stops at 0 and keeps
    nothing."""
    prefix = page_prefix(responses, max_pages)
    runs = responses.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    return runs.join(prefix, "run_id", "left").select(
        "run_id",
        F.when(F.col("kept_pages").isNull(), F.lit(0)).otherwise(F.col("stop_page")).cast("int").alias("stop_page"),
        F.coalesce(F.col("kept_pages"), F.lit(0)).cast("int").alias("kept_pages"),
        F.coalesce(F.col("failed"), F.lit(False)).alias("failed"),
    )


def kept_pages(pages: DataFrame, prefix: DataFrame) -> DataFrame:
    """The deliveries below their run's stop, from runs that did not fail."""
    ok = prefix.where(~F.col("failed")).select(
        "run_id", F.coalesce(F.col("stop_page"), F.col("kept_pages")).alias("__bound")
    )
    return pages.join(ok, "run_id").where(F.col("page") < F.col("__bound")).drop("__bound")


def unnest(pages: DataFrame) -> DataFrame:
    """(run_id, page, pos, 51 record fields): one row per element of each page's record array.

    Strings are taken as is with escapes decoded; a JSON number becomes its text as written; null or
    absent fields give null; members outside the declared 51 are ignored.
    """
    env = F.from_json(numbers_as_text(F.col("body")), ENVELOPE_SCHEMA)
    exploded = pages.select("run_id", "page", F.posexplode(env[PAGE_MEMBER]).alias("pos", "__r"))
    return exploded.select(
        "run_id", "page", F.col("pos").cast("int").alias("pos"), *[F.col(f"__r.{f}").alias(f) for f in RECORD_FIELDS]
    )


def unnest_records(responses: DataFrame, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Records of every run's kept pages, in arrival order (run_id, page, pos)."""
    pages = earliest_deliveries(responses, max_pages)
    return unnest(kept_pages(pages, page_prefix(responses, max_pages)))
