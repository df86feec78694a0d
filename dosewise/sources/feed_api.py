"""Live HTTP source for the paged dose feed, as a Python data source.

``GET <url>?limit=<limit>&offset=<offset>`` with ``accept: application/json``, for
offsets ``page * offset_step``, pages 0 to ``max_pages``-1. The pages are split into
ranges, one input partition each, so executors fetch in parallel and every page is
requested by exactly one task (a retried task requests its range again). A reader
stops its own range at the first stop page, since everything after it is past the
run's stop anyway, and pauses ``delay`` seconds after each good page. The output has
the same columns as a recorded response log, so :mod:`dosewise.sources.feed` finds
the stop and unnests the records exactly as for recorded responses.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dosewise.model import PAGE_MEMBER

SCHEMA = "run_id bigint, page int, status int, body string, fetched_at timestamp"

# fetch(url, limit, offset, timeout) -> (HTTP status, response text)
Fetch = Callable[[str, int, int, float], tuple[int, str]]


def http_fetch(url: str, limit: int, offset: int, timeout: float) -> tuple[int, str]:
    """One GET of the feed; an HTTP error status is returned, not raised."""
    sep = "&" if "?" in url else "?"
    req = urllib.request.Request(f"{url}{sep}limit={limit}&offset={offset}", headers={"accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def is_stop(status: int, body: str) -> bool:
    """A non-200 status, or a JSON object whose record array is missing, null or empty."""
    if status != 200:
        return True
    try:
        doc = json.loads(body)
    except ValueError:
        return False  # malformed: not a stop; the run fails if the page is kept
    return isinstance(doc, dict) and not doc.get(PAGE_MEMBER)


class PageRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.url = options["url"]
        self.limit = int(options.get("limit", 1000))
        self.max_pages = int(options.get("max_pages", 100))
        self.per_partition = int(options.get("pages_per_partition", 10))
        self.offset_step = int(options.get("offset_step", 1))
        self.delay = float(options.get("delay", 1.0))
        self.timeout = float(options.get("timeout", 60.0))
        self.run_id = int(options.get("run_id", 0))
        self.fetch = fetch

    def partitions(self) -> list[PageRange]:
        n = max(1, self.per_partition)
        return [PageRange(s, min(s + n, self.max_pages)) for s in range(0, self.max_pages, n)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.start, partition.end):
            status, body = self.fetch(self.url, self.limit, page * self.offset_step, self.timeout)
            yield (self.run_id, page, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            if is_stop(status, body):
                return
            if self.delay > 0:
                time.sleep(self.delay)


class FeedPagesDataSource(DataSource):
    """``spark.read.format("dosewise_feed").option("url", ...).load()``."""

    fetch: Fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "dosewise_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedPagesReader:
        return FeedPagesReader(self.options, type(self).fetch)


def register_feed_source(spark: SparkSession, fetch: Fetch | None = None, name: str = "dosewise_feed") -> str:
    """Register the feed source (optionally with another fetch function, e.g. a recorded
    or simulated feed) under ``name`` and return that name for ``spark.read.format``."""
    chosen = fetch or http_fetch
    source = type("FeedPagesSource_" + name, (FeedPagesDataSource,), {
        "fetch": staticmethod(chosen),
        "name": classmethod(lambda cls: name),
    })
    spark.dataSource.register(source)
    return name


def fetch_run(spark: SparkSession, log_path: str, url: str, run_id: int, source: str = "dosewise_feed",
              **options) -> DataFrame:
    """Fetch one run from the feed into the response log at ``log_path`` (appended) and
    return the log read back.

    The responses are written once before anything reads them: the stop search and the
    unnesting both read the pages, and reading the live source twice would request every
    page twice.
    """
    reader = spark.read.format(source).option("url", url).option("run_id", run_id)
    for k, v in options.items():
        reader = reader.option(k, v)
    reader.load().write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)
