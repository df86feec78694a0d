"""Streaming ingestion of feed responses into the raw record snapshot.

Responses arrive as files of ``(run_id, page, status, body, fetched_at)`` rows, in any
number of micro-batches, with repeated and late deliveries. A later delivery can change
an earlier decision: a stop page that arrives late cuts off pages already ingested, and
a malformed page fails its whole run. So the state that matters is per *run*, and every
run has at most ``max_pages`` pages: each micro-batch

1. writes its deliveries into a delivery log partitioned by run group and batch id
   (overwriting only that batch's partitions, so a replayed batch writes the same files);
2. reads back the log of the groups it touched and recomputes their runs with the batch
   operators of :mod:`dosewise.sources.feed`;
3. overwrites exactly those groups of the snapshot (dynamic partition overwrite).

Runs with neighbouring numbers form a group. Numbers rise with time, so a batch touches the newest
groups and those of its late deliveries, and the rest of the history stays as it is. Each run always has one header row (``pos`` null, with
its outcome), so a run whose records all disappear is still replaced. Progress is checkpointed by
Structured Streaming; after a stop and restart the last batch is replayed with the same
id and data, and both writes are idempotent, so no record is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.model import RECORD_FIELDS
from dosewise.sources import feed

RESPONSE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LOG_SCHEMA = T.StructType([*RESPONSE_SCHEMA.fields, T.StructField("first_run", T.LongType()), T.StructField("batch_id", T.LongType())])

RUNS_PER_GROUP = 16  # fixed: a run must stay in the group where it was stored


def group_of_run() -> Column:
    """The lowest run number that its group can hold."""
    return (F.col("run_id") - F.pmod("run_id", F.lit(RUNS_PER_GROUP))).cast("long").alias("first_run")


SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    + [T.StructField("stop_page", T.IntegerType()), T.StructField("kept_pages", T.IntegerType()),
       T.StructField("failed", T.BooleanType()), T.StructField("run_id", T.LongType()), T.StructField("first_run", T.LongType())]
)


def _run_rows(spark: SparkSession, log_path: str, groups: list[int], max_pages: int | None) -> DataFrame:
    """Header row and record rows of all runs in the given groups, recomputed from their whole delivery log."""
    folders = [f"{log_path}/first_run={g}" for g in groups]
    log = spark.read.schema(LOG_SCHEMA).option("basePath", log_path).parquet(*folders)
    responses = log.drop("first_run", "batch_id")
    pages = feed.earliest_deliveries(responses, max_pages)
    prefix = feed.run_outcomes(responses, max_pages)
    records = feed.unnest(feed.kept_pages(pages, prefix))
    header = prefix.select(
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("pos"),
        *[F.lit(None).cast("string").alias(f) for f in RECORD_FIELDS],
        "stop_page", "kept_pages", "failed", "run_id",
    )
    body = records.select(
        "page", "pos", *RECORD_FIELDS,
        F.lit(None).cast("int").alias("stop_page"), F.lit(None).cast("int").alias("kept_pages"),
        F.lit(None).cast("boolean").alias("failed"), "run_id",
    )
    return header.unionByName(body)


def ingest_batch(batch: DataFrame, batch_id: int, output_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> None:
    """Apply one micro-batch of responses to the delivery log and the snapshot (idempotent)."""
    spark = batch.sparkSession
    log_path, snap_path = f"{output_dir}/deliveries", f"{output_dir}/snapshot"
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in RESPONSE_SCHEMA]).where(F.col("run_id").isNotNull())
    (rows.select("*", group_of_run(), F.lit(batch_id).cast("long").alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("first_run", "batch_id").parquet(log_path))
    groups = [r[0] for r in rows.select(group_of_run()).distinct().collect()]  # one number for up to 16 runs of the batch
    if not groups:
        return
    out = _run_rows(spark, log_path, groups, max_pages).select("*", group_of_run())
    (out.repartition("run_id").sortWithinPartitions("first_run", "run_id", "page", "pos")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
     .partitionBy("first_run").json(snap_path))


def start_feed_stream(spark: SparkSession, source: str, output_dir: str, checkpoint: str,
                      max_pages: int | None = feed.DEFAULT_MAX_PAGES, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Start the stream over the Parquet response files landing in the folder ``source``, which
    may be a glob pattern; returns the StreamingQuery."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, i: ingest_batch(df, i, output_dir, max_pages)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ingested records: (run_id, page, pos, 51 fields), header rows left out."""
    snap = spark.read.schema(SNAPSHOT_SCHEMA).json(f"{output_dir}/snapshot")
    return snap.where(F.col("pos").isNotNull()).select("run_id", "page", "pos", *RECORD_FIELDS)


def read_run_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """(run_id, stop_page, kept_pages, failed) per ingested run."""
    snap = spark.read.schema(SNAPSHOT_SCHEMA).json(f"{output_dir}/snapshot")
    return snap.where(F.col("pos").isNull()).select("run_id", "stop_page", "kept_pages", "failed")
