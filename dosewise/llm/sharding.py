"""Shuffle documents into shards: a two-pass external shuffle.

The first pass scatters the rows over buckets that fit a task's memory, by a seeded hash of
each row's place in the input, so neither a frequent key nor a large group of copies fills a
bucket. It is a plain shuffle, which stores nothing else. The second pass shuffles every bucket
(Fisher-Yates) and writes it, which is the only time that the rows are written. Buckets one after
another form one random order of all rows, which is cut into shards of equal row counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.session import stage

BUCKET_BYTES = 32 << 20  # a task holds a few copies of one bucket
MOST_PARTITIONS = 20_000  # of the shuffle; beyond that each takes many small buckets,
SMALL_BUCKET_BYTES = 1 << 20  # of which the grouping holds 128 at once before it sorts them on disk


def write_shards(documents: DataFrame, shards: int, path: str, seed: int = 17, text_column: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``documents`` under ``path`` in shuffled order and return :func:`read_shards` of it.

    Every row is written once: repeated rows, null ids and null texts too. Columns of the input
    that are named shard or slot are replaced.
    """
    spark = documents.sparkSession
    names = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    size = F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)) + 64
    total = documents.agg(F.sum(size.cast("long"))).first()[0] or 0
    parts = min(max(-(-total // bucket_bytes), spark.sparkContext.defaultParallelism), MOST_PARTITIONS)
    buckets = parts if total <= parts * bucket_bytes else parts * -(-total // (parts * SMALL_BUCKET_BYTES))

    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (documents.select(F.struct(*names).alias("row"), F.pmod(place, F.lit(buckets)).alias("bucket"))
                 .withColumn("part", F.pmod("bucket", F.lit(parts)).cast("int")))
    shuffled = (scattered.repartitionById(parts, F.col("part")).groupBy("part", "bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
                .select(F.explode("rows").alias("row")))
    at = F.monotonically_increasing_id()  # the task in the upper bits, the row's place in it in the lower 33
    written = stage(shuffled.select("row", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("at")), f"{path}/rows")
    counts = sorted(written.groupBy("part").count().collect())  # MOST_PARTITIONS rows at most
    starts = accumulate((n for _, n in counts), initial=0)
    table = [(part, start, n, shards) for (part, n), start in zip(counts, starts)]
    spark.createDataFrame(table, "part long, start long, n long, shards int").coalesce(1).write.parquet(f"{path}/order")
    return read_shards(spark, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`write_shards` wrote, with ``shard`` (from 0) and ``slot``, the row's place
    in its shard (0, 1, ... without gaps). Row counts of shards differ by one at most."""
    order, rows = spark.read.parquet(f"{path}/order"), spark.read.parquet(f"{path}/rows")
    n, shards = order.agg(F.sum("n"), F.max("shards")).first()
    placed = rows.join(F.broadcast(order.select("part", "start")), "part").select("row", (F.col("start") + F.col("at")).alias("at"))
    if not n:
        return placed.select("row.*", F.lit(0).alias("shard"), F.col("at").alias("slot"))
    placed = placed.withColumn("shard", F.expr(f"at * {shards} div {n}").cast("int"))
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", (F.col("at") - first).alias("slot"))
