"""Counting, ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, label: Column | str, name: str | None = None, total: str = "total") -> DataFrame:
    """Rows per value of one column or expression; null is a group. Partial + final hash aggregate."""
    c = F.col(label) if isinstance(label, str) else label
    if name is not None:
        c = c.alias(name)
    return df.groupBy(c).agg(F.count(F.lit(1)).alias(total))


def count_order(total: str, label: str) -> list[Column]:
    """Largest count first, ties by label ascending with null last: a repeatable order."""
    return [F.col(total).desc(), F.col(label).asc_nulls_last()]


def sort_by_count(df: DataFrame, label: str, total: str = "total") -> DataFrame:
    return df.orderBy(*count_order(total, label))


def top_k(df: DataFrame, label: str, k: int, total: str = "total") -> DataFrame:
    """The ``k`` largest groups, without ties: planned as TakeOrderedAndProject,
    so each task keeps only ``k`` rows and at most ``k`` x tasks reach the final merge."""
    return df.orderBy(*count_order(total, label)).limit(k)


def number_small(df: DataFrame, order: Sequence[Column], name: str = "posicao") -> DataFrame:
    """1-based position of each row of a frame already bounded in size (a top-k or a report).

    The window has no partition, so it must only see bounded inputs; use :func:`rank_rows`
    for anything that grows with the data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "posicao",
              partitions: int | None = None) -> DataFrame:
    """1-based consecutive positions in ``order`` (which must be unique), computed distributed.

    Rows are range-partitioned and sorted within partitions; the id from
    ``monotonically_increasing_id`` then holds (partition, index in partition). The
    per-partition row counts (one row per partition, a proven bound) give each
    partition's offset. No task ever holds more than its range. Needs the session's
    checkpoint folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = "__mid"
    # Written once to the checkpoint folder before its two uses (partition sizes and the
    # numbering): a recomputed range partitioning could sample other bounds.
    ids = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(mid, F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col(mid), 33))
        .withColumn("__idx", F.col(mid).bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    sizes = ids.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    return (
        ids.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__off") + F.col("__idx") + 1).cast("int"))
        .drop(mid, "__part", "__idx", "__off")
    )
