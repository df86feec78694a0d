"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.session import stage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (large: only larger neighbours,
    small: only smaller ones and the node itself)."""
    if large:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    if large:
        moved = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b), a component being named by its smallest node.

    Each pair of steps is written under ``path``, which cuts the lineage, and the loop ends
    when a pair changes nothing. Nodes need an order only; a link of a node to itself is
    ignored. Nulls must not occur.
    """
    current = stage(links.select("a", "b").where("a <> b").distinct(), f"{path}/links-0")
    seen, turn = None, 0
    while True:
        turn += 1
        current = stage(_star(_star(current, large=True), large=False), f"{path}/links-{turn}")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # Every link now points at the smallest node of its component.
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
