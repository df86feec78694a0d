"""Primary- and foreign-key checks over tables that no storage engine enforces."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedTable:
    name: str
    df: DataFrame
    key: str


@dataclass(frozen=True)
class Edge:
    child: str
    child_df: DataFrame
    column: str
    parent: str
    parent_df: DataFrame
    parent_key: str


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(tables: Sequence[KeyedTable]) -> DataFrame:
    """(tabela, chave, linhas): keys stored more than once, and one row per table for null keys.

    One narrow aggregate per table (only the key column is read); exact text comparison.
    """
    return _union([
        t.df.groupBy(F.col(t.key).alias("chave"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .where((F.col("linhas") > 1) | F.col("chave").isNull())
        .select(F.lit(t.name).alias("tabela"), "chave", "linhas")
        for t in tables
    ])


def foreign_key_violations(edges: Sequence[Edge]) -> DataFrame:
    """(tabela, coluna, referencia, linhas): non-null references with no parent row.

    The child is pre-aggregated to one row per reference value (partial aggregation
    collapses hot references map-side) before the anti join against the parent keys.
    """
    return _union([
        e.child_df.where(F.col(e.column).isNotNull())
        .groupBy(F.col(e.column).alias("referencia"))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .join(e.parent_df.select(F.col(e.parent_key).alias("referencia")), "referencia", "left_anti")
        .select(F.lit(e.child).alias("tabela"), F.lit(e.column).alias("coluna"), "referencia", "linhas")
        for e in edges
    ])


def stacked_key_violations(tables: Sequence[KeyedTable], edges: Sequence[Edge]) -> tuple[DataFrame, DataFrame]:
    """All primary- and foreign-key checks of many tables in two shuffles instead of one per key.

    Every table's keys are stacked as (tabela, chave): one aggregate finds keys stored twice
    or null. Every child's references are stacked as (parent, tabela, coluna, referencia)
    from one scan per child table, pre-aggregated per distinct reference, and checked in one
    anti join against the stacked keys of the referenced tables. Returns the same rows as
    :func:`primary_key_violations` and :func:`foreign_key_violations`.
    """
    keys = _union([t.df.select(F.lit(t.name).alias("tabela"), F.col(t.key).cast("string").alias("chave"))
                   for t in tables])
    pk = (keys.groupBy("tabela", "chave").agg(F.count(F.lit(1)).alias("linhas"))
          .where((F.col("linhas") > 1) | F.col("chave").isNull()))
    by_child: dict[str, list[Edge]] = {}
    for e in edges:
        by_child.setdefault(e.child, []).append(e)
    refs = _union([
        group[0].child_df.select(F.inline(F.array(*[
            F.struct(F.lit(e.parent).alias("__parent"), F.lit(e.column).alias("coluna"),
                     F.col(e.column).cast("string").alias("referencia"))
            for e in group
        ]))).select(F.lit(child).alias("tabela"), "__parent", "coluna", "referencia")
        for child, group in by_child.items()
    ])
    referenced = {e.parent for e in edges}
    parent_keys = keys.where(F.col("tabela").isin(sorted(referenced))).select(
        F.col("tabela").alias("__parent"), F.col("chave").alias("referencia"))
    fk = (refs.where(F.col("referencia").isNotNull())
          .groupBy("tabela", "coluna", "__parent", "referencia").agg(F.count(F.lit(1)).alias("linhas"))
          .join(parent_keys, ["__parent", "referencia"], "left_anti")
          .select("tabela", "coluna", "referencia", "linhas"))
    return pk.select("tabela", "chave", "linhas"), fk
