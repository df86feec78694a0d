"""Key validation of warehouse tables, stored or freshly built."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.model import SPECS, STORED, TableSpec
from dosewise.operators.keys import (
    Edge, KeyedTable, foreign_key_violations, primary_key_violations, stacked_key_violations,
)
from dosewise.sources.tables import read_table


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.file: read_table(spark, data_dir, s.file) for s in STORED}


def stored_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tabela, chave, linhas) over the five stored tables, ``tabela`` being the file's table name."""
    t = _stored(spark, data_dir)
    return primary_key_violations([KeyedTable(s.file, t[s.file], s.key) for s in STORED])


def _stored_edges(t: Mapping[str, DataFrame]) -> list[Edge]:
    keys = {s.file: s.key for s in STORED}
    return [
        Edge(s.file, t[s.file], fk.column, fk.parent, t[fk.parent], keys[fk.parent])
        for s in STORED
        for fk in s.foreign_keys
    ]


def stored_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tabela, coluna, referencia, linhas) over the five checkable stored edges."""
    return foreign_key_violations(_stored_edges(_stored(spark, data_dir)))


def violation_report(pk: DataFrame, fk: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """One table of every violation: (tipo, tabela, coluna, valor, linhas)."""
    key_of = F.create_map(*[x for k, v in keys.items() for x in (F.lit(k), F.lit(v))])
    pk_rows = pk.select(F.lit("pk").alias("tipo"), "tabela", key_of[F.col("tabela")].alias("coluna"),
                        F.col("chave").alias("valor"), "linhas")
    fk_rows = fk.select(F.lit("fk").alias("tipo"), "tabela", "coluna", F.col("referencia").alias("valor"), "linhas")
    return pk_rows.unionByName(fk_rows)


def stored_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every primary- and foreign-key violation of the stored warehouse in one table, from one
    stacked key aggregate and one stacked anti join."""
    t = _stored(spark, data_dir)
    pk, fk = stacked_key_violations([KeyedTable(s.file, t[s.file], s.key) for s in STORED], _stored_edges(t))
    return violation_report(pk, fk, {s.file: s.key for s in STORED})


def warehouse_violations(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """Every key violation among built warehouse tables (20 primary keys, 20 foreign keys),
    checked with one stacked aggregate and one stacked anti join."""
    edges = [
        Edge(n, df, fk.column, fk.parent, tables[fk.parent], fk.parent_key)
        for n, df in tables.items()
        for fk in specs[n].foreign_keys
        if fk.parent in tables
    ]
    pk, fk = stacked_key_violations([KeyedTable(n, df, specs[n].key) for n, df in tables.items()], edges)
    return violation_report(pk, fk, {n: specs[n].key for n in tables})
