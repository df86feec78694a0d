"""What a load changed: two versions of the warehouse, row by row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tabela, chave, linha): every row of every table as the texts of its columns, the first being the key."""
    stacked = [
        df.select(F.lit(name).alias("tabela"), F.col(df.columns[0]).alias("chave"), F.array(*[F.col(c).cast("string") for c in df.columns]).alias("linha"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, stacked)


def version_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """(tabela, chave, mudanca, antes, depois): every key whose row isn't the same in both versions.

    ``mudanca`` is 'nova', 'removida' or 'alterada'. Null equals null and differs from an empty
    text. Keys must be unique in their table, as the load checks. All tables are compared in one join.
    """
    before = keyed_rows(old).withColumnRenamed("linha", "antes")
    after = keyed_rows(new).withColumnRenamed("linha", "depois")
    both = before.join(after, ["tabela", "chave"], "full").where(~F.col("antes").eqNullSafe(F.col("depois")))
    kind = F.when(F.col("antes").isNull(), "nova").when(F.col("depois").isNull(), "removida").otherwise("alterada")
    return both.select("tabela", "chave", kind.alias("mudanca"), "antes", "depois")
