"""Row filters and the age range predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case, accents and spaces count); nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def filter_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Rows whose ``column`` differs from ``sentinel``; by three-valued logic nulls go too."""
    return df.where(F.col(column) != F.lit(sentinel))


def range_predicates(df: DataFrame, column: str = "idade") -> DataFrame:
    """Add the four age tests behind the bands; a null age makes all four null."""
    a = F.col(column)
    return df.select(
        *df.columns,
        (a < 12).alias("menor_12"),
        a.between(12, 17).alias("de_12_a_17"),
        a.between(18, 59).alias("de_18_a_59"),
        (a >= 60).alias("maior_igual_60"),
    )
