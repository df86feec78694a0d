"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.model import STORED


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_stored_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five stored tables of an earlier load, keyed by their load table names."""
    return {s.name: read_table(spark, data_dir, s.file) for s in STORED}
