"""The normaliser: 20 warehouse tables from the flat dose records.

Every builder reads *all* records, so a record dropped from the fact table (a repeated
document, a null document id) still feeds the dimensions. Each builder reads only the
columns it maps, so building the 20 tables from Parquet scans the record table column by
column instead of caching it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import utc_day
from dosewise.model import ORDER_COLUMN, SPECS, WAREHOUSE, TableSpec
from dosewise.operators.dedup import build_table, keep_first


def build(raw: DataFrame, table: str, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """One warehouse table, by its name (``RacaCor`` ... ``Aplicacao``)."""
    return build_table(raw, SPECS[table], order)


def build_all(raw: DataFrame, order: Sequence[str] = (ORDER_COLUMN,)) -> dict[str, DataFrame]:
    """All 20 tables as lazy plans, in load order."""
    return {spec.name: build_table(raw, spec, order) for spec in WAREHOUSE}


def document_versions(raw: DataFrame) -> DataFrame:
    """(codigo_documento, versoes, primeira_ordem, status_distintos, datas_distintas): how many
    records each dose document arrived in, and how many distinct statuses and dates they carry.

    It sizes what keep-first drops: every version after the first is ignored by the fact
    table. Plain and distinct counts only, so the plan stays hash-aggregated (no rows are
    collected per document, however often one is re-sent).
    """
    docs = raw.where(F.col("codigo_documento").isNotNull())
    return docs.groupBy("codigo_documento").agg(
        F.count(F.lit(1)).alias("versoes"),
        F.min(ORDER_COLUMN).alias("primeira_ordem"),
        F.countDistinct("status_documento").alias("status_distintos"),
        F.countDistinct("data_vacina").alias("datas_distintas"),
    )


# Import delay bands, in days from the dose date to the import date (both taken in UTC).
DELAY_BANDS: tuple[tuple[str, int, int], ...] = (
    ("0-7 dias", 0, 7),
    ("8-30 dias", 8, 30),
    ("31-90 dias", 31, 90),
    ("91+ dias", 91, 2**31 - 1),
)
DELAY_BEFORE_DOSE = "antes da dose"
DELAY_UNKNOWN = "sem data"


def late_arrivals(raw: DataFrame) -> DataFrame:
    """(atraso, documentos): dose documents per import delay band.

    Each document counts once, by its first record (the version the fact table keeps). The
    delay is the import day minus the dose day, both as UTC days under the dose-date rule;
    an invalid or missing date on either side is ``sem data``.
    """
    first = keep_first(raw.where(F.col("codigo_documento").isNotNull()), ["codigo_documento"], [ORDER_COLUMN])
    delay = utc_day(F.col("data_importacao")) - utc_day(F.col("data_vacina"))
    band = F.when(delay.isNull(), DELAY_UNKNOWN).when(delay < 0, DELAY_BEFORE_DOSE)
    for label, low, high in DELAY_BANDS:
        band = band.when(delay.between(low, high), label)
    return first.groupBy(band.alias("atraso")).agg(F.count(F.lit(1)).alias("documentos"))
