"""The dashboard's six reports, their per-municipality forms and the one-job suite.

Every report counts doses (fact rows), never people. The plans aggregate the fact table
*before* joining the dimensions (eager aggregation): the doses are first reduced to one
row per foreign key (per facility and weekday, per patient, per body-site code) with
partial map-side aggregation, so the shuffle carries dimension-sized data, a hot facility
or patient collapses inside each task, and no fact-sized join is needed except the
patient one. Join multiplicities are kept exactly: a dimension key stored twice matches
twice, so its doses count twice, as in the plain inner-join formulation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import age_band, weekday_name
from dosewise.model import DEFAULT_CITY, NO_RECORD_SITE
from dosewise.operators.aggregates import count_order, top_k
from dosewise.operators.filters import filter_sentinel
from dosewise.operators.joins import at_municipality, facility_municipality

AGE_LABEL, WEEKDAY_LABEL, TOTAL = "faixa_etaria", "dia_semana", "total_aplicacoes"


def facility_cities(estabelecimento: DataFrame, municipio: DataFrame, city: str | None = None) -> DataFrame:
    """(estabelecimento_fk, municipio, peso): facility → municipality name, ``peso`` being the
    number of (facility row, municipality row) chains, i.e. how many times a dose there counts."""
    chain = facility_municipality(estabelecimento, municipio)
    if city is not None:
        chain = chain.where(F.col("municipio_nome") == F.lit(city))
    return chain.groupBy("estabelecimento_fk", F.col("municipio_nome").alias("municipio")).agg(
        F.count(F.lit(1)).alias("peso")
    )


def _patient_bands(paciente: DataFrame) -> DataFrame:
    return paciente.select(F.col("id").alias("paciente_fk"), age_band("idade").alias(AGE_LABEL))


def _doses_per_patient(aplicacao: DataFrame, estabelecimento: DataFrame | None, municipio: DataFrame | None,
                       city: str | None) -> DataFrame:
    """(paciente_fk, n): doses per patient reference, optionally only at facilities in ``city``."""
    if city is None:
        return aplicacao.groupBy("paciente_fk").agg(F.count(F.lit(1)).alias("n"))
    if estabelecimento is None or municipio is None:
        raise ValueError("a city filter needs the facility and municipality tables")
    here = at_municipality(aplicacao.select("paciente_fk", "estabelecimento_fk"), estabelecimento,
                           municipio.where(F.col("nome") == F.lit(city)))
    return here.groupBy("paciente_fk").agg(F.count(F.lit(1)).alias("n"))


def ordered_small(df: DataFrame, label: str, total: str) -> DataFrame:
    """Order a result that is bounded by construction (five bands, eight weekday labels) in
    one partition: no range-partitioning sample job for a handful of rows."""
    return df.coalesce(1).sortWithinPartitions(*count_order(total, label))


def age_band_counts(aplicacao: DataFrame, paciente: DataFrame, city: str | None = None,
                    estabelecimento: DataFrame | None = None, municipio: DataFrame | None = None) -> DataFrame:
    """Unordered (faixa_etaria, total_aplicacoes); at most five rows."""
    doses = _doses_per_patient(aplicacao, estabelecimento, municipio, city)
    return (
        doses.join(_patient_bands(paciente), "paciente_fk")
        .groupBy(AGE_LABEL)
        .agg(F.sum("n").cast("long").alias(TOTAL))
    )


def doses_by_age_band(aplicacao: DataFrame, paciente: DataFrame, city: str | None = None,
                      estabelecimento: DataFrame | None = None, municipio: DataFrame | None = None) -> DataFrame:
    """(faixa_etaria, total_aplicacoes): doses per patient age band, optionally only at facilities
    whose municipality is named ``city`` exactly. Without a city no facility is read at all."""
    return ordered_small(age_band_counts(aplicacao, paciente, city, estabelecimento, municipio), AGE_LABEL, TOTAL)


def _doses_per_facility_weekday(aplicacao: DataFrame) -> DataFrame:
    return aplicacao.groupBy("estabelecimento_fk", weekday_name("data_aplicacao").alias(WEEKDAY_LABEL)).agg(
        F.count(F.lit(1)).alias("n")
    )


def weekday_counts(aplicacao: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                   city: str | None = None) -> DataFrame:
    """Unordered (dia_semana, total_aplicacoes); at most eight rows."""
    fac = facility_cities(estabelecimento, municipio, city).select("estabelecimento_fk", "peso")
    return (
        _doses_per_facility_weekday(aplicacao)
        .join(fac, "estabelecimento_fk")
        .groupBy(WEEKDAY_LABEL)
        .agg(F.sum(F.col("n") * F.col("peso")).cast("long").alias(TOTAL))
    )


def doses_by_weekday(aplicacao: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                     city: str | None = None) -> DataFrame:
    """(dia_semana, total_aplicacoes): doses per weekday among doses whose facility has a
    stored municipality (optionally named ``city``); invalid dates form the null group."""
    return ordered_small(weekday_counts(aplicacao, estabelecimento, municipio, city), WEEKDAY_LABEL, TOTAL)


def top_municipalities(aplicacao: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                       k: int = 10) -> DataFrame:
    """(municipio, total_doses): the ``k`` facility municipality names with most doses.
    Grouped by name, so codes sharing a name merge."""
    doses = aplicacao.groupBy("estabelecimento_fk").agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        doses.join(facility_cities(estabelecimento, municipio), "estabelecimento_fk")
        .groupBy("municipio")
        .agg(F.sum(F.col("n") * F.col("peso")).cast("long").alias("total_doses"))
    )
    return top_k(per_name, "municipio", k, "total_doses")


def top_body_sites(aplicacao: DataFrame, local_aplicacao: DataFrame, k: int = 15) -> DataFrame:
    """(local_anatomico, total_aplicacoes): the ``k`` most used body-site descriptions, the
    placeholder and null descriptions excluded; codes sharing a description merge."""
    doses = aplicacao.groupBy("local_aplicacao_fk").agg(F.count(F.lit(1)).alias("n"))
    sites = filter_sentinel(local_aplicacao, "descricao", NO_RECORD_SITE).select(
        F.col("codigo").alias("local_aplicacao_fk"), F.col("descricao").alias("local_anatomico")
    )
    per_site = (
        doses.join(sites, "local_aplicacao_fk")
        .groupBy("local_anatomico")
        .agg(F.sum("n").cast("long").alias(TOTAL))
    )
    return top_k(per_site, "local_anatomico", k, TOTAL)


def age_band_by_municipality(aplicacao: DataFrame, paciente: DataFrame, estabelecimento: DataFrame,
                             municipio: DataFrame) -> DataFrame:
    """(municipio, faixa_etaria, total_aplicacoes): the city variant of the age report for
    every facility municipality name at once."""
    here = at_municipality(aplicacao.select("paciente_fk", "estabelecimento_fk"), estabelecimento, municipio)
    doses = here.groupBy("paciente_fk", F.col("municipio_nome").alias("municipio")).agg(F.count(F.lit(1)).alias("n"))
    return (
        doses.join(_patient_bands(paciente), "paciente_fk")
        .groupBy("municipio", AGE_LABEL)
        .agg(F.sum("n").cast("long").alias(TOTAL))
    )


def weekday_by_municipality(aplicacao: DataFrame, estabelecimento: DataFrame, municipio: DataFrame) -> DataFrame:
    """(municipio, dia_semana, total_aplicacoes): the city variant of the weekday report for
    every facility municipality name at once."""
    return (
        _doses_per_facility_weekday(aplicacao)
        .join(facility_cities(estabelecimento, municipio), "estabelecimento_fk")
        .groupBy("municipio", WEEKDAY_LABEL)
        .agg(F.sum(F.col("n") * F.col("peso")).cast("long").alias(TOTAL))
    )


def report_suite(aplicacao: DataFrame, paciente: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                 local_aplicacao: DataFrame, city: str = DEFAULT_CITY, k_municipalities: int = 10,
                 k_sites: int = 15) -> DataFrame:
    """(relatorio, posicao, rotulo, total): the six reports as one plan, so shared scans and
    exchanges (the facility chain, the per-facility doses) are planned once and reused."""
    reports = {
        "R1": age_band_counts(aplicacao, paciente),
        "R2": age_band_counts(aplicacao, paciente, city, estabelecimento, municipio),
        "R3": weekday_counts(aplicacao, estabelecimento, municipio),
        "R4": weekday_counts(aplicacao, estabelecimento, municipio, city),
        "R5": top_municipalities(aplicacao, estabelecimento, municipio, k_municipalities),
        "R6": top_body_sites(aplicacao, local_aplicacao, k_sites),
    }
    rows = reduce(
        lambda x, y: x.unionByName(y),
        [
            df.select(F.lit(name).alias("relatorio"), F.col(df.columns[0]).alias("rotulo"),
                      F.col(df.columns[1]).cast("long").alias("total"))
            for name, df in reports.items()
        ],
    )
    # Each report has at most max(k, 8) rows, so the whole suite is bounded: number and
    # order it in one partition.
    w = Window.partitionBy("relatorio").orderBy(*count_order("total", "rotulo"))
    return (rows.coalesce(1).select("relatorio", F.row_number().over(w).alias("posicao"), "rotulo", "total")
            .sortWithinPartitions("relatorio", "posicao"))


def doses_by_vaccine(aplicacao: DataFrame, vacina: DataFrame) -> DataFrame:
    """(vacina, total_aplicacoes): doses per vaccine description, codes sharing a description
    merging; doses whose vaccine code is null or unknown drop out. Pre-aggregated per code."""
    doses = aplicacao.groupBy("vacina_fk").agg(F.count(F.lit(1)).alias("n"))
    v = vacina.select(F.col("id").alias("vacina_fk"), F.col("descricao").alias("vacina"))
    return (
        doses.join(v, "vacina_fk")
        .groupBy("vacina")
        .agg(F.sum("n").cast("long").alias(TOTAL))
        .orderBy(*count_order(TOTAL, "vacina"))
    )
