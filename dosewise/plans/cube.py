"""Dose counts for every mix of state, vaccine, age band and month, kept up to date batch by batch.

What is stored are the counts per facility municipality, vaccine, age band and month. A new
batch adds its new doses to them. States are looked up when the cube is read, because a later
record can correct a municipality's state. A dose's own row and its patient's never change.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions import age_band
from dosewise.plans.analysis import dose_date

DIMENSIONS = ("uf", "vacina_fk", "faixa_etaria", "mes")
CELL = ("municipio_fk", "vacina_fk", "faixa_etaria", "mes")


def dose_cells(tables: dict[str, DataFrame], before: DataFrame | None = None) -> DataFrame:
    """(municipio_fk, vacina_fk, faixa_etaria, mes, doses) of the loaded doses, without those whose id is in ``before``."""
    doses = tables["Aplicacao"]
    if before is not None:
        doses = doses.join(before.select("id"), "id", "left_anti")
    doses = doses.select("paciente_fk", "estabelecimento_fk", "vacina_fk", F.date_format(dose_date(), "yyyy-MM").alias("mes"))
    people = tables["Paciente"].select(F.col("id").alias("paciente_fk"), age_band("idade").alias("faixa_etaria"))
    places = tables["Estabelecimento"].select(F.col("id").alias("estabelecimento_fk"), "municipio_fk")
    return (doses.join(people, "paciente_fk", "left").groupBy("estabelecimento_fk", "vacina_fk", "faixa_etaria", "mes").agg(F.count(F.lit(1)).alias("doses"))
            .join(places, "estabelecimento_fk", "left").groupBy(*CELL).agg(F.sum("doses").alias("doses")))


def merge_cells(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy(*CELL).agg(F.sum("doses").alias("doses"))


def dose_cube(cells: DataFrame, municipio: DataFrame) -> DataFrame:
    """(nivel, uf, vacina_fk, faixa_etaria, mes, doses): the cells summed over every subset of the dimensions.

    ``nivel`` has a 1 for each dimension that the row is about and a 0 for each that it sums
    over, whose column is null. A null beside a 1 is a group of its own.
    """
    states = municipio.select(F.col("codigo").alias("municipio_fk"), F.col("uf_sigla").alias("uf"))
    base = cells.join(states, "municipio_fk", "left").groupBy(*DIMENSIONS).agg(F.sum("doses").alias("doses"))
    subsets = [[c for c in DIMENSIONS if c in kept] for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, n)]
    levels = F.concat(*[(1 - F.grouping(c)).cast("string") for c in DIMENSIONS])
    return base.groupingSets([[F.col(c) for c in s] for s in subsets], *DIMENSIONS).agg(levels.alias("nivel"), F.sum("doses").alias("doses")).select(
        "nivel", *DIMENSIONS, "doses")
