"""Row-level joins from a foreign key to a primary key.

All are inner equi-joins on exact text: a null reference matches nothing, and a key stored
twice matches twice. No join gets a broadcast hint: every side here can grow with the
data, so the choice is left to the planner and to adaptive execution, which broadcasts a
side only after measuring it under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
otherwise keeps the sort-merge join (splitting skewed partitions when a key is hot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_patient(aplicacao: DataFrame, paciente: DataFrame) -> DataFrame:
    """(id, paciente_fk, sexo, idade) per matching (dose, patient) pair."""
    a = aplicacao.select("id", "paciente_fk")
    p = paciente.select(F.col("id").alias("__pid"), "sexo", "idade")
    return a.join(p, a.paciente_fk == p.__pid).select("id", "paciente_fk", "sexo", "idade")


def facility_municipality(estabelecimento: DataFrame, municipio: DataFrame) -> DataFrame:
    """(estabelecimento_fk, municipio_codigo, municipio_nome): each facility row chained to its
    municipality rows. Both sides are dimensions, so this join is small next to the fact."""
    e = estabelecimento.select(F.col("id").alias("estabelecimento_fk"), F.col("municipio_fk"))
    m = municipio.select(F.col("codigo").alias("municipio_codigo"), F.col("nome").alias("municipio_nome"))
    return e.join(m, e.municipio_fk == m.municipio_codigo).select(
        "estabelecimento_fk", "municipio_codigo", "municipio_nome"
    )


def at_municipality(doses: DataFrame, estabelecimento: DataFrame, municipio: DataFrame) -> DataFrame:
    """``doses`` with municipio_codigo and municipio_nome, one row per (facility row, municipality row).

    Doses meet one stored table after the other: the planner knows the size of each, so it can
    broadcast them and leave the doses where they are. The size of a joined chain is a guess,
    and a wrong one shuffles every dose by facility, the most skewed key there is.
    """
    e = estabelecimento.select(F.col("id").alias("__facility"), F.col("municipio_fk").alias("__municipality"))
    m = municipio.select(F.col("codigo").alias("municipio_codigo"), F.col("nome").alias("municipio_nome"))
    here = doses.join(e, F.col("estabelecimento_fk") == F.col("__facility"))
    return here.join(m, F.col("__municipality") == F.col("municipio_codigo")).drop("__facility", "__municipality")


def join_facility_municipality(aplicacao: DataFrame, estabelecimento: DataFrame,
                               municipio: DataFrame) -> DataFrame:
    """(id, estabelecimento_fk, municipio_codigo, municipio_nome) per dose → facility → municipality chain.
    """
    return at_municipality(aplicacao.select("id", "estabelecimento_fk"), estabelecimento, municipio).select(
        "id", "estabelecimento_fk", "municipio_codigo", "municipio_nome"
    )


def join_lookup(aplicacao: DataFrame, lookup: DataFrame, fk: str = "local_aplicacao_fk") -> DataFrame:
    """(id, fk, descricao) per dose whose code is in the lookup; a null description stays null."""
    a = aplicacao.select("id", fk)
    lk = lookup.select(F.col("codigo").alias("__codigo"), "descricao")
    return a.join(lk, a[fk] == lk.__codigo).select("id", fk, "descricao")


def join_four_way(aplicacao: DataFrame, paciente: DataFrame, estabelecimento: DataFrame,
                  municipio: DataFrame) -> DataFrame:
    """(id, idade, municipio_nome): dose, patient, facility and the facility's municipality.
    The facility and municipality tables come first, then the patient (fact-sized) join."""
    doses = at_municipality(aplicacao.select("id", "paciente_fk", "estabelecimento_fk"), estabelecimento, municipio)
    p = paciente.select(F.col("id").alias("__pid"), "idade")
    return doses.join(p, doses.paciente_fk == p.__pid).select("id", "idade", "municipio_nome")
