"""Questions asked of the loaded doses: corrections, conflicts, trends, recalls, flows, drop-out.

Each function takes the flat records or the warehouse tables built from them. Doses are
reduced to the columns and groups that an answer needs before anything is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import utc_day
from dosewise.model import LOOKUPS, MUNICIPIO, ORDER_COLUMN, RECORD_FIELDS, UF, VACINA
from dosewise.session import new_work_dir, stage

DOCUMENT = "codigo_documento"


def dose_date(text: Column | str = "data_aplicacao") -> Column:
    """The calendar date (in UTC if the text has an offset) of a text date, or null if it is not valid."""
    return F.date_from_unix_date(utc_day(text).cast("int"))


def correction_log(raw: DataFrame) -> DataFrame:
    """(codigo_documento, _ord, campo, anterior, novo): what each re-sent record changed.

    A record is compared with the one of the same document just before it, field by field.
    Null equals null only. An exact re-send gives no row. Few documents are sent again, so these are
    found by their ids first, and only their records are sorted with all fields.
    """
    resent = raw.where(F.col(DOCUMENT).isNotNull()).groupBy(DOCUMENT).count().where("count > 1").select(DOCUMENT)
    resent = stage(resent, f"{new_work_dir(raw.sparkSession, 'corrections')}/documents")  # its size then decides how it is joined
    fields = [f for f in RECORD_FIELDS if f != DOCUMENT]
    record = F.struct(*fields)
    before = F.lag(record).over(Window.partitionBy(DOCUMENT).orderBy(ORDER_COLUMN))
    versions = (raw.join(resent, DOCUMENT, "left_semi")
                .select(DOCUMENT, ORDER_COLUMN, record.alias("now"), before.alias("before"))
                .where(F.col("before").isNotNull()))
    compared = F.array(*[
        F.struct(F.lit(f).alias("campo"), F.col(f"before.{f}").alias("anterior"), F.col(f"now.{f}").alias("novo"))
        for f in fields
    ])
    changed = F.filter(compared, lambda c: ~c["anterior"].eqNullSafe(c["novo"]))
    return versions.select(DOCUMENT, ORDER_COLUMN, F.inline(changed))


def description_conflicts(raw: DataFrame) -> DataFrame:
    """(tabela, codigo, descricao, ocorrencias, mantida): codes that occur with several descriptions.

    ``mantida`` marks the description that a load keeps: that of the earliest record, where
    the patient side of a record goes before every facility side. A null description counts
    as one. All tables are counted in one pass, and only the counts are compared. The earliest
    records are plain numbers, one for each side, so that the counting needs no sort.
    """
    sides = range(max(len(spec.roles) for spec in (*LOOKUPS, VACINA, UF, MUNICIPIO)))
    occurrences = [
        F.struct(F.lit(spec.name).alias("tabela"), F.col(role[0][1]).alias("codigo"),
                 F.col(role[1][1]).alias("descricao"), F.lit(rank).alias("rank"))
        for spec in (*LOOKUPS, VACINA, UF, MUNICIPIO)
        for rank, role in enumerate(spec.roles)
    ]
    counts = (raw.select(ORDER_COLUMN, F.inline(F.array(*occurrences))).where(F.col("codigo").isNotNull())
              .groupBy("tabela", "codigo", "descricao")
              .agg(F.count(F.lit(1)).alias("ocorrencias"), *[F.min(F.when(F.col("rank") == i, F.col(ORDER_COLUMN))).alias(f"first_{i}") for i in sides]))
    first = F.coalesce(*[F.when(F.col(f"first_{i}").isNotNull(), F.struct(F.lit(i).alias("rank"), F.col(f"first_{i}").alias("at"))) for i in sides])
    counts = counts.withColumn("first", first)
    code = Window.partitionBy("tabela", "codigo")
    return (counts.withColumn("mantida", F.col("first") == F.min("first").over(code))
            .withColumn("n", F.count(F.lit(1)).over(code)).where("n > 1")
            .select("tabela", "codigo", "descricao", "ocorrencias", "mantida"))


def daily_dose_trend(aplicacao: DataFrame, year: int = 2025) -> DataFrame:
    """(vacina_fk, dia, doses, media_7d, acumulado) for every day of ``year`` and every vaccine used in it.

    Doses without a valid date are left out. A null vaccine code is a series of its own. The
    seven-day average of early January looks back into the year before.
    """
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    lead_in = start - dt.timedelta(days=6)
    doses = (aplicacao.select("vacina_fk", dose_date().alias("dia")).where(F.col("dia").between(lead_in, end))
             .groupBy("vacina_fk", "dia").agg(F.count(F.lit(1)).alias("doses")))
    in_year = F.col("dia") >= F.lit(start)
    calendar = doses.where(in_year).select("vacina_fk").distinct().select(
        "vacina_fk", F.explode(F.sequence(F.lit(lead_in), F.lit(end))).alias("dia"), F.lit(0).cast("long").alias("doses"))
    days = doses.unionByName(calendar).groupBy("vacina_fk", "dia").agg(F.sum("doses").alias("doses"))
    by_day = Window.partitionBy("vacina_fk").orderBy("dia")
    return days.select(
        "vacina_fk", "dia", "doses",
        (F.sum("doses").over(by_day.rowsBetween(-6, 0)) / F.lit(7.0)).alias("media_7d"),
        F.sum(F.when(in_year, F.col("doses")).otherwise(0)).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("acumulado"),
    ).where(in_year)


def double_registered_doses(aplicacao: DataFrame) -> DataFrame:
    """(paciente_fk, vacina_fk, dia, documentos, estabelecimentos, sistemas): doses of one patient
    with one vaccine on one day that have different document ids."""
    doses = aplicacao.select("id", "paciente_fk", "vacina_fk", dose_date().alias("dia"), "estabelecimento_fk", "sistema_origem_fk")
    return (doses.dropna(subset=["paciente_fk", "vacina_fk", "dia"]).groupBy("paciente_fk", "vacina_fk", "dia")
            .agg(F.sort_array(F.collect_set("id")).alias("documentos"),
                 F.size(F.collect_set("estabelecimento_fk")).cast("long").alias("estabelecimentos"),
                 F.size(F.collect_set("sistema_origem_fk")).cast("long").alias("sistemas"))
            .where(F.size("documentos") > 1))


def lot_recall_list(aplicacao: DataFrame, estabelecimento: DataFrame, municipio: DataFrame) -> DataFrame:
    """Per vaccine, lot and facility: the facility's names, its doses and patients, first and last day.

    A null vaccine or facility is a value of its own, so every dose with a lot is in one row.
    """
    day = dose_date()
    used = (aplicacao.where(F.col("lote").isNotNull()).groupBy("vacina_fk", "lote", "estabelecimento_fk")
            .agg(F.count(F.lit(1)).alias("doses"), F.countDistinct("paciente_fk").alias("pacientes"),
                 F.min(day).alias("primeiro_dia"), F.max(day).alias("ultimo_dia")))
    cities = municipio.select(F.col("codigo").alias("municipio_fk"), F.col("nome").alias("municipio"))
    places = (estabelecimento.select(F.col("id").alias("estabelecimento_fk"), "nome_fantasia", "municipio_fk")
              .join(cities, "municipio_fk", "left"))
    return used.join(places, "estabelecimento_fk", "left").select(
        "vacina_fk", "lote", "estabelecimento_fk", "nome_fantasia", "municipio", "doses", "pacientes", "primeiro_dia", "ultimo_dia")


def patient_flows(aplicacao: DataFrame, paciente: DataFrame, estabelecimento: DataFrame, municipio: DataFrame) -> DataFrame:
    """Doses and patients from each home municipality to each facility municipality.

    ``parcela`` is the pair's share of all doses of its home municipality. Doses whose patient
    or facility has no municipality are left out.
    """
    homes = paciente.select(F.col("id").alias("paciente_fk"), F.col("municipio_fk").alias("origem")).dropna()
    places = estabelecimento.select(F.col("id").alias("estabelecimento_fk"), F.col("municipio_fk").alias("destino")).dropna()
    visits = aplicacao.groupBy("paciente_fk", "estabelecimento_fk").agg(F.count(F.lit(1)).alias("n"))
    flows = (visits.join(places, "estabelecimento_fk").join(homes, "paciente_fk")
             .groupBy("origem", "destino", "paciente_fk").agg(F.sum("n").alias("n"))
             .groupBy("origem", "destino").agg(F.sum("n").alias("doses"), F.count(F.lit(1)).alias("pacientes")))
    shares = flows.withColumn("parcela", F.col("doses") / F.sum("doses").over(Window.partitionBy("origem")))
    for side in ("origem", "destino"):
        shares = shares.join(municipio.select(F.col("codigo").alias(side), F.col("nome").alias(f"{side}_nome")), side, "left")
    return shares.select("origem", "origem_nome", "destino", "destino_nome", "doses", "pacientes", "parcela")


def vaccine_dropout(aplicacao: DataFrame, vacina: DataFrame) -> DataFrame:
    """Per vaccine: its patients, how many came back on another day, the share that did not, and
    the median days from first to second visit (null if nobody came back)."""
    visits = (aplicacao.select("vacina_fk", "paciente_fk", dose_date().alias("dia")).dropna().distinct())
    in_order = Window.partitionBy("vacina_fk", "paciente_fk").orderBy("dia")
    waits = (visits.withColumn("wait", F.datediff(F.lead("dia").over(in_order), "dia"))
             .withColumn("visit", F.row_number().over(in_order)).where("visit = 1"))
    counts = waits.groupBy("vacina_fk").agg(
        F.count(F.lit(1)).alias("pacientes"), F.count("wait").alias("retornaram"),
        F.percentile("wait", F.lit(0.5)).alias("intervalo_mediano"))
    names = vacina.select(F.col("id").alias("vacina_fk"), F.col("descricao").alias("vacina"))
    return counts.join(names, "vacina_fk", "left").select(
        "vacina_fk", "vacina", "pacientes", "retornaram",
        (1 - F.col("retornaram") / F.col("pacientes")).alias("abandono"), "intervalo_mediano")


def decoded_doses(tables: dict[str, DataFrame]) -> DataFrame:
    """Every dose of the 20 warehouse ``tables`` as one flat row, its codes replaced by descriptions.

    Patients, facilities and vaccines are decoded first, so the doses are joined once with each
    of them. A reference that is null leaves null in all that depends on it.
    """
    def decode(rows: DataFrame, column: str, table: str, name: str) -> DataFrame:
        lookup = tables[table].select(F.col("codigo").alias(column), F.col("descricao").alias(name))
        return rows.join(lookup, column, "left").drop(column)

    def cities(side: str) -> DataFrame:
        states = tables["UF"].select(F.col("sigla").alias("uf_sigla"), F.col("nome").alias(f"uf_{side}"))
        return tables["Municipio"].select(F.col("codigo").alias("municipio_fk"), F.col("nome").alias(f"municipio_{side}"),
                                          "uf_sigla").join(states, "uf_sigla", "left").drop("uf_sigla")

    patients = tables["Paciente"].join(cities("paciente"), "municipio_fk", "left").withColumnRenamed("id", "paciente_fk")
    patients = decode(patients, "raca_cor_fk", "RacaCor", "raca_cor")
    patients = decode(patients, "etnia_indigena_fk", "EtniaIndigena", "etnia_indigena")

    places = tables["Estabelecimento"].join(cities("estabelecimento"), "municipio_fk", "left").withColumnRenamed("id", "estabelecimento_fk")
    places = decode(places, "tipo_fk", "TipoEstabelecimento", "tipo_estabelecimento")
    places = decode(places, "natureza_fk", "NaturezaEstabelecimento", "natureza_estabelecimento")

    vaccines = tables["Vacina"].withColumnsRenamed({"id": "vacina_fk", "descricao": "vacina", "sigla": "sigla_vacina"})
    vaccines = decode(vaccines, "fabricante_fk", "Fabricante", "fabricante")
    vaccines = decode(vaccines, "grupo_atendimento_fk", "GrupoAtendimento", "grupo_atendimento")
    vaccines = decode(vaccines, "categoria_atendimento_fk", "CategoriaAtendimento", "categoria_atendimento")

    doses = tables["Aplicacao"]
    for column, table, name in (
        ("dose_fk", "DoseVacina", "dose"), ("local_aplicacao_fk", "LocalAplicacao", "local_aplicacao"),
        ("via_administracao_fk", "ViaAdministracao", "via_administracao"), ("estrategia_fk", "EstrategiaVacinacao", "estrategia"),
        ("condicao_maternal_fk", "CondicaoMaternal", "condicao_maternal"),
        ("origem_registro_fk", "OrigemRegistro", "origem_registro"), ("sistema_origem_fk", "SistemaOrigem", "sistema_origem"),
    ):
        doses = decode(doses, column, table, name)
    doses = doses.join(vaccines, "vacina_fk", "left").join(places, "estabelecimento_fk", "left").join(patients, "paciente_fk", "left")
    return doses.select(
        "id", "data_aplicacao", "lote", "status_documento",
        "paciente_fk", "sexo", "idade", "cep", "nacionalidade", "raca_cor", "etnia_indigena", "municipio_paciente", "uf_paciente",
        "estabelecimento_fk", "razao_social", "nome_fantasia", "municipio_estabelecimento", "uf_estabelecimento",
        "tipo_estabelecimento", "natureza_estabelecimento",
        "vacina_fk", "vacina", "sigla_vacina", "fabricante", "grupo_atendimento", "categoria_atendimento",
        "dose", "local_aplicacao", "via_administracao", "estrategia", "condicao_maternal", "origem_registro", "sistema_origem")
