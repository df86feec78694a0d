"""Questions that follow patients, facilities and municipalities through time.

Each function takes warehouse tables built from the dose records, and reduces the doses to
the days and codes that matter before it compares them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions import age_band
from dosewise.plans.analysis import dose_date
from dosewise.session import stage


def doses_too_early(aplicacao: DataFrame, days: int = 28, days_by_vaccine: Mapping[str, int] | None = None) -> DataFrame:
    """(id, paciente_fk, vacina_fk, dia, dia_anterior, anteriores, intervalo): doses given fewer than
    ``days`` days after the patient's last earlier day with a dose of the same vaccine.

    ``days_by_vaccine`` gives single vaccine codes their own number. Doses of one day aren't early
    for each other. Doses without a patient, vaccine or valid date are left out.
    """
    least = F.lit(days)
    for code, own in (days_by_vaccine or {}).items():
        least = F.when(F.col("vacina_fk") == code, own).otherwise(least)
    doses = aplicacao.select("id", "paciente_fk", "vacina_fk", dose_date().alias("dia")).dropna()
    by_day = doses.groupBy("paciente_fk", "vacina_fk", "dia").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    in_order = Window.partitionBy("paciente_fk", "vacina_fk").orderBy("dia")
    early = (by_day.withColumn("dia_anterior", F.lag("dia").over(in_order)).withColumn("anteriores", F.lag("ids").over(in_order))
             .withColumn("intervalo", F.datediff("dia", "dia_anterior")).where(F.col("intervalo") < least))
    return early.select(F.explode("ids").alias("id"), "paciente_fk", "vacina_fk", "dia", "dia_anterior", "anteriores", "intervalo")


def vaccination_campaigns(aplicacao: DataFrame, pause: int = 7) -> DataFrame:
    """(estabelecimento_fk, inicio, fim, dias_ativos, doses, pacientes): the periods in which each facility
    vaccinated without a pause of more than ``pause`` days.

    A facility's doses are summed up per day and patient before its days are put in order, so
    that a busy facility is no more work than it has days.
    """
    doses = aplicacao.select("estabelecimento_fk", dose_date().alias("dia"), "paciente_fk").dropna(subset=["estabelecimento_fk", "dia"])
    visits = doses.groupBy("estabelecimento_fk", "dia", "paciente_fk").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("estabelecimento_fk").orderBy("dia")
    before = F.lag("dia").over(in_order)
    starts = F.when(before.isNull() | (F.datediff("dia", before) > pause), F.col("dia"))
    days = (visits.select("estabelecimento_fk", "dia").distinct().withColumn("starts", starts)
            .select("estabelecimento_fk", "dia", F.last("starts", ignorenulls=True).over(in_order).alias("inicio")))
    return visits.join(days, ["estabelecimento_fk", "dia"]).groupBy("estabelecimento_fk", "inicio").agg(
        F.max("dia").alias("fim"), F.countDistinct("dia").alias("dias_ativos"), F.sum("n").alias("doses"), F.countDistinct("paciente_fk").alias("pacientes"))


def vaccine_sequences(aplicacao: DataFrame, path: str, least_percent: float = 1.0) -> DataFrame:
    """(sequencia, pacientes, parcela): the orders of vaccines that at least ``least_percent`` percent of the patients follow.

    A patient starts each vaccine once, so it follows a sequence in one way only. Sequences grow
    by one vaccine at a time, and only those that enough patients follow grow on. Each length is
    written under ``path``.
    """
    starts = (aplicacao.select("paciente_fk", "vacina_fk", dose_date().alias("dia")).dropna()
              .groupBy("paciente_fk", "vacina_fk").agg(F.min("dia").alias("dia")))
    starts = stage(starts, f"{path}/starts")
    patients = starts.select("paciente_fk").distinct().count()
    followed = starts.select("paciente_fk", F.array("vacina_fk").alias("sequencia"), F.col("dia").alias("ate"))
    found, length = None, 1
    while True:
        length += 1
        longer = (followed.join(starts, "paciente_fk").where(F.col("dia") > F.col("ate"))
                  .select("paciente_fk", F.concat("sequencia", F.array("vacina_fk")).alias("sequencia"), F.col("dia").alias("ate")))
        longer = stage(longer, f"{path}/followed-{length}")
        common = longer.groupBy("sequencia").agg(F.count(F.lit(1)).alias("pacientes")).where(100 * F.col("pacientes") >= F.lit(least_percent * patients))
        common = stage(common, f"{path}/common-{length}")
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found.withColumn("parcela", F.col("pacientes") / F.lit(max(patients, 1)))
        followed = longer.join(common.select("sequencia"), "sequencia", "left_semi")


def vaccination_coverage(aplicacao: DataFrame, paciente: DataFrame, vacina: DataFrame, municipio: DataFrame,
                         inhabitants: DataFrame | None = None) -> DataFrame:
    """(municipio_fk, municipio, faixa_etaria, vacina_fk, populacao, vacinados, cobertura): the share of the patients of each
    municipality and age band that got each vaccine, also where nobody did.

    ``inhabitants`` (municipio_fk, faixa_etaria, populacao) replaces the number of patients where
    it has the group. Patients without a municipality are a group of their own.
    """
    people = paciente.select(F.col("id").alias("paciente_fk"), "municipio_fk", age_band("idade").alias("faixa_etaria"))
    reached = aplicacao.select("paciente_fk", "vacina_fk").dropna().distinct().join(people, "paciente_fk")
    groups = people.groupBy("municipio_fk", "faixa_etaria").agg(F.count(F.lit(1)).alias("populacao"))
    if inhabitants is not None:
        given = inhabitants.select(F.col("municipio_fk").alias("m"), F.col("faixa_etaria").alias("f"), F.col("populacao").cast("long").alias("given"))
        groups = groups.join(given, F.col("municipio_fk").eqNullSafe(F.col("m")) & (F.col("faixa_etaria") == F.col("f")), "left").select(
            "municipio_fk", "faixa_etaria", F.coalesce("given", "populacao").alias("populacao"))
    codes = [r[0] for r in vacina.select("id").collect()]  # a code table of some dozens of rows
    every = groups.select("municipio_fk", "faixa_etaria", F.explode(F.array(*map(F.lit, codes)).cast("array<string>")).alias("vacina_fk"), "populacao", F.lit(0).alias("n"))
    counted = reached.groupBy("municipio_fk", "faixa_etaria", "vacina_fk").agg(F.count(F.lit(1)).alias("n"))
    both = every.unionByName(counted.withColumn("populacao", F.lit(0))).groupBy("municipio_fk", "faixa_etaria", "vacina_fk").agg(
        F.sum("populacao").alias("populacao"), F.sum("n").alias("vacinados"))
    names = municipio.select(F.col("codigo").alias("municipio_fk"), F.col("nome").alias("municipio"))
    return both.join(names, "municipio_fk", "left").select(
        "municipio_fk", "municipio", "faixa_etaria", "vacina_fk", "populacao", "vacinados", (F.col("vacinados") / F.col("populacao")).alias("cobertura"))


def catchment_areas(flows: DataFrame, municipio: DataFrame, path: str) -> DataFrame:
    """(municipio, nome, pertence_a, centro, passos): the area that each municipality's patients travel in.

    ``flows`` has the doses from each home municipality (origem) to each facility municipality
    (destino). A municipality belongs to the one that treats most of its travellers, if that is
    larger; otherwise it is a centre. Sizes are doses given there. Of equal ones, the lower code
    counts as larger, so no two belong to each other. Each step towards the centres doubles the
    distance looked ahead, and is written under ``path``.
    """
    flows = stage(flows.select("origem", "destino", "doses"), f"{path}/flows")
    sizes = flows.select(F.col("destino").alias("municipio"), "doses").unionByName(flows.select(F.col("origem").alias("municipio"), F.lit(0).alias("doses")))
    sizes = sizes.groupBy("municipio").agg(F.sum("doses").alias("size"))
    best = F.min(F.struct((-F.col("doses")).alias("most"), "destino"))["destino"]
    goals = flows.where("origem <> destino").groupBy(F.col("origem").alias("municipio")).agg(best.alias("goal"))
    larger = (F.col("goal_size") > F.col("size")) | ((F.col("goal_size") == F.col("size")) & (F.col("goal") < F.col("municipio")))
    belongs = (sizes.join(goals, "municipio", "left").join(sizes.select(F.col("municipio").alias("goal"), F.col("size").alias("goal_size")), "goal", "left")
               .select("municipio", F.when(larger, F.col("goal")).alias("pertence_a")))
    belongs = stage(belongs, f"{path}/belongs")
    ahead = belongs.select("municipio", F.coalesce("pertence_a", "municipio").alias("centro"), F.col("pertence_a").isNotNull().cast("int").alias("passos"))
    turn = 0
    while True:
        further = ahead.select(F.col("municipio").alias("centro"), F.col("centro").alias("next"), F.col("passos").alias("more"))
        ahead = stage(ahead.join(further, "centro").select("municipio", F.col("next").alias("centro"), (F.col("passos") + F.col("more")).alias("passos"), "more"),
                      f"{path}/ahead-{turn}")
        turn += 1
        if ahead.where("more > 0").isEmpty():
            break
        ahead = ahead.drop("more")
    names = municipio.select(F.col("codigo").alias("municipio"), "nome")
    return belongs.join(ahead, "municipio").join(names, "municipio", "left").select("municipio", "nome", "pertence_a", "centro", "passos")
