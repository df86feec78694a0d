"""Who the patients are: probable doubles, their history, and how many there were in any period."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.age import parse_age
from dosewise.model import ORDER_COLUMN, PACIENTE
from dosewise.operators.dedup import candidate_rows
from dosewise.plans.analysis import dose_date
from dosewise.session import stage

TRAITS = tuple(c for c in PACIENTE.columns if c != PACIENTE.key)
PENALTY = 4.0  # for a trait in which two patients differ
SKETCH_BITS = 12  # 4,096 registers: estimates are about 1.6 % off


def _bits(mask: Column, i: int) -> Column:
    return F.shiftright(mask, i).bitwiseAND(1)


def probable_same_patient(paciente: DataFrame, path: str, least_weight: float | None = None) -> DataFrame:
    """(paciente_a, paciente_b, peso): pairs of patients who are probably one person.

    A trait in which both have the same value adds log2(patients with a value / patients with
    this value); one in which they differ takes away ``PENALTY``; one that either lacks counts
    nothing. Pairs count from ``least_weight`` on, by default log2 of the number of patients.

    No pair is compared in vain. A patient alone tells which sets of shared traits would be
    enough, given which traits the other one lacks: the smallest such sets, with their values,
    are its keys. Whoever shares a key is a result, and every result shares one.
    """
    everyone = paciente.count()
    least = (math.log2(everyone) if everyone else 0.0) if least_weight is None else least_weight
    least -= 1e-9
    values = [F.struct(F.lit(i).alias("trait"), F.col(c).cast("string").alias("value")) for i, c in enumerate(TRAITS)]
    counts = (paciente.select(F.inline(F.array(*values))).where("value is not null").groupBy("trait", "value").agg(F.count(F.lit(1)).alias("n")))
    weights = stage(counts.withColumn("weight", F.log2(F.sum("n").over(Window.partitionBy("trait")) / F.col("n"))).drop("n"), f"{path}/weights")

    # Each patient with its traits and their weights; the joins see one small table per trait.
    rows = paciente.select("id", *[F.col(c).cast("string").alias(c) for c in TRAITS])
    for i, c in enumerate(TRAITS):
        rows = rows.join(weights.where(F.col("trait") == i).select(F.col("value").alias(c), F.col("weight").alias(f"w{i}")), c, "left")
    has = sum((F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(TRAITS)), F.lit(0))
    people = stage(rows.select("id", *TRAITS, *[F.coalesce(f"w{i}", F.lit(0.0)).alias(f"w{i}") for i in range(len(TRAITS))], has.alias("has")), f"{path}/people")

    # Every way in which two patients can have traits (at most 128 each), with every set they can share.
    kinds = sorted(r[0] for r in people.select("has").distinct().collect())
    plans = [(mine, other, shared) for mine in kinds for other in kinds for shared in range(1, 1 << len(TRAITS)) if shared & mine & other == shared]
    plans = people.sparkSession.createDataFrame(plans, "has int, other int, shared int")
    total = sum((F.col(f"w{i}") * _bits(F.col("shared"), i) for i in range(len(TRAITS))), F.lit(0.0))
    differ = F.bit_count(F.col("has").bitwiseAND(F.col("other")).bitwiseXOR(F.col("shared")))
    weight = total - PENALTY * differ
    # A set is one of the smallest if no trait can be left out: the weight lost and the penalty would be too much.
    lightest = F.least(*[F.when(_bits(F.col("shared"), i) == 1, F.col(f"w{i}")).otherwise(F.lit(1e9)) for i in range(len(TRAITS))])
    enough = (weight >= least) & ((weight - lightest - PENALTY < least) | (F.bit_count("shared") == 1))
    same = F.xxhash64(F.least("has", "other"), F.greatest("has", "other"), "shared", *[F.when(_bits(F.col("shared"), i) == 1, F.col(c)) for i, c in enumerate(TRAITS)])
    keyed = people.join(F.broadcast(plans), "has").where(enough).select(same.alias("key"), "other", "id", "has", *TRAITS, *[f"w{i}" for i in range(len(TRAITS))])

    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.has") == F.col("b.other")) & (F.col("a.other") == F.col("b.has")))
    peso = sum((F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), F.col(f"a.w{i}")).when(F.col(f"a.{c}") != F.col(f"b.{c}"), -PENALTY).otherwise(0.0)
                for i, c in enumerate(TRAITS)), F.lit(0.0))
    pairs = pairs.select(F.col("a.id").alias("paciente_a"), F.col("b.id").alias("paciente_b"), peso.alias("peso")).where(F.col("peso") >= least)
    return pairs.groupBy("paciente_a", "paciente_b").agg(F.max("peso").alias("peso"))


def patient_history(raw: DataFrame) -> DataFrame:
    """(id, versao, the patient's traits, desde, ate, registros): every version of each patient.

    A version starts where a record's traits differ from those of the patient's record just
    before. ``desde`` is its first arrival number, ``ate`` that of the next version.
    """
    typed = [parse_age(F.col(c)).alias(c) if PACIENTE.type_of(c).typeName() == "integer" else F.col(c) for c in TRAITS]
    records = candidate_rows(raw, PACIENTE, (ORDER_COLUMN,)).select("id", *typed, ORDER_COLUMN)
    patient = Window.partitionBy("id")
    in_order = patient.orderBy(ORDER_COLUMN)
    traits = F.struct(*TRAITS)
    changed = F.coalesce(~F.lag(traits).over(in_order).eqNullSafe(traits), F.lit(True))
    starts = (records.withColumn("changed", changed).withColumn("place", F.row_number().over(in_order))
              .withColumn("all", F.count(F.lit(1)).over(patient)).where("changed or place = 1"))
    next_place = F.coalesce(F.lead("place").over(in_order), F.col("all") + 1)
    return starts.select("id", F.row_number().over(in_order).alias("versao"), *TRAITS, F.col(ORDER_COLUMN).alias("desde"),
                         F.lead(ORDER_COLUMN).over(in_order).alias("ate"), (next_place - F.col("place")).cast("long").alias("registros"))


def monthly_patients(aplicacao: DataFrame, estabelecimento: DataFrame, municipio: DataFrame, year: int) -> DataFrame:
    """(nivel, codigo, mes, pacientes): a sketch of the distinct patients of each place and month of ``year``.

    Places are facility municipalities, their states and the whole country. Sketches can be
    united, so these few rows answer every later question about longer periods or larger places.
    """
    places = (estabelecimento.select(F.col("id").alias("estabelecimento_fk"), "municipio_fk")
              .join(municipio.select(F.col("codigo").alias("municipio_fk"), "uf_sigla"), "municipio_fk", "left"))
    day = dose_date()
    visits = (aplicacao.where(F.col("paciente_fk").isNotNull() & (F.year(day) == year))
              .select("estabelecimento_fk", F.month(day).alias("mes"), "paciente_fk").distinct())
    levels = F.array(*[F.struct(F.lit(level).alias("nivel"), code.alias("codigo")) for level, code in (
        ("municipio", F.col("municipio_fk")), ("uf", F.col("uf_sigla")), ("total", F.lit(None).cast("string")))])
    at = visits.join(places, "estabelecimento_fk", "left").select(F.inline(levels), "mes", "paciente_fk")
    return (at.where("codigo is not null or nivel = 'total'").groupBy("nivel", "codigo", "mes")
            .agg(F.hll_sketch_agg("paciente_fk", SKETCH_BITS).alias("pacientes")))


def patients_by_any_period(monthly: DataFrame) -> DataFrame:
    """(nivel, codigo, mes_inicial, mes_final, pacientes): distinct patients of every place and run of months,
    from :func:`monthly_patients` alone."""
    month = F.col("mes")
    runs = (monthly.withColumn("mes_inicial", F.explode(F.sequence(F.lit(1), month)))
            .withColumn("mes_final", F.explode(F.sequence(month, F.lit(12)))))
    united = runs.groupBy("nivel", "codigo", "mes_inicial", "mes_final").agg(F.hll_union_agg("pacientes").alias("pacientes"))
    return united.withColumn("pacientes", F.hll_sketch_estimate("pacientes"))
