"""Patients, sequences, periods, versions and live counts against plain searches. All values are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.plans import changes, followup, load, patients
from dosewise.session import new_work_dir
from dosewise.sources.warehouse import Warehouse
from dosewise.streaming import dose_counts
from fixtures import edge_records

DOSES = "id string, paciente_fk string, vacina_fk string, estabelecimento_fk string, data_aplicacao string"


@pytest.mark.parametrize("least", [None, 3.0, 6.0])
def test_same_patients_equal_a_comparison_of_all_pairs(spark, least):
    rng = random.Random(8)
    pick = lambda values, lack: None if rng.random() < lack else rng.choice(values)
    people = [(f"p{i:03}", pick("FM", 0.1), pick([1, 2, 3, 30, 31, 60], 0.2), pick([f"c{j}" for j in range(40)], 0.3), "B",
               pick(["1", "1", "2", ""], 0.1), pick(["m1", "m1", "m2", "m3"], 0.2), pick(["e"], 0.9)) for i in range(150)]
    people += [("x1", *people[0][1:]), ("x2", *people[0][1:]), ("x3", *[None] * 7)]
    schema = "id string, sexo string, idade int, cep string, nacionalidade string, raca_cor_fk string, municipio_fk string, etnia_indigena_fk string"
    with_value = [sum(p[c] is not None for p in people) for c in range(8)]
    weight = [{v: math.log2(with_value[c] / n) for v, n in ((v, sum(p[c] == v for p in people)) for v in {p[c] for p in people} - {None})} for c in range(8)]
    want = {}
    for a, b in itertools.combinations(sorted(people, key=lambda p: p[0]), 2):
        total = sum(0 if a[c] is None or b[c] is None else weight[c][a[c]] if a[c] == b[c] else -4 for c in range(1, 8))
        if total >= (math.log2(len(people)) if least is None else least) - 1e-9:
            want[a[0], b[0]] = total
    found = patients.probable_same_patient(spark.createDataFrame(people, schema), new_work_dir(spark, "t-same"), least).collect()
    assert len(found) == len(want) > 2 and {(r[0], r[1]): r[2] for r in found} == pytest.approx(want)


def test_sequences_equal_a_search_of_all_orders(spark):
    rng = random.Random(9)
    day = lambda: (dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(40))).isoformat()
    rows = [(str(i), f"p{rng.randrange(60)}", rng.choice("aaabbcde"), "f", day()) for i in range(400)]
    rows += [("x", None, "a", "f", "2025-01-01"), ("y", "p1", None, "f", "2025-01-01"), ("z", "p1", "a", "f", "sem data")]
    starts: dict[str, dict[str, str]] = {}
    for _, patient, vaccine, _, date in rows[:400]:
        own = starts.setdefault(patient, {})
        own[vaccine] = min(own.get(vaccine, date), date)
    want = {}
    for length in range(2, 6):
        for order in itertools.permutations("abcde", length):
            n = sum(all(v in s for v in order) and all(s[a] < s[b] for a, b in itertools.pairwise(order)) for s in starts.values())
            if 100 * n >= 10 * len(starts):
                want[order] = (n, n / len(starts))
    found = followup.vaccine_sequences(spark.createDataFrame(rows, DOSES), new_work_dir(spark, "t-sequences"), 10).collect()
    assert {tuple(r[0]): (r[1], r[2]) for r in found} == want and max(map(len, want)) > 2
    assert followup.vaccine_sequences(spark.createDataFrame([], DOSES), new_work_dir(spark, "t-sequences")).count() == 0


def test_early_doses_by_vaccine_and_at_the_exact_gap(spark):
    rows = [("a", "p", "v", "f", "2025-01-01"), ("b", "p", "v", "f", "2025-01-29"), ("c", "p", "v", "f", "2025-02-25"), ("d", "p", "v", "f", "2025-02-25"),
            ("e", "p", "w", "f", "2025-01-01"), ("g", "p", "w", "f", "2025-01-29")]
    doses = spark.createDataFrame(rows, DOSES)
    assert sorted((r.id, r.intervalo, r.anteriores) for r in followup.doses_too_early(doses, 28).collect()) == [("c", 27, ["b"]), ("d", 27, ["b"])]
    assert {r.id for r in followup.doses_too_early(doses, 28, {"w": 29}).collect()} == {"c", "d", "g"}


def test_patients_of_any_period_are_close_to_exact(spark, sf001):
    found = {tuple(r)[:4]: r.pacientes for r in jobs.patients_by_any_period(spark, sf001).collect()}
    doses, places, cities = jobs._built(spark, sf001, "Aplicacao", "Estabelecimento", "Municipio")
    from dosewise.plans.analysis import dose_date
    exact = (doses.join(places.select(F.col("id").alias("estabelecimento_fk"), "municipio_fk"), "estabelecimento_fk", "left")
             .join(cities.select(F.col("codigo").alias("municipio_fk"), "uf_sigla"), "municipio_fk", "left")
             .select("paciente_fk", "municipio_fk", "uf_sigla", dose_date().alias("d")).where("paciente_fk is not null and year(d) = 2025").collect())
    want: dict[tuple, set] = {}
    for r in exact:
        for level, code in (("municipio", r.municipio_fk), ("uf", r.uf_sigla), ("total", None)):
            if code is not None or level == "total":
                for first in range(1, r.d.month + 1):
                    for last in range(r.d.month, 13):
                        want.setdefault((level, code, first, last), set()).add(r.paciente_fk)
    off = [max(0, abs(found[k] - len(v)) - 1) / len(v) for k, v in want.items()]
    assert found.keys() == want.keys() and max(off) < 0.15 and sum(x > 0.05 for x in off) < 0.05 * len(off)


def test_pruning_keeps_the_newest_versions(spark):
    root = new_work_dir(spark, "t-prune")
    raw, wh = edge_records(spark), Warehouse(spark, root)
    for _ in range(3):
        load.full_refresh(raw, root)
    current = wh.current_version()
    rows = wh.table("Paciente").collect()
    with wh.writing("failed") as path:  # a load that left files and published nothing
        raw.write.parquet(path)
    with pytest.raises(ValueError):
        wh.prune(0)
    assert wh.prune(5) == ["failed"] and len(wh.published_versions()) == 3
    assert len(wh.prune(2)) == 1 and wh.prune(2) == []
    folders = {r[0].split("/versions/")[1].split("/")[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(f"{root}/versions").select("path").distinct().collect()}
    assert folders == set(wh.published_versions()) and len(folders) == 2
    assert wh.current_version() == current and wh.table("Paciente").collect() == rows


def test_changes_turn_the_old_version_into_the_new_one(spark):
    root = new_work_dir(spark, "t-changes")
    raw, wh = edge_records(spark), Warehouse(spark, root)
    load.full_refresh(raw.where("_ord >= 3"), root)
    old = wh.current_version()
    load.full_refresh(raw.where("_ord < 10"), root)
    keyed = lambda version: {(r.tabela, r.chave): r.linha for r in changes.keyed_rows(wh.tables(version)).collect()}
    before, after = keyed(old), keyed(wh.current_version())
    found = changes.version_changes(wh.tables(old), wh.tables()).collect()
    assert {r.mudanca for r in found} == {"nova", "removida", "alterada"}
    for r in found:
        assert before.get((r.tabela, r.chave)) == r.antes and (r.mudanca == "nova") == (r.antes is None)
        before[r.tabela, r.chave] = r.depois
    assert {k: v for k, v in before.items() if v is not None} == after
    assert changes.version_changes(wh.tables(old), wh.tables(old)).count() == 0


def test_an_export_replaces_the_one_before(spark):
    root = new_work_dir(spark, "t-export")
    for n in (3, 2):
        assert load.publish_export(spark.range(n), root).count() == n
    assert load.current_export(spark, root).count() == 2


@pytest.mark.parametrize("order", [1, -1])
def test_live_counts_across_a_restart(spark, order):
    """Late first versions move their dose, repeats count once, and the stream stops after the first two files."""
    work = new_work_dir(spark, "t-live")
    raw = edge_records(spark)
    parts = [raw.where(f"_ord % 3 = {i}") for i in range(3)][::order] + [raw]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{work}/in/arrival={i}")
        if i in (1, 3):
            dose_counts.start_dose_counts(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", files_per_batch=1).awaitTermination()
    first = {}
    for r in sorted(raw.withColumn("dia", dose_counts.dose_date("data_vacina")).collect(), key=lambda r: r._ord):
        if r.codigo_documento is not None:
            first.setdefault(r.codigo_documento, (r.dia, r.codigo_municipio_estabelecimento))
    want = {place: list(first.values()).count(place) for place in first.values()}
    assert {(r.dia, r.municipio): r.doses for r in dose_counts.read_dose_counts(spark, f"{work}/out").collect()} == want


def test_live_counts_keep_no_state_document_by_document(spark):
    work = new_work_dir(spark, "t-live")
    edge_records(spark).coalesce(1).write.parquet(f"{work}/in")
    query = dose_counts.start_dose_counts(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]
