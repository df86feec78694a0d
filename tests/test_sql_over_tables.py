"""Caller SQL over the stored tables, and over all tables of a fresh load."""

from __future__ import annotations

from collections import defaultdict

from dosewise import jobs
from dosewise.model import WAREHOUSE


def test_default_sql_counts_lots_per_municipality(spark, odd):
    rows = {t: spark.read.parquet(f"{odd}/wh_{t}.parquet").collect() for t in ("municipio", "estabelecimento", "aplicacao")}
    lots = defaultdict(set)
    for a in rows["aplicacao"]:
        lots[a.estabelecimento_fk].add(a.lote)
    expected = {m.nome: (set(), set()) for m in rows["municipio"]}
    for m in rows["municipio"]:
        for e in rows["estabelecimento"]:
            if e.municipio_fk == m.codigo:
                expected[m.nome][0].update(lots[e.id] - {None})
                expected[m.nome][1].add(e.id)
    found = {r.municipio: (r.lotes, r.estabelecimentos) for r in jobs.sql_over_tables(spark, odd).collect()}
    assert found == {name: (len(a), len(b)) for name, (a, b) in expected.items()}


def test_caller_sql_sees_every_stored_table(spark, odd):
    sql = """
    SELECT (SELECT count(*) FROM Aplicacao) AS a, (SELECT count(*) FROM Paciente) AS p,
           (SELECT count(*) FROM Estabelecimento) AS e, (SELECT count(*) FROM Municipio) AS m,
           (SELECT count(*) FROM LocalAplicacao) AS l
    """
    row = jobs.sql_over_tables(spark, odd, sql).first()
    expected = [spark.read.parquet(f"{odd}/{t}.parquet").count()
                for t in ("wh_aplicacao", "wh_paciente", "wh_estabelecimento", "wh_municipio", "wh_local_aplicacao")]
    assert list(row) == expected


def test_caller_sql_sees_every_loaded_table(spark, odd):
    counts = " UNION ALL ".join(f"SELECT '{t.name}' AS tabela, count(*) AS linhas FROM {t.name}" for t in WAREHOUSE)
    by_sql = {r.tabela: r.linhas for r in jobs.sql_over_loaded_warehouse(spark, odd, counts).collect()}
    assert by_sql == {r.tabela: r.linhas for r in jobs.full_refresh(spark, odd).collect()} and len(by_sql) == 20
