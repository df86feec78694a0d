"""Key checks report damage, and stay empty on the normaliser's own output."""

from __future__ import annotations

from dosewise.plans import normalize
from dosewise.plans.validate import warehouse_violations
from fixtures import edge_records


def test_clean_tables_have_no_violations(spark):
    assert warehouse_violations(normalize.build_all(edge_records(spark))).count() == 0


def test_repeated_key_and_missing_parent_are_reported(spark):
    t = normalize.build_all(edge_records(spark))
    t["Paciente"] = t["Paciente"].unionByName(t["Paciente"].where("id = 'p1'"))
    t["Estabelecimento"] = t["Estabelecimento"].where("id <> 'e2'")
    got = {(r.tipo, r.tabela, r.coluna, r.valor, r.linhas) for r in warehouse_violations(t).collect()}
    assert got == {("pk", "Paciente", "id", "p1", 2), ("fk", "Aplicacao", "estabelecimento_fk", "e2", 1)}


def test_an_empty_violation_table_is_still_written_and_read_back(spark):
    from dosewise.session import stage
    from dosewise.session import new_work_dir

    empty = warehouse_violations(normalize.build_all(edge_records(spark)))
    back = stage(empty, f"{new_work_dir(spark, 't-empty-violations')}/violations")
    assert back.count() == 0 and back.columns == ["tipo", "tabela", "coluna", "valor", "linhas"]
