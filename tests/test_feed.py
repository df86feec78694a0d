"""Feed pages: which pages a run keeps, when it fails, and the live source's requests.
All page bodies and records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from dosewise.sources import feed
from dosewise.sources.feed_api import fetch_run, register_feed_source
from dosewise.sources.snapshot import scan_array_files

T0 = dt.datetime(2026, 1, 5)


def _body(*docs):
    return json.dumps({"doses_aplicadas_pni": [{"codigo_documento": d, "numero_idade_paciente": 34} for d in docs]})


GOOD, EMPTY = _body("a", "b"), _body()


def _responses(spark, pages):
    rows = [(1, i, status, body, T0 + dt.timedelta(seconds=i)) for i, (status, body) in enumerate(pages)]
    return spark.createDataFrame(rows, "run_id bigint, page int, status int, body string, fetched_at timestamp")


def _outcome(spark, pages, max_pages=100):
    resp = _responses(spark, pages)
    p = feed.page_prefix(feed.earliest_deliveries(resp, max_pages), max_pages).first()
    recs = feed.unnest_records(resp, max_pages)
    return (p.stop_page, p.kept_pages, p.failed), sorted((r.page, r.pos) for r in recs.collect())


def test_empty_array_stops(spark):
    assert _outcome(spark, [(200, GOOD), (200, GOOD), (200, EMPTY), (200, GOOD)])[0] == (2, 2, False)


def test_error_status_stops(spark):
    (stop, kept, failed), recs = _outcome(spark, [(200, GOOD), (500, "oops"), (200, GOOD)])
    assert (stop, kept, failed) == (1, 1, False) and recs == [(0, 0), (0, 1)]


def test_missing_or_null_member_stops(spark):
    assert _outcome(spark, [(200, GOOD), (200, "{}"), (200, GOOD)])[0] == (1, 1, False)
    assert _outcome(spark, [(200, GOOD), (200, '{"doses_aplicadas_pni": null}'), (200, GOOD)])[0] == (1, 1, False)


def test_short_page_does_not_stop(spark):
    (stop, kept, failed), recs = _outcome(spark, [(200, GOOD), (200, _body("c")), (200, GOOD)])
    assert (stop, kept, failed) == (3, 3, False) and len(recs) == 5


def test_max_pages_caps_the_run(spark):
    (stop, kept, failed), recs = _outcome(spark, [(200, GOOD)] * 5, max_pages=3)
    assert (stop, kept, failed) == (None, 3, False) and {p for p, _ in recs} == {0, 1, 2}


def test_malformed_kept_page_fails_the_run(spark):
    (stop, kept, failed), recs = _outcome(spark, [(200, GOOD), (200, '{"doses_aplicadas_pni": [{"a"')])
    assert failed and recs == []


def test_damage_after_the_stop_is_ignored(spark):
    (stop, kept, failed), recs = _outcome(spark, [(200, GOOD), (503, ""), (200, "<html>")])
    assert (stop, kept, failed) == (1, 1, False) and recs == [(0, 0), (0, 1)]


def test_first_error_gives_nothing(spark):
    assert _outcome(spark, [(500, "down"), (200, GOOD)]) == ((0, 0, False), [])


def test_earliest_delivery_wins_and_numbers_become_text(spark):
    rows = [
        (1, 0, 200, _body("late"), T0 + dt.timedelta(hours=1)),
        (1, 0, 200, _body("early"), T0),
        (1, 0, 200, _body("early"), T0),
    ]
    resp = spark.createDataFrame(rows, "run_id bigint, page int, status int, body string, fetched_at timestamp")
    recs = feed.unnest_records(resp).collect()
    assert [(r.codigo_documento, r.numero_idade_paciente) for r in recs] == [("early", "34")]


def test_live_source_requests_each_page_once(spark, tmp_path):
    log = tmp_path / "requests.txt"

    log_path = str(log)

    def fake_fetch(url, limit, offset, timeout):
        # A simulated feed with seven good pages; it must not refer to this test module,
        # because executors unpickle it without importing the tests.
        import json as _json

        with open(log_path, "a") as f:
            f.write(f"{limit} {offset}\n")
        docs = [{"codigo_documento": f"doc{offset}"}] if offset < 7 else []
        return 200, _json.dumps({"doses_aplicadas_pni": docs})

    name = register_feed_source(spark, fake_fetch, "test_feed")
    pages = fetch_run(spark, str(tmp_path / "log"), "http://feed.invalid/doses", 1, name,
                      max_pages=10, pages_per_partition=3, delay=0)
    recs = feed.unnest_records(pages, 10)
    assert sorted(r.codigo_documento for r in recs.collect()) == [f"doc{i}" for i in range(7)]
    requested = [tuple(map(int, line.split())) for line in log.read_text().splitlines()]
    offsets = [o for _, o in requested]
    assert all(lim == 1000 for lim, _ in requested)
    # Each page once; the reader of pages 6-8 stops after the empty page 7.
    assert sorted(offsets) == [0, 1, 2, 3, 4, 5, 6, 7, 9]


def test_a_run_with_no_page_below_the_cap_stops_at_zero(spark):
    rows = [(1, 0, 200, GOOD, T0), (2, 5, 200, GOOD, T0)]
    resp = spark.createDataFrame(rows, "run_id bigint, page int, status int, body string, fetched_at timestamp")
    got = {r.run_id: (r.stop_page, r.kept_pages, r.failed) for r in feed.run_outcomes(resp, max_pages=3).collect()}
    assert got == {1: (1, 1, False), 2: (0, 0, False)}


def test_numbers_stay_as_written(spark):
    text = 'quoted \\" 1.50, [2.50, {"x": 3.50'.replace('"x"', '\\"x\\"')
    record = '{"numero_idade_paciente": 34.50, "codigo_vacina":1e2, "codigo_dose_vacina" : -0, "codigo_documento": "%s", "codigo_paciente": 12}' % text
    body = '{"doses_aplicadas_pni": [%s,\n%s], "total": 2.0}' % (record, record)
    found = feed.unnest_records(_responses(spark, [(200, body)])).collect()
    assert [(r.numero_idade_paciente, r.codigo_vacina, r.codigo_dose_vacina, r.codigo_documento, r.codigo_paciente) for r in found] == [
        ("34.50", "1e2", "-0", 'quoted " 1.50, [2.50, {"x": 3.50', "12")] * 2
    files = spark.createDataFrame([(1, f"[{record}]")], "file_id long, content string")
    assert scan_array_files(files).first().numero_idade_paciente == "34.50"
