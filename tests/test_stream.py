"""The feed stream gives the batch result after every row has arrived, across restarts,
repeated deliveries and a stop page that arrives after pages it cuts off. Pages are made up."""

from __future__ import annotations

import datetime as dt
import json

from dosewise.session import new_work_dir
from dosewise.sources import feed
from dosewise.streaming import feed_stream

T0 = dt.datetime(2026, 1, 5)
SCHEMA = "run_id bigint, page int, status int, body string, fetched_at timestamp"


def _body(*docs):
    return json.dumps({"doses_aplicadas_pni": [{"codigo_documento": d} for d in docs]})


ARRIVALS = [
    [(1, 0, 200, _body("a0", "a1"), T0), (1, 1, 200, _body("b0"), T0), (1, 3, 200, _body("d0"), T0),
     (2, 0, 200, _body("x0"), T0)],
    [(1, 0, 200, _body("a0", "a1"), T0), (2, 1, 200, _body("y0"), T0)],   # a repeated delivery
    [(1, 2, 503, "", T0), (2, 2, 200, "<html>", T0)],                      # late stop; a malformed kept page
    [(3, 0, 200, _body("z0"), T0), (3, 1, 200, _body(), T0)],
]


def _records(df):
    return sorted((r.run_id, r.page, r.pos, r.codigo_documento) for r in df.collect())


def test_stream_equals_batch_across_restart(spark):
    work = new_work_dir(spark, "t-stream")
    src, out, ck = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    for i, rows in enumerate(ARRIVALS[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/arrival={i}")
    feed_stream.start_feed_stream(spark, src, out, ck, files_per_batch=1).awaitTermination()
    # Page 2 of run 1 is still missing, so page 3 does not count yet.
    assert _records(feed_stream.read_snapshot(spark, out)) == [(1, 0, 0, "a0"), (1, 0, 1, "a1"), (1, 1, 0, "b0"), (2, 0, 0, "x0"), (2, 1, 0, "y0")]
    for i, rows in enumerate(ARRIVALS[2:], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/arrival={i}")
    feed_stream.start_feed_stream(spark, src, out, ck, files_per_batch=1).awaitTermination()
    everything = spark.createDataFrame([r for rows in ARRIVALS for r in rows], SCHEMA)
    expected = _records(feed.unnest_records(everything))
    assert expected == [(1, 0, 0, "a0"), (1, 0, 1, "a1"), (1, 1, 0, "b0"), (3, 0, 0, "z0")]
    assert _records(feed_stream.read_snapshot(spark, out)) == expected
    outcomes = {r.run_id: r.failed for r in feed_stream.read_run_outcomes(spark, out).collect()}
    assert outcomes == {1: False, 2: True, 3: False}


def test_old_runs_stay_untouched(spark):
    out = f"{new_work_dir(spark, 't-stream')}/out"

    def deliver(batch_id: int, *rows: tuple) -> dict[str, set[str]]:
        feed_stream.ingest_batch(spark.createDataFrame(rows, SCHEMA), batch_id, out)
        files = spark.read.schema(feed_stream.SNAPSHOT_SCHEMA).json(f"{out}/snapshot").inputFiles()
        return {old: {f for f in files if f"first_run={old}/" in f} for old in (-16, 0, 16)}

    first = deliver(0, (-1, 0, 200, _body("m"), T0), (15, 0, 200, _body("a"), T0), (16, 0, 200, _body("b"), T0))
    second = deliver(1, (17, 0, 200, _body("c"), T0), (16, 1, 200, _body("d"), T0))
    assert all(first.values()) and second[-16] == first[-16] and second[0] == first[0] and not second[16] & first[16]
    assert _records(feed_stream.read_snapshot(spark, out)) == [(-1, 0, 0, "m"), (15, 0, 0, "a"), (16, 0, 0, "b"), (16, 1, 0, "d"), (17, 0, 0, "c")]
