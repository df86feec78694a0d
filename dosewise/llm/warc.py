"""Write pages as WARC archives and read archives back by verified record chains.

Archives are read in byte ranges of any size, so one large file keeps many tasks busy. The magic
word that starts a record can also stand inside a payload. Tasks therefore cut their range at
every magic word and list each piece that reads like a record, with the offset that its own
lengths give for its successor. Only candidates that are reached from the start of their file,
link by link, are records. Reachability is found by pointer jumping: each round doubles the
distance that a link spans, so n records take about log2(n) rounds of joins.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.session import new_work_dir, stage

RECORDS_PER_FILE = 100_000
END = "\r\n\r\n"
MAGIC = b"WARC/1."
_CUT = "\nWARC/1."  # stands before every record but a file's first; no line of a header starts like this
_CELL = 1 << 20
_HEAD = re.compile(rb"[01]\r\n(?:[^\r\n]+\r\n)+\r(?:\n|\Z)")  # the last newline may belong to the next cut
_FOUND = "length long, whole boolean, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
_RESULT = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: 40 bits at a time become eight digits, then the alphabet is changed."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE, compression: str = "none") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) as files under ``path``.

    The payload is the html in UTF-8; null is empty. Of equal payloads the row with the smallest
    page_id is a response record and the others are revisit records that refer to it. Repeated
    rows of that page are responses too; without any page_id, all are. Other columns are ignored.
    With ``compression="gzip"`` the files are smaller, but each is read by a single task.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
                        html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    copies = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    copies = stage(copies.select("digest", "first"), f"{new_work_dir(pages.sparkSession, 'warc')}/copies")
    marked = rows.join(copies, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    block = F.when(revisit, "").otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: <urn:page:"), number,
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: application/http; msgtype=response"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">\r\nX-Payload-Length: "), F.octet_length("html"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)
    marked.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file).text(path, compression, END)


def _number(fields: dict[bytes, bytes], name: bytes) -> int | None:
    found = re.search(rb"-?\d+", fields.get(name, b""))
    return int(found[0]) if found else None


def _record(body: bytes) -> tuple:
    """What the record says whose magic word ``body`` follows (``_FOUND``); all null if it isn't like a record.
    A record of which ``body`` holds only the beginning isn't whole, and its payload isn't known."""
    head = _HEAD.match(body)
    fields = {name.lower(): value for name, value in re.findall(rb"([^\r\n:]+): *([^\r\n]*)\r\n", head[0])} if head else {}
    size = _number(fields, b"content-length")
    if size is None or size < 0:
        return (None,) * 7
    start = head.end() + (not head[0].endswith(b"\n"))
    block = memoryview(body)[start: start + size]
    whole, kind = len(block) == size, fields.get(b"warc-type", b"").decode("utf-8", "replace")
    if kind != "response":
        payload_bytes = _number(fields, b"x-payload-length")
        digest = fields.get(b"warc-payload-digest", b"").decode("utf-8", "replace").removeprefix("sha1:")
    elif whole:
        http = re.search(rb"\r\n\r\n", block)
        payload = block[http.end():] if http else block
        payload_bytes, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        payload_bytes = digest = None
    return (len(MAGIC) + start + size + len(END), whole, _number(fields, b"warc-record-id"), kind, _number(fields, b"warc-refers-to"), payload_bytes, digest)


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Per batch of pieces: (file, range, at, size, body). ``at`` is the place of the magic word, counted
    from where the first piece of the range starts; ``size`` includes the cut behind the piece."""
    here, at = None, 0
    for batch in batches:
        rows = []
        for file, start, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if here != (file, start):
                here, at = (file, start), 0
            piece, size = value.as_py(), len(value.as_py()) + len(_CUT)
            if start == 0 and at == 0:  # the start of a file has no cut before it
                rows.append((file, start, at, size, piece[len(MAGIC):] if piece.startswith(MAGIC) else b""))
            else:
                rows.append((file, start, at - len(MAGIC), size, piece))
            at += size
        yield rows


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(schema), schema)], schema=schema)


_PLACE = "file string, range long, at long, size long"


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _bodies(batches):
        yield _batch([(*place, *_record(body)) for *place, body in rows], f"{_PLACE}, {_FOUND}")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _bodies(batches):
        yield _batch(rows, f"{_PLACE}, body binary")


def _joined_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([_record(body.as_py()) for body in batch.column(0)], _FOUND)


def reachable(links: DataFrame, path: str) -> DataFrame:
    """(file, at) of the candidates that a chain of ``links`` (file, at, next) reaches from offset 0."""
    found = stage(links.where("at = 0").select("file", "at"), f"{path}/reached-0")
    jumps, turn, n = links, 0, found.count()
    while True:
        turn += 1
        ahead = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        further = stage(found.union(ahead.join(links.select("file", "at"), ["file", "at"], "left_semi")), f"{path}/reached-{turn}")
        if (m := further.count()) == n:
            return further
        then = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps = stage(jumps.join(then, ["file", "next"]).select("file", "at", F.col("then").alias("next")), f"{path}/jumps-{turn}")
        found, n = further, m


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``place``, their magic word's offset in the file, and ``end``, the file's length.

    Where a range's first piece starts is known once the pieces before it are summed up.
    """
    ranges, file = pieces.groupBy("file", "range").agg(F.sum("size").alias("bytes")), Window.partitionBy("file")
    ranges = ranges.select("file", "range", (F.sum("bytes").over(file.orderBy("range")) - F.col("bytes")).alias("start"),
                           (F.sum("bytes").over(file) - len(_CUT)).alias("end"))
    return pieces.join(ranges, ["file", "range"]).withColumn("place", F.col("start") + F.col("at"))


def _rejoin(records: DataFrame, cuts: DataFrame, path: str) -> DataFrame:
    """``_FOUND`` of ``records`` (file, place, next) that a magic word in their payload has cut up.

    Their files are read again, perhaps in other ranges than before, and kept with their texts.
    Pieces find their record by the cells of 1 MB that it touches.
    """
    def cell(at: Column) -> Column:
        return F.floor(at / _CELL).alias("cell")

    texts = cuts.mapInArrow(_texts, f"{_PLACE}, body binary").withColumn("body", F.col("body").cast("string"))
    texts = stage(texts.join(records.select("file").distinct(), "file", "left_semi"), f"{path}/texts")
    spans = records.select("file", F.col("place").alias("record"), "next", F.explode(F.sequence(cell(F.col("place")), cell(F.col("next") - 1))).alias("cell"))
    parts = _placed(texts).select("file", "place", "body", cell(F.col("place"))).join(spans, ["file", "cell"]).where("place >= record and place < next")
    whole = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("place", "body"))).alias("parts"))
    return whole.select(F.concat_ws(_CUT, "parts.body").cast("binary").alias("body")).mapInArrow(_joined_records, _FOUND)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record under ``path``.

    Bytes that no chain from a file's start reaches are not records, whatever they look like. A
    file without a record at its start has none, and a record that its file breaks off is left
    out. Files whose names end in .gz are unpacked, whether they are compressed as a whole or
    record by record.
    """
    work = new_work_dir(spark, "warc")
    cuts = spark.read.text(path, lineSep=_CUT).select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    found = stage(cuts.mapInArrow(_candidates, f"{_PLACE}, {_FOUND}"), f"{work}/found")
    pieces = stage(_placed(found).withColumn("next", F.col("place") + F.col("length")), f"{work}/pieces")
    candidates = pieces.where("next <= end")
    chain = reachable(candidates.select("file", F.col("place").alias("at"), "next"), work).withColumnRenamed("at", "place")
    records = stage(candidates.join(chain, ["file", "place"], "left_semi"), f"{work}/records")
    cut_up = records.where("not whole")
    if cut_up.isEmpty():
        return records.select(*_RESULT)
    return records.where("whole").select(*_RESULT).union(_rejoin(cut_up, cuts, work).select(*_RESULT))
