"""Raw-record snapshots: JSON Lines written by the loads, JSON array files read back.

The loads write snapshots as JSON Lines (one record per line, UTF-8, non-ASCII kept
as is, nulls written as null) with the arrival order stored in every record, so a
snapshot splits across tasks and needs no global order to be read back. Whole-array
files, one JSON array per file, are still read: each file is one row of text, parsed
once, and ``posexplode`` gives every record its place in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.functions.json import is_array, numbers_as_text
from dosewise.model import RECORD_FIELDS, RECORD_SCHEMA

ARRAY_SCHEMA = T.ArrayType(RECORD_SCHEMA)
FILE_RECORDS = 200_000  # of a packed snapshot file


def write_json_lines(records: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Replace the snapshot at ``path`` with ``records``: every column, nulls too.

    Every line repeats the field names, so the files are packed with gzip. As a packed file is read
    by one task, none has more than ``FILE_RECORDS`` records.
    Rows are sorted by ``order`` within each file, which keeps files readable in arrival
    order without a global sort.
    """
    out = records.sortWithinPartitions(*order) if order else records
    (out.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8")
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON Lines snapshot read with its declared schema (no inference)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def parse_array_files(files: DataFrame, id_column: str = "file_id", text_column: str = "content") -> DataFrame:
    """(id, ok, records): each file's text parsed as a JSON array of records; ``ok`` is false
    for text that is not a JSON array (a truncated file, an object, junk)."""
    text = F.col(text_column)
    parsed = F.from_json(numbers_as_text(text), ARRAY_SCHEMA)
    return files.select(
        F.col(id_column),
        (is_array(text) & parsed.isNotNull()).alias("ok"),
        F.when(is_array(text), parsed).alias("records"),
    )


def scan_array_files(files: DataFrame, id_column: str = "file_id", text_column: str = "content") -> DataFrame:
    """(file_id, pos, 51 record fields) for every element of every file that is a JSON array."""
    parsed = parse_array_files(files, id_column, text_column).where("ok")
    exploded = parsed.select(F.col(id_column), F.posexplode("records").alias("pos", "__r"))
    return exploded.select(
        F.col(id_column), F.col("pos").cast("int").alias("pos"), *[F.col(f"__r.{f}").alias(f) for f in RECORD_FIELDS]
    )


def rejected_array_files(files: DataFrame, id_column: str = "file_id", text_column: str = "content") -> DataFrame:
    """The ids of the files rejected whole because their text is not a JSON array."""
    return files.where(~F.coalesce(is_array(F.col(text_column)), F.lit(False))).select(id_column)


def read_array_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_id, file_name, content) for JSON array files on storage, one row per whole file."""
    raw = spark.read.text(paths, wholetext=True)
    name = F.col("_metadata.file_path")
    return raw.select(F.xxhash64(name).alias("file_id"), name.alias("file_name"), F.col("value").alias("content"))
