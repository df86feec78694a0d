"""Doses per day and facility municipality, up to date while records arrive.

A dose is described by its record with the lowest arrival number, whenever that one is
delivered. Every batch is first reduced to one record per dose document. Those that come before
what earlier batches had of their document are stored as its new place, together with the old
one. They give two corrections: one dose less at the old place, one more at the new one.
Repeated and later records change nothing. Places and corrections are stored by batch, so a
batch that is replayed after a restart writes the same files, and anyone can read the current
counts at any time.

A batch reads the ids of the documents stored before it, and the places of its own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.model import FLAT_SCHEMA, ORDER_COLUMN
from dosewise.plans.analysis import DOCUMENT, dose_date

PLACE = "struct<place: long, dia: date, municipio: string>"
PLACES = f"{DOCUMENT} string, now {PLACE}, before {PLACE}, batch_id long"
COUNTS = "dia date, municipio string, doses long, batch_id long"


def _write(rows: DataFrame, batch_id: int, path: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _store(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    spark, path = batch.sparkSession, f"{output_dir}/places"
    places = batch.groupBy(DOCUMENT).agg(F.min(F.struct("place", "dia", "municipio")).alias("now"))
    if batch_id:
        stored = spark.read.schema(PLACES).parquet(path).where(F.col("batch_id") < batch_id)
        known = stored.join(batch.select(DOCUMENT).distinct(), DOCUMENT, "left_semi").groupBy(DOCUMENT).agg(F.min("now").alias("before"))
        places = places.join(known, DOCUMENT, "left").where("before is null or now.place < before.place")
    else:
        places = places.withColumn("before", F.lit(None).cast(PLACE))
    _write(places, batch_id, path)

    moved = spark.read.schema(PLACES).parquet(path).where(F.col("batch_id") == batch_id)
    gone = moved.where("before is not null").select("before.dia", "before.municipio", F.lit(-1).alias("doses"))
    changes = (moved.select("now.dia", "now.municipio", F.lit(1).alias("doses")).unionByName(gone)
               .groupBy("dia", "municipio").agg(F.sum("doses").alias("doses")).where("doses <> 0"))
    _write(changes, batch_id, f"{output_dir}/changes")


def start_dose_counts(spark: SparkSession, source: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Start the stream over the Parquet files of dose records in the folder ``source``, which may
    be a glob pattern; returns the StreamingQuery."""
    reader = spark.readStream.schema(FLAT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    doses = reader.parquet(source).where(F.col(DOCUMENT).isNotNull()).select(
        DOCUMENT, F.col(ORDER_COLUMN).alias("place"), dose_date("data_vacina").alias("dia"),
        F.col("codigo_municipio_estabelecimento").alias("municipio"))
    writer = doses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, i: _store(df, i, output_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_dose_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """(dia, municipio, doses) as of the last finished batch."""
    changes = spark.read.schema(COUNTS).parquet(f"{output_dir}/changes")
    return changes.groupBy("dia", "municipio").agg(F.sum("doses").alias("doses")).where("doses > 0")
