"""Small hand-built inputs with hand-derived answers. Every value is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.model import FLAT_SCHEMA, NO_RECORD_SITE

BH = "BELO HORIZONTE"

# (_ord, document, date, patient, age, home code, home name, facility, city code, city name, site code, site name)
EDGE_ROWS = [
    (0, "d1", "2025-01-05", "p1", "11", "m1", BH, "e1", "m1", BH, "L1", "Deltoide"),
    (1, "d2", "2025-01-06", "p1", "12", "m1", BH, "e1", "m1", BH, "L1", "Ombro"),
    (2, "d2", "2025-01-07", "p2", "40", None, None, "e2", "m2", "BOM JESUS", "L2", "Coxa"),
    (3, None, "2025-01-07", "p9", "30", None, None, "e1", "m1", BH, "L1", "Deltoide"),
    (4, "d3", "2025-01-06", "p3", "12", "m1", BH, "e2", "m2", "BOM JESUS", "L2", "Coxa"),
    (5, "d4", "2025-01-11", "p4", "17", None, None, "e3", "m3", "BOM JESUS", "L3", "Coxa"),
    (6, "d5", "2025-01-08", "p5", "18", None, None, "e4", "m4", "Manaus", "L0", NO_RECORD_SITE),
    (7, "d6", "sem data", "p6", "59", "m4", "MANAUS", "e1", "m1", BH, "L4", None),
    (8, "d7", "2025-01-09", "p7", "60", None, None, "e5", None, None, None, None),
    (9, "d8", "2025-01-10", "p8", None, None, None, "e1", "m1", BH, "L4", "Boca"),
    (10, "d9", "2025-01-06", None, None, None, None, "e1", "m1", BH, "L1", "Deltoide"),
    (11, "d10", "2025-01-07", "p2", "61", None, None, None, None, None, "L1", "Deltoide"),
]

_FIELDS = (
    "_ord", "codigo_documento", "data_vacina", "codigo_paciente", "numero_idade_paciente",
    "codigo_municipio_paciente", "nome_municipio_paciente", "codigo_cnes_estabelecimento",
    "codigo_municipio_estabelecimento", "nome_municipio_estabelecimento",
    "codigo_local_aplicacao", "descricao_local_aplicacao",
)


def flat_records(spark: SparkSession, rows: list[tuple], fields: tuple[str, ...] = _FIELDS) -> DataFrame:
    """A flat-record frame with the given fields filled and every other field null."""
    names = FLAT_SCHEMA.fieldNames()
    full = []
    for r in rows:
        given = dict(zip(fields, r))
        full.append(tuple(given.get(n) for n in names))
    return spark.createDataFrame(full, FLAT_SCHEMA)


def edge_records(spark: SparkSession) -> DataFrame:
    return flat_records(spark, EDGE_ROWS)
