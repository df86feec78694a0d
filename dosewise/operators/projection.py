"""Projection, null-key filtering and type conforming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.age import parse_age
from dosewise.model import TableSpec


def project_rename(df: DataFrame, mapping: Mapping[str, str], keep: Iterable[str] = ()) -> DataFrame:
    """Select ``keep`` as they are, then each ``source`` column renamed to its ``target``.

    Fails, like a missing field would, if the frame lacks a mapped column.
    """
    missing = [c for c in list(keep) + list(mapping) if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[F.col(c) for c in keep], *[F.col(s).alias(t) for s, t in mapping.items()])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not null; the empty string is a key like any other."""
    return df.where(F.col(key).isNotNull())


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Coerce the declared columns of ``spec`` to their declared types, in declared order.

    Text stays text byte for byte; the integer age is read with :func:`parse_age`.
    """
    cols = []
    for c in spec.columns:
        t = spec.type_of(c)
        if t.typeName() == "integer":
            cols.append(parse_age(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return df.select(*cols)
