"""Keep-first deduplication and role conforming.

Keep-first is ``row_number() == 1`` over (key, arrival order). Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so a hot key (one facility holding a
tenth of all doses) sends at most one row per map task instead of all of them.
``dropDuplicates`` would keep an arbitrary row, which breaks "first whole row wins".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.model import ORDER_COLUMN, RANK_COLUMN, ROLE_COLUMN, TableSpec
from dosewise.operators.projection import conform_types, drop_null_keys, project_rename

_RN = "__rn"
_AT = "__at"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (ORDER_COLUMN,)) -> DataFrame:
    """The first whole row per key by ``order``; later rows never fill its gaps.

    ``order`` must be unique within a key for the result to be repeatable; arrival order is.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(o) if isinstance(o, str) else o for o in order])
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedup_keep_first(df: DataFrame, key: str, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Drop rows with a null key, then keep the earliest whole row per key.

    Only keys and places in the order are compared; whole rows are looked up afterwards. So no
    task sorts all columns of the part of the input that it reads.
    """
    rows = drop_null_keys(df, key).withColumn(_AT, F.struct(*order))
    first = keep_first(rows.select(key, _AT), [key], [_AT])
    # Copies of a row share its place, and one of them stays. They are brought together before anything is sorted.
    found = rows.repartition(key, _AT).join(first, [key, _AT], "left_semi")
    return keep_first(found, [key, _AT], [_AT]).select(*df.columns)


def union_roles(
    raw: DataFrame,
    spec: TableSpec,
    order: Sequence[str] = (ORDER_COLUMN,),
) -> DataFrame:
    """Stack each role's projection of every record (UNION ALL), tagged with ``_role``/``_rank``.

    One scan: each record becomes one row per role through ``inline(array(struct...))``,
    so no row is dropped or deduplicated here, nulls included.
    """
    structs = [
        F.struct(
            F.lit(role).alias(ROLE_COLUMN),
            F.lit(rank).alias(RANK_COLUMN),
            *[F.col(src).alias(tgt) for tgt, src in mapping],
        )
        for rank, (role, mapping) in enumerate(zip(spec.role_names, spec.roles))
    ]
    return raw.select(*[F.col(o) for o in order], F.inline(F.array(*structs))).select(
        ROLE_COLUMN, RANK_COLUMN, *order, *spec.columns
    )


def candidate_rows(raw: DataFrame, spec: TableSpec, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Every non-null-key row that could become a row of ``spec``, with its role rank and order."""
    if len(spec.roles) == 1:
        rows = project_rename(raw, {src: tgt for tgt, src in spec.roles[0]}, keep=order).withColumn(
            RANK_COLUMN, F.lit(0)
        )
    else:
        rows = union_roles(raw, spec, order).drop(ROLE_COLUMN)
    return drop_null_keys(rows, spec.key).select(RANK_COLUMN, *order, *spec.columns)


def first_per_key(candidates: DataFrame, spec: TableSpec, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Winner per key among candidates: the earliest role wins, then the earliest arrival."""
    return keep_first(candidates, [spec.key], [RANK_COLUMN, *order])


def build_table(raw: DataFrame, spec: TableSpec, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """One warehouse table from all raw records: project, drop null keys, keep first, conform types.

    With one role this is the plain dimension extract; with several it conforms the
    roles, an earlier role always beating a later one whatever the arrival order.
    """
    return conform_types(first_per_key(candidate_rows(raw, spec, order), spec, order), spec)


def conform_dimension(raw: DataFrame, spec: TableSpec, role_order: Sequence[str] | None = None,
                      order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Build a multi-role dimension with the roles ranked as ``role_order`` says."""
    if role_order is not None:
        by_name = dict(zip(spec.role_names, spec.roles))
        spec = TableSpec(spec.name, tuple(by_name[r] for r in role_order), tuple(role_order),
                         spec.types, spec.foreign_keys)
    return build_table(raw, spec, order)
