"""Helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that a lambda refers to is otherwise worked out again for every element that the
    lambda sees, because the optimiser may put its expression in place of its name.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """For each entry of an array of whole numbers, the sum of those before it.

    Appending to an array copies it, so the sums are built in blocks of about the square root
    of the array's length, which keeps long arrays cheap.
    """
    def sums(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), F.array().cast("array<bigint>").alias("all")),
                           lambda s, v: F.struct((s["at"] + v).alias("at"), F.array_append(s["all"], s["at"]).alias("all")), lambda s: s["all"])

    def in_blocks(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / size).cast("int")), lambda b: F.slice(v, b * size + 1, size))
        return let(blocks, lambda bs: F.flatten(F.zip_with(
            bs, sums(F.transform(bs, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda s, x: s + x)), F.lit(0).cast("bigint")), sums)))

    longs = values.cast("array<bigint>")
    return let(longs, lambda v: F.when(F.size(v) > 64, in_blocks(v)).otherwise(sums(v, F.lit(0).cast("bigint"))))


def find_matches(text: Column, pattern: str, accepts: Callable[[Column], Column], beside: int = 0) -> Column:
    """The matches of a pattern that ``accepts`` lets through, by place: (start, end, value, before, after).

    Places count code points. ``before`` and ``after`` are up to ``beside`` characters of the text
    between this match and its neighbours.
    """
    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return let(gaps, lambda gap: let(
            running_sums(F.zip_with(found, F.slice(gap, 1, F.size(found)), lambda m, g: F.length(m) + F.length(g))),
            lambda before: F.filter(F.transform(found, lambda m, i: let((F.get(before, i) + F.length(F.get(gap, i))).cast("int"), lambda at: F.struct(
                at.alias("start"), (at + F.length(m)).alias("end"), m.alias("value"),
                F.right(F.get(gap, i), F.lit(beside)).alias("before"), F.left(F.get(gap, i + 1), F.lit(beside)).alias("after")))),
                lambda m: accepts(m["value"]))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(let(found, lambda m: F.when(F.exists(m, accepts), placed(m))), F.array())
