"""Hard negatives for contrastive training, from exact integer scores.

Scores are inner products of whole numbers, so ties and window borders are decided exactly. They
come from a residue number system: the component matrices are multiplied modulo a few small
primes in float32, where every sum stays below 2**24 and is exact, and the signed scores are put
together from the residues by Chinese remaindering.

Anchors are taken in blocks of a bounded size, which every task gets whole. For each block all
rows are read twice: first for the anchors' positives, whose scores set the windows, and then
for the best rows inside the windows. A task keeps only the best few rows of each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import new_work_dir, stage

BLOCK_BYTES = 32 << 20  # of the anchors that are sent to every task at once
TILE = 1024  # rows and anchors that are multiplied at once
INNER = 1024  # components that are added up before the next reduction
NONE = np.iinfo(np.int64).min + 1


@lru_cache(maxsize=64)
def small_primes(components: int) -> tuple[int, ...]:
    """Odd primes, largest first, modulo which a sum of that many centred products is exact in float32."""
    half = math.isqrt((1 << 24) // max(1, min(components, INNER)))
    sieve = np.ones(min(2 * half + 2, 4096), dtype=bool)
    for i in range(2, math.isqrt(len(sieve)) + 1):
        sieve[i * i:: i] = False
    return tuple(int(p) for p in np.flatnonzero(sieve)[:2:-1])


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p`` between -p/2 and p/2, in place. The second turn mends quotients that float32 rounded."""
    for _ in range(2):
        x -= np.float32(p) * np.rint(x * np.float32(1 / p))
    return x


@dataclass
class Components:
    """Rows of whole numbers with their residues, worked out once for each prime."""

    values: np.ndarray

    def __post_init__(self):
        self._residues: dict[int, np.ndarray] = {}

    @cached_property
    def norm(self) -> float:
        return float(np.sqrt((self.values**2).sum(axis=1)).max(initial=0.0))

    def residues(self, p: int) -> np.ndarray:
        if p not in self._residues:
            self._residues[p] = centred(np.remainder(self.values, p).astype(np.float32), p)
        return self._residues[p]


def exact_scores(rows: Components, anchors: Components) -> np.ndarray:
    """All inner products as int64. Those beyond its range are clamped to it."""
    bound = rows.norm * anchors.norm * 1.001 + 1  # by Cauchy and Schwarz
    range_needed, product, primes = 2 * min(bound, 2.0**64) + 1, 1, []
    for p in small_primes(rows.values.shape[1]):
        if product > range_needed:
            break
        primes.append(p)
        product *= p
    digits: list[np.ndarray] = []  # of the score in the mixed radix 1, p0, p0 * p1, ..., each between -p/2 and p/2
    for i, p in enumerate(primes):
        a, b = rows.residues(p), anchors.residues(p)
        rest = centred(a[:, :INNER] @ b[:, :INNER].T, p)
        for at in range(INNER, a.shape[1], INNER):
            rest = centred(rest + centred(a[:, at: at + INNER] @ b[:, at: at + INNER].T, p), p)
        for digit, q in zip(digits, primes[:i]):
            rest = centred((rest - digit) * np.float32(pow(q, -1, p)), p)
        digits.append(rest)
    scores, weight = np.zeros((len(rows.values), len(anchors.values)), dtype=np.int64), 1
    for digit, p in zip(digits, primes):
        scores += digit.astype(np.int64) * np.uint64(weight % 2**64).astype(np.int64)  # wraps around, but ends right
        weight *= p
    if bound >= 2.0**63:
        with np.errstate(all="ignore"):
            rough = rows.values @ anchors.values.T
        scores = np.where(np.abs(rough) < 2.0**63, scores, np.where(rough > 0, np.iinfo(np.int64).max, NONE))
    return scores


def percent_of(x: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent * x / 100`` rounded up or down, without leaving int64."""
    tens, rest = np.divmod(x, 100)
    return tens * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


class Best:
    """The ``k`` best (score, id) of every slot: higher scores first, then smaller ids. Repeats count once."""

    def __init__(self, slots: int, k: int):
        self.scores = np.full((slots, k), NONE, dtype=np.int64)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max, dtype=np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(slot):
            return
        k, old = self.scores.shape[1], np.unique(slot)
        slot = np.concatenate([np.repeat(old, k), slot])
        score = np.concatenate([self.scores[old].ravel(), score])
        row = np.concatenate([self.ids[old].ravel(), row])
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        new = np.ones(len(slot), dtype=bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
        slot, score, row = slot[new], score[new], row[new]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = rank < k
        self.scores[old], self.ids[old] = NONE, np.iinfo(np.int64).max
        self.scores[slot[top], rank[top]], self.ids[slot[top], rank[top]] = score[top], row[top]

    def batch(self, names: list[str]) -> pa.RecordBatch:
        slot, rank = np.nonzero(self.ids != np.iinfo(np.int64).max)
        return pa.RecordBatch.from_arrays([pa.array(slot), pa.array(self.ids[slot, rank]), pa.array(self.scores[slot, rank])], names=names)


def _matrix(column: pa.Array, scale: float, width: int) -> np.ndarray:
    """Arrow lists to rows of ``floor(scale * x)``, cut or filled with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out, row = np.zeros((len(column), width)), np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out


@dataclass
class Anchors:
    """A block of anchors, sorted by label."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    scale: float

    @cached_property
    def tiles(self) -> list[tuple[int, Components]]:
        return [(at, Components(self.values[at: at + TILE])) for at in range(0, len(self.ids), TILE)]

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), TILE):
                part = batch.slice(at, TILE)
                yield part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2), self.scale, self.values.shape[1])


def _positives(block, k: int):
    """Rows to the ``k`` best other rows of each anchor's label."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = block.value
        best = Best(len(anchors.ids), k)
        for ids, labels, values in anchors.rows(batches):
            order = np.argsort(labels, kind="stable")
            own, start = np.unique(labels[order], return_index=True)
            for label, rows in zip(own, np.split(order, start[1:])):
                first, last = np.searchsorted(anchors.labels, label), np.searchsorted(anchors.labels, label, side="right")
                for at in range(first, last, TILE):
                    end = min(at + TILE, last)
                    scores = exact_scores(Components(values[rows]), Components(anchors.values[at:end]))
                    r, a = np.nonzero((scores >= best.scores[at:end, -1]) & (ids[rows][:, None] != anchors.ids[at:end]))
                    best.add(a + at, scores[r, a], ids[rows][r])
        yield best.batch(["anchor", "id", "score"])

    return find


def _negatives(block, windows, k: int):
    """Rows to the ``k`` best rows of other labels in each window of each anchor."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = block.value
        lowest, highest = windows.value  # (anchors, windows); a window that isn't used is empty
        count = lowest.shape[1]
        best = Best(lowest.size, k)
        for ids, labels, values in anchors.rows(batches):
            rows = Components(values)
            for at, tile in anchors.tiles:
                scores, here = exact_scores(rows, tile), slice(at, at + TILE)
                other = labels[:, None] != anchors.labels[here]
                for w in range(count):
                    floor = np.maximum(lowest[here, w], best.scores[w::count][here, -1])
                    r, a = np.nonzero((scores >= floor) & (scores <= highest[here, w]) & other)
                    best.add((a + at) * count + w, scores[r, a], ids[r])
        yield best.batch(["slot", "id", "score"])

    return find


def _first(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, lowest_percent: int = 50,
                        highest_percent: int = 95, scale: float = 256.0, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A row's score is the inner product of ``floor(scale * x)`` of its components with the anchor's.
    Higher scores come first, ties by smaller id. For every row where ``anchor`` holds and each of
    its best other rows of the same label, the result has the best rows of other labels that score
    between the two percentages of the positive's score (bounds included).

    Rows with a null id, label, vector or component, or one that isn't finite, take no part.
    Shorter vectors count as filled with zeros. Exact repeats of a row count once, and a row never
    is a positive of its own id. Scores must fit a long integer; others are clamped. An empty
    table, or one without anchors, gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "hard-negatives")
    vector = F.col(vector_column).cast("array<double>")
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where(usable)
    columns = [F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), F.col(vector_column).alias("vector")]
    chosen = stage(used.where(anchor).select(*columns).distinct(), f"{path}/anchors")
    count, width = chosen.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    rows_at_once = max(1, BLOCK_BYTES // (8 * max(1, width or 0) + 64))
    blocks = -(-count // rows_at_once)
    dealt = chosen.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(max(1, blocks))))
    used = used.select(*columns)
    results = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], results)

    for b in range(blocks):
        table = dealt.where(F.col("block") == b).orderBy("label", "id").toArrow().combine_chunks()
        if not len(table):
            continue
        ids, labels, vectors = (table.column(c).combine_chunks() for c in ("id", "label", "vector"))
        block = spark.sparkContext.broadcast(Anchors(ids.to_numpy(), labels.to_numpy(), _matrix(vectors, scale, width), scale))
        found = used.mapInArrow(_positives(block, positives), "anchor long, id long, score long")
        near = stage(_first(found, "anchor", positives), f"{path}/positives-{b}")

        best = near.select("anchor", "rank", "score").toArrow()  # a few rows for each anchor of the block
        at = best.column("anchor").to_numpy(), best.column("rank").to_numpy() - 1
        lowest, highest = np.full((len(ids), positives), 1), np.full((len(ids), positives), 0)
        lowest[at] = percent_of(best.column("score").to_numpy(), lowest_percent, up=True)
        highest[at] = percent_of(best.column("score").to_numpy(), highest_percent, up=False)
        windows = spark.sparkContext.broadcast((lowest, highest))
        found = used.mapInArrow(_negatives(block, windows, negatives), "slot long, id long, score long")
        named = spark.createDataFrame(pa.table({"anchor": pa.array(np.arange(len(ids))), "anchor_id": ids}))
        pairs = near.join(named, "anchor").select(
            (F.col("anchor") * positives + F.col("rank") - 1).alias("slot"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        triples = _first(found, "slot", negatives).join(pairs, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        triples.write.mode("append").parquet(f"{path}/triples")
        block.unpersist()
        windows.unpersist()
    return spark.read.schema(results).parquet(f"{path}/triples")
