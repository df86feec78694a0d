"""Near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

Two sets of similar size whose Jaccard similarity reaches the threshold differ in at most k
elements. PartEnum deals the element domain into k + 1 parts (and some spare ones), so one
part at least holds the same elements of both: a set's signatures are the hashes of its
parts, one list for each band of set sizes, and every similar pair shares a signature. A few
more parts make it share several ones, which texts with a common phrase rarely do.

What shares as many signatures as a similar pair must is then checked exactly:

* Documents with the same set are one node from the start.
* A signature of two nodes gives that pair.
* The nodes of larger signature groups ("crowded" ones) aren't paired with each other. They
  are dealt anew by their rarest shingles: a similar pair must share one of the first few
  shingles in an order from rare to common, and the places of that shingle bound the
  overlap. Each such group links its most typical member with the others first. After that
  only members of different components, whose bound still allows a link, are compared.

So a group of thousands of near copies costs about as many comparisons as it has members,
and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.components import connected_components
from dosewise.llm.text_arrays import gram_hashes, grams_by_text, hash_spans, mix, slices, split_words
from dosewise.session import new_work_dir, stage

BAND_RATIO = 1.3  # of the largest and the smallest set size in a band
MOST_SHARED = 8  # signatures that a pair is asked to share; three bits hold the number
DEALS = 6  # how often a set with many empty parts is dealt anew
ROWS_AT_ONCE = 500  # whose shingles a task holds in memory
TEXT_BYTES = 1 << 18  # of texts that are split into shingles at once
SEEN = 1 << 16  # sets that a task remembers, so as not to sign copies again; it affects speed only
RARITY_BUCKETS = 1 << 18  # counters behind the order from rare to common; they affect speed only
MARKS = 1 << 24  # bits that mark wanted rows before a join; they affect speed only


@dataclass(frozen=True)
class Similarity:
    """Integer arithmetic for "100 * intersection >= percent * union"."""

    percent: int

    def __post_init__(self):
        if not 50 <= self.percent <= 100:
            raise ValueError("the threshold must lie between 50 and 100 percent")

    def smallest_partner(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def differences(self, sizes: int) -> int:
        """Most elements that lie in one set only, for similar sets whose sizes add up to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def overlap(self, a, b):
        """Fewest common elements of similar sets of sizes ``a`` and ``b``."""
        return -(-self.percent * (a + b) // (100 + self.percent))


def size_bands(largest: int, ratio: float = BAND_RATIO) -> np.ndarray:
    """First size of each band, from 1 to beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * ratio) + 1))
    return np.array(starts)


@lru_cache(maxsize=4096)
def _parts(start: int, end: int, sim: Similarity) -> tuple[int, int, int]:
    """(number of parts, how many may be empty, signatures that a similar pair shares at least) for
    pairs whose larger set has ``start`` to ``end`` elements."""
    k = sim.differences(2 * end)
    if k == 0:
        return 1, 0, 1
    spare = math.ceil(1.1 * (k + 1) * math.exp(-sim.smallest_partner(start) / (k + 1)) + 2)
    shared = min(1 + (k + 1) // 12, MOST_SHARED)
    return k + spare + shared, spare, shared


def _tagged(hashes: np.ndarray, band: int, deal: int, shared: int) -> np.ndarray:
    """Signatures whose lowest five bits tell ``shared`` - 1 and which band and deal they are counted with.
    48 bits keep them apart well enough, and zeros compress."""
    return (hashes >> np.uint64(16) & ~np.uint64(31)) | np.uint64((shared - 1) | (band % 2) << 3 | (deal % 2) << 4)


@lru_cache(maxsize=4096)
def _range_starts(n: int) -> np.ndarray:
    return np.array([i * (1 << 64) // n for i in range(n)], dtype=np.uint64)


def signatures(elements: np.ndarray, sim: Similarity, starts: np.ndarray) -> np.ndarray:
    """PartEnum signatures of one set of hashed elements.

    Of n = k + spare + shared parts, ``spare + shared`` at least are the same in both sets of a
    similar pair, but they may be empty in both. Empty parts have no signature. A set with more
    than ``spare`` empty parts therefore also takes part in the next deal, with other parts; its
    partner does too if it has as many, and otherwise they share ``shared`` parts that aren't empty.
    A set that stays so sparse in all deals gets one common signature.
    """
    size = len(elements)
    if not size:
        return np.empty(0, dtype=np.uint64)
    out = []
    own = int(np.searchsorted(starts, size, side="right")) - 1
    last = int(np.searchsorted(starts, sim.largest_partner(size), side="right")) - 1
    for deal in range(DEALS + 1):
        # Elements are random numbers: parts are equal ranges of them, and sums tell their contents.
        dealt = elements if deal == 0 else np.sort(mix(elements ^ np.uint64(deal * 0x9E3779B1)))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(dealt)])
        sparse = []
        for band in range(own, last + 1) if deal == 0 else again:
            tag = np.uint64((band << 40) | (deal << 32))
            if deal == DEALS:
                out.append(_tagged(mix(np.array([tag], dtype=np.uint64)), band, deal, 1))
                continue
            n, spare, shared = _parts(int(starts[band]), int(starts[band + 1]) - 1, sim)
            cuts = np.append(np.searchsorted(dealt, _range_starts(n)), size)
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            hashes = mix((sums[cuts[full + 1]] - sums[cuts[full]]) ^ mix(tag + full.astype(np.uint64)))
            out.append(_tagged(hashes, band, deal, shared))
            if n - len(full) > spare:
                sparse.append(band)
        again = sparse
        if not again:
            break
    return np.concatenate(out)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct k-word shingles (hashed) of each text; a shorter text is one shingle."""
    for texts in slices(column, TEXT_BYTES):
        words = split_words(texts)
        hashes = hash_spans(texts, words.start, words.end)
        text, grams = grams_by_text(hashes, words.bounds, k)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for i, count in enumerate(words.counts):
            if 0 < count < k:
                yield gram_hashes(hashes[words.bounds[i]: words.bounds[i + 1]], int(count))
            else:
                yield np.unique(grams[bounds[i]: bounds[i + 1]])


def _node(elements: np.ndarray) -> int:
    """One signed 64-bit name for a set: equal sets, equal names."""
    total = mix(np.array([elements.sum(dtype=np.uint64) + np.uint64(len(elements))], dtype=np.uint64))
    return int(total.view(np.int64)[0])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _describe(k: int):
    """Rows (doc_id, reader, text) to (doc_id, reader, node, set size)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            sets = [(_node(elements) if len(elements) else None, len(elements)) for elements in shingle_sets(batch.column(2), k)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([node for node, _ in sets], pa.int64()), pa.array([size for _, size in sets], pa.int64())],
                names=["doc_id", "reader", "node", "n_shingles"])

    return describe


def _sign(k: int, percent: int):
    """Texts to the (signature, node) rows of every set that the task hasn't seen lately."""
    sim = Similarity(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        starts = size_bands(1 << 10)
        for batch in _pieces(batches):
            nodes, found = [], [np.empty(0, dtype=np.uint64)]
            if len(seen) > SEEN:
                seen.clear()
            for elements in shingle_sets(batch.column(0), k):
                node = _node(elements)
                if not len(elements) or node in seen:
                    continue
                seen.add(node)
                if len(elements) * 2 >= starts[-2]:
                    starts = size_bands(4 * len(elements))
                found.append(signatures(elements, sim, starts))
                nodes.append(node)
            repeated = np.repeat(np.array(nodes, dtype=np.int64), [len(x) for x in found[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(repeated)],
                                             names=["signature", "node"])

    return sign


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (signature, node) to the pair of each two-node group, or (node, null) for
    every node of a larger one, with the signature's tag. Between batches at most three nodes are
    carried over."""
    rest_s, rest_n = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def groups(s: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        first = np.ones(len(s), dtype=bool)
        first[1:] = (s[1:] != s[:-1]) | (n[1:] != n[:-1])  # copies of a node stand side by side
        s, n = s[first], n[first]
        start = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]])) if len(s) else np.empty(0, dtype=np.int64)
        count = np.diff(np.append(start, len(s)))
        pairs = start[count == 2]
        crowded = np.flatnonzero(np.repeat(count > 2, count))
        b = pa.concat_arrays([pa.array(n[pairs + 1]), pa.nulls(len(crowded), pa.int64())])
        a = np.concatenate([pairs, crowded])
        return pa.RecordBatch.from_arrays([pa.array(n[a]), b, pa.array(s[a] & 31)], names=["a", "b", "tag"])

    for batch in batches:
        s = np.concatenate([rest_s, batch.column(0).to_numpy(zero_copy_only=False)])
        n = np.concatenate([rest_n, batch.column(1).to_numpy(zero_copy_only=False)])
        if not len(s):
            continue
        cut = int(np.searchsorted(s, s[-1]))
        if cut:
            yield groups(s[:cut], n[:cut])
        rest_s, rest_n = s[cut:], np.unique(n[cut:])
        if len(rest_n) > 3:  # known to be crowded: three nodes stand for those that are out already
            yield groups(rest_s[: len(rest_n)], rest_n)
            rest_n = rest_n[-3:]
        rest_s = rest_s[: len(rest_n)]
    if len(rest_s):
        yield groups(rest_s, rest_n)


def _likely_nodes(found: DataFrame, path: str) -> DataFrame:
    """(a): the nodes that share as many signatures with others as a similar pair shares at least."""
    nodes = found.select("a", "tag", "n").union(found.where("b is not null").select("b", "tag", "n"))
    enough = F.sum("n") > F.col("tag").bitwiseAND(7)
    return stage(nodes.groupBy("a", "tag").agg(enough.alias("enough")).where("enough").select("a").distinct(), path)


def _name_texts(k: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            nodes = [_node(s) if len(s) else None for s in shingle_sets(batch.column(0), k)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), *batch.columns], names=["node", "text", "crowded"])

    return name


def _count_shingles(k: int):
    """Texts to (slot, n): how many shingles of the task's texts fall into each rarity counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for batch in batches:
            for elements in shingle_sets(batch.column(0), k):
                np.add.at(counts, _rarity_slots(elements), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    return count


def _rarity_slots(elements: np.ndarray) -> np.ndarray:
    return (elements % np.uint64(RARITY_BUCKETS)).astype(np.int64)


def _rare_shingles(k: int, percent: int, rarity):
    """Rows (node, text) to the shingles that a similar set must share one of: the first ones from rare
    to common, per band of the smaller set's size. ``own`` tells whether that is the set's own band, and
    ``reach`` is the largest partner that the shingle's place still allows."""
    sim = Similarity(percent)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = rarity.value
        for batch in _pieces(batches):
            keys, places, sizes, owns, nodes = [], [], [], [], []
            for node, elements in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), k)):
                size = len(elements)
                order = np.lexsort((elements, counts[_rarity_slots(elements)]))
                starts = size_bands(size, 100 / percent)
                least = sim.smallest_partner(size)
                own = int(np.searchsorted(starts, size, side="right")) - 1
                for band in range(int(np.searchsorted(starts, least, side="right")) - 1, own + 1):
                    prefix = size - int(sim.overlap(size, max(int(starts[band]), least))) + 1
                    keys.append(mix(elements[order[:prefix]] ^ mix(np.array([band], dtype=np.uint64))))
                    places.append(np.arange(prefix))
                    sizes.append(np.full(prefix, size))
                    owns.append(np.full(prefix, band == own))
                    nodes.append(np.full(prefix, node))
            if not keys:
                continue
            place, size = np.concatenate(places), np.concatenate(sizes)
            reach = (size - place) * (100 + percent) // percent - size
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(place), pa.array(size), pa.array(reach),
                 pa.array(np.concatenate(owns)), pa.array(np.concatenate(nodes))], names=["key", "place", "size", "reach", "own", "node"])

    return rare


def _similar(k: int, percent: int):
    """Rows (a, b, text of a, text of b) to the pairs (a, b) that are similar enough, counted exactly."""
    sim = Similarity(percent)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            a, b, x, y = batch.columns
            nodes, first = np.unique(np.concatenate([a.to_numpy(), b.to_numpy()]), return_index=True)
            texts = pa.concat_arrays([x, y]).take(pa.array(first))  # a node in many pairs is split once
            sets = dict(zip(nodes.tolist(), shingle_sets(texts, k)))
            linked = []
            for one, other in zip(a.to_pylist(), b.to_pylist()):
                s, t = sets[one], sets[other]
                least = sim.overlap(len(s), len(t))
                linked.append(min(len(s), len(t)) >= least and len(np.intersect1d(s, t, assume_unique=True)) >= least)
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], names=["a", "b"])

    return similar


def _marks(slots: DataFrame, slot: Column) -> DataFrame:
    """(part, bits): one bit for each slot, in pieces of 32768."""
    return slots.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))


def _is_marked(slot: Column) -> Column:
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def _only_wanted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted`` (distinct keys, stored), with its other columns.

    A bitmap of hashed keys, 2 MB at most whatever the input, drops most other rows before
    the join shuffles them; the join itself decides.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1
    marked = rows.join(F.broadcast(_marks(wanted, slot)), F.bitmap_bucket_number(slot) == F.col("part")).where(_is_marked(slot))
    return marked.select(*rows.columns).join(wanted, key)


def _verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. Texts travel, not their shingles: a text
    compresses to a fraction of its hashed shingles."""
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("x"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(_similar(k, percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): each document with the smallest id it can reach by links.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    distinct ``shingle_words``-word shingles (A-Z lower-cased, words split at ASCII white
    space). A text of fewer words is one shingle. A null, empty or blank text has no shingle
    and is linked with nothing. Repeated rows give repeated results; a null id never names a
    component unless its members have no other. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "near-duplicates")
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("reader"), "text")  # reader: finds a text again

    described = stage(docs.mapInArrow(_describe(shingle_words), "doc_id long, reader long, node long, n_shingles long"), f"{path}/described")
    # Signatures are worth more disk than a second look at the texts: they go straight into the shuffle.
    signed = docs.select("text").mapInArrow(_sign(shingle_words, percent), "signature long, node long")
    found = signed.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(_candidates, "a long, b long, tag long")
    found = stage(found.groupBy("a", "b", "tag").agg(F.count(F.lit(1)).alias("n")), f"{path}/candidates")
    likely = _likely_nodes(found, f"{path}/likely")
    # Crowded nodes are compared with each other below, so pairs of two of them are left to that.
    crowd = found.where("b is null").select("a").distinct().join(likely, "a", "left_semi")
    pairs = (found.where("b is not null").select("a", "b").distinct().join(likely, "a", "left_semi")
             .join(likely.select(F.col("a").alias("b")), "b", "left_semi").select("a", "b"))
    inside = pairs.join(crowd, "a", "left_semi").join(crowd.select(F.col("a").alias("b")), "b", "left_semi").select("a", "b")
    pairs = stage(pairs.join(inside, ["a", "b"], "left_anti"), f"{path}/pairs")

    # Read the text of one document of every candidate node again. Only repeated ids can bring
    # a node twice, which repeats some pairs below and changes no result.
    wanted = crowd.select(F.col("a").alias("node"), F.lit(True).alias("crowded")).union(pairs.select(F.explode(F.array("a", "b")), F.lit(False)))
    readers = (described.where("node is not null").groupBy("node").agg(F.min("reader").alias("reader"))
               .join(wanted.groupBy("node").agg(F.max("crowded").alias("crowded")), "node")
               .groupBy("reader").agg(F.max("crowded").alias("crowded")))
    texts = _only_wanted(docs.select("reader", "text"), stage(readers, f"{path}/readers"), "reader").distinct()
    texts = texts.select("text", "crowded").mapInArrow(_name_texts(shingle_words), "node long, text string, crowded boolean")
    texts = stage(texts.where("node is not null"), f"{path}/texts")

    rest = texts.where("crowded").select("node", "text")
    slots = rest.select("text").mapInArrow(_count_shingles(shingle_words), "slot long, n long").groupBy("slot").agg(F.sum("n"))
    counts, table = np.zeros(RARITY_BUCKETS, dtype=np.int64), slots.toArrow()  # at most RARITY_BUCKETS rows
    counts[table.column(0).to_numpy()] = table.column(1).to_numpy()
    rarity = spark.sparkContext.broadcast(counts)
    rare = stage(rest.mapInArrow(_rare_shingles(shingle_words, percent, rarity),
                                 "key long, place long, size long, reach long, own boolean, node long"), f"{path}/rare")
    shared = rare.groupBy("key").agg(F.min(F.struct("place", "node")).alias("typical"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = (rare.join(shared.select("key", F.col("typical.node").alias("a")), "key").where("node <> a")
             .select("a", F.col("node").alias("b")).distinct())
    linked = stage(_verified(pairs.unionByName(stars), texts, shingle_words, percent), f"{path}/linked")

    merged = connected_components(linked, f"{path}/merged")
    labelled = (rare.join(shared.select("key"), "key").join(merged, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    x, y = labelled.alias("x"), labelled.alias("y")
    across = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
                     & (F.col("x.component") != F.col("y.component"))
                     & (F.col("x.own") | F.col("y.own"))  # the band of the smaller set
                     & (F.col("x.size") <= F.col("y.reach")) & (F.col("y.size") <= F.col("x.reach")))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    across = stage(across, f"{path}/across")
    ends = stage(across.select(F.col("a").alias("node")).union(across.select("b")).distinct(), f"{path}/ends")
    crossing = stage(_verified(across, _only_wanted(texts, ends, "node"), shingle_words, percent), f"{path}/crossing")
    groups = merged
    if not crossing.isEmpty():
        so_far = merged.select(F.col("component").alias("a"), F.col("node").alias("b"))
        groups = connected_components(so_far.unionByName(crossing), f"{path}/groups")

    plain = described.select("doc_id", "node", "n_shingles")
    named = plain.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stage(named.select("doc_id", "n_shingles", "component"), f"{path}/named")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near duplicates: of each group, one row with the smallest id stays.

    Rows are told apart by a stored key of their own, so ids may be missing or repeated.
    """
    path = new_work_dir(documents.sparkSession, "distinct-documents")
    rows = stage(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), f"{path}/rows")
    groups = near_duplicate_groups(rows, shingle_words, percent, "row", "document.text")
    groups = stage(groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")), f"{path}/groups")
    ids = rows.select("row", "document.doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    kept = groups.join(ids, "row").groupBy("group").agg(first.alias("first")).select("first.row")
    # Rows are numbered densely, so a bit for each tells which ones go.
    place = F.col("row") + 1
    dropped = stage(_marks(groups.select("row").join(kept, "row", "left_anti"), place), f"{path}/dropped")
    marked = rows.join(dropped, F.bitmap_bucket_number(place) == F.col("part"), "left")
    return marked.where(F.col("bits").isNull() | ~_is_marked(place)).select("document.*")
