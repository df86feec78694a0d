"""Loads: full refresh, incremental merge, and the feed / snapshot entry points.

Every load builds the 20 tables from *all* raw records with keep-first semantics, writes
them as a new warehouse version, checks the 20 primary and 20 foreign keys on what was
written, and only then publishes the version (:mod:`dosewise.sources.warehouse`).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.model import (
    APLICACAO, ESTABELECIMENTO, ORDER_COLUMN, PACIENTE, RANK_COLUMN, RECORD_FIELDS, VACINA, WAREHOUSE, TableSpec,
)
from dosewise.functions.age import parse_age
from dosewise.operators.dedup import candidate_rows, first_per_key, keep_first
from dosewise.session import stage
from dosewise.sources import feed, snapshot
from dosewise.sources.warehouse import EmptyInputError, Warehouse

FEED_ORDER = ("run_id", "page", "pos")
FILE_ORDER = ("file_id", "pos")

FEED_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("page", T.IntegerType()),
     T.StructField("pos", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
)


def table_state(raw: DataFrame, spec: TableSpec, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """The table's winning rows in declared types, keeping each winner's role rank and order."""
    return conform_state(first_per_key(candidate_rows(raw, spec, order), spec, order), spec, order)


def conform_state(winners: DataFrame, spec: TableSpec, order: Sequence[str]) -> DataFrame:
    """Declared types (the integer age) on winning rows, plus their rank and order."""
    typed = [
        (parse_age(F.col(c)) if spec.type_of(c).typeName() == "integer" else F.col(c)).alias(c)
        for c in spec.columns
    ]
    return winners.select(*typed, RANK_COLUMN, *order)


# The 16 code tables (14 lookups, UF, Municipio) are built together: one stacked pass over
# the records. Of the four entity tables, facilities and vaccines have few keys too;
# patients and doses have about as many keys as rows.
ENTITIES = (PACIENTE, ESTABELECIMENTO, VACINA, APLICACAO)
DIMENSIONS = tuple(s for s in WAREHOUSE if s not in ENTITIES)
MANY_KEYS = frozenset({PACIENTE.name, APLICACAO.name})
_VALUES = ("__v1", "__v2")
DIMENSION_KEYS = ("tabela", "__key")


def dimension_candidates(raw: DataFrame, order: Sequence[str] = (ORDER_COLUMN,),
                         specs: Sequence[TableSpec] = DIMENSIONS) -> DataFrame:
    """(tabela, _rank, __key, __v1, __v2, order...): every (table, role) projection of every
    record, stacked in one scan; rows with a null key are dropped."""
    structs = []
    for spec in specs:
        for rank, mapping in enumerate(spec.roles):
            sources = [src for _, src in mapping]
            values = [F.col(v) for v in sources[1:]] + [F.lit(None).cast("string")] * (3 - len(sources))
            structs.append(F.struct(
                F.lit(spec.name).alias("tabela"), F.lit(rank).alias(RANK_COLUMN), F.col(sources[0]).alias("__key"),
                *[v.alias(n) for v, n in zip(values, _VALUES)],
            ))
    stacked = raw.select(*[F.col(o) for o in order], F.inline(F.array(*structs)))
    return stacked.where(F.col("__key").isNotNull()).select("tabela", RANK_COLUMN, "__key", *_VALUES, *order)


def dimension_state(winners: DataFrame, spec: TableSpec, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """One dimension's state (declared columns, _rank, order) out of the stacked winners."""
    cols = spec.columns
    named = [F.col("__key").alias(cols[0])] + [F.col(v).alias(c) for v, c in zip(_VALUES, cols[1:])]
    return winners.where(F.col("tabela") == spec.name).select(*named, RANK_COLUMN, *order)


def winner_keys(candidates: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """(keys, _rank, order) of the winning row per key, by hash aggregation only.

    The lowest arrival order per (key, role rank) is a fixed-width ``min``, so the partial
    aggregate collapses every key inside each map task (a hot key included) and nothing is
    sorted; the second step picks the earliest role among at most one row per role.
    """
    per_rank = candidates.groupBy(*keys, RANK_COLUMN).agg(F.min(order_column).alias(order_column))
    best = Window.partitionBy(*keys).orderBy(RANK_COLUMN)
    return per_rank.withColumn("__rn", F.row_number().over(best)).where("__rn = 1").drop("__rn")


def first_rows(candidates: DataFrame, keys: Sequence[str], order: Sequence[str], stage_path: str,
               few_keys: bool) -> DataFrame:
    """The first row per key (earliest role, then earliest arrival).

    Few keys: the winners' (key, rank, order) are found by hash aggregation, staged, and joined
    back to the candidates. The planner knows the staged table's size and broadcasts it if it is
    small; no candidate is sorted then. About as many keys as rows: keep-first window with a
    partial limit before the shuffle, which needs one shuffle less.
    """
    if few_keys:
        (place,) = order
        winners = stage(winner_keys(candidates, keys, place), stage_path)
        # A record merged twice is a candidate twice, with identical values; keep one copy.
        return candidates.join(winners, [*keys, RANK_COLUMN, place]).dropDuplicates(list(keys))
    return keep_first(candidates, keys, [RANK_COLUMN, *order])


def arrival_order(first: str, *others: str) -> Column:
    """Several order columns packed into one decimal that sorts alike, so that a plain minimum
    finds the earliest row. The others are INT and not negative; two of them leave 18 digits to the first."""
    packed = F.col(first).cast("decimal(38,0)")
    for name in others:
        packed = (packed * F.lit(10**10) + F.col(name)).cast("decimal(38,0)")
    return packed


def _as_candidates(state: DataFrame, spec: TableSpec, order: Sequence[str]) -> DataFrame:
    """A stored state read back as candidate rows: declared columns as text, rank, order."""
    return state.select(*[F.col(c).cast("string").alias(c) for c in spec.columns], RANK_COLUMN, *order)


def _build_version(wh: Warehouse, dims: DataFrame, entities: dict[str, DataFrame],
                   order: Sequence[str], kind: str, base: str | None, parallelism: int = 8) -> str:
    """Write the dimension and entity states of a new version, then publish it.

    The stacked dimension pass and the four entity preparations are independent Spark
    jobs, so they are submitted together and share the cluster.
    """
    version = wh.new_version()
    with wh.writing(version) as vdir:
        return _write_version(wh, version, vdir, dims, entities, order, kind, base, parallelism)


def _write_version(wh: Warehouse, version: str, vdir: str, dims: DataFrame, entities: dict[str, DataFrame],
                   order: Sequence[str], kind: str, base: str | None, parallelism: int) -> str:
    def dimensions() -> dict[str, DataFrame]:
        won = first_rows(dims, DIMENSION_KEYS, order, f"{vdir}/_keys/_dimensions", few_keys=True)
        path = f"{vdir}/_state/_dimensions"
        (won.select("tabela", RANK_COLUMN, "__key", *_VALUES, *order)
         .write.mode("errorifexists").partitionBy("tabela").parquet(path))
        staged = wh.spark.read.schema(dims.schema).parquet(path)
        return {s.name: dimension_state(staged, s, order) for s in DIMENSIONS}

    def entity(spec: TableSpec) -> dict[str, DataFrame]:
        first = first_rows(entities[spec.name], [spec.key], order, f"{vdir}/_keys/{spec.name}",
                           few_keys=spec.name not in MANY_KEYS)
        return {spec.name: conform_state(first, spec, order)}

    state: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(dimensions)] + [pool.submit(entity, s) for s in ENTITIES]
        for f in futures:
            state.update(f.result())
    ordered = {s.name: state[s.name] for s in WAREHOUSE}
    return wh.publish(ordered, order, kind=kind, version=version, state_written=[s.name for s in DIMENSIONS],
                      parallelism=parallelism, base=base)


def full_refresh(raw: DataFrame, root: str, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Rebuild all 20 tables from ``raw`` and publish them as the warehouse's new version.

    The 16 code tables come from one stacked pass; every table picks its first row per key
    as :func:`first_rows` says. Refuses empty input (nothing is written, the old tables
    stay). Returns the manifest (tabela, linhas) of the published version.
    """
    if raw.isEmpty():
        raise EmptyInputError("no records to load; the current warehouse version is kept")
    wh = Warehouse(raw.sparkSession, root)
    base = wh.current_version()
    entities = {s.name: candidate_rows(raw, s, order) for s in ENTITIES}
    version = _build_version(wh, dimension_candidates(raw, order), entities, order, "full_refresh", base)
    return wh.manifest(version)


def merge_load(batch: DataFrame, root: str, order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Merge a batch of raw records into the published warehouse, with full-refresh results.

    Per key the winner is the lowest (role rank, arrival order) over the stored winner and
    the batch's own rows, which is exactly the winner a full reload would pick: a stored
    row is kept against later rows, except that a patient-side row replaces a row taken
    from the facility side (UF, Municipio). New keys are added. Merging the same batch
    twice changes nothing. The merge writes a new version, so readers keep the old one
    until it is published.
    """
    spark = batch.sparkSession
    wh = Warehouse(spark, root)
    current = wh.current_version()
    if current is None:
        return full_refresh(batch, root, order)
    if batch.isEmpty():
        return wh.manifest()
    batch_dims = dimension_candidates(batch, order)
    stored_dims = spark.read.schema(batch_dims.schema).parquet(f"{wh.version_path(current)}/_state/_dimensions")
    entities = {
        s.name: _as_candidates(wh.state(s.name, current), s, order).unionByName(candidate_rows(batch, s, order))
        for s in ENTITIES
    }
    version = _build_version(wh, stored_dims.unionByName(batch_dims), entities, order, "merge", current)
    return wh.manifest(version)


def feed_snapshot(responses: DataFrame, path: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Collect every fetch run's kept pages and write the raw snapshot (JSON Lines) at ``path``,
    replacing the previous one, with the per-run outcome in ``<path>_runs``.

    Failed runs and pages at or after a run's stop contribute no record. Returns the
    per-run outcome (run_id, stop_page, kept_pages, failed).
    """
    pages = feed.earliest_deliveries(responses, max_pages)
    runs = stage(feed.run_outcomes(responses, max_pages), f"{path}_runs")
    records = feed.unnest(feed.kept_pages(pages, runs))
    snapshot.write_json_lines(records, path, FEED_ORDER)
    return runs


def read_feed_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return snapshot.read_json_lines(spark, path, FEED_SNAPSHOT_SCHEMA)


def collect_and_load(responses: DataFrame, work_dir: str, warehouse_root: str,
                     max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Fetch → snapshot → read back → full refresh. Arrival order is (run_id, page, pos).

    The snapshot is written before the load; with no record at all nothing is loaded and
    the old tables stay.
    """
    spark = responses.sparkSession
    feed_snapshot(responses, f"{work_dir}/snapshot", max_pages)
    records = read_feed_snapshot(spark, f"{work_dir}/snapshot").withColumn(ORDER_COLUMN, arrival_order(*FEED_ORDER))
    return full_refresh(stage(records, f"{work_dir}/records"), warehouse_root)


def reload_from_array_files(files: DataFrame, work_dir: str, warehouse_root: str) -> DataFrame:
    """Load the warehouse from JSON array snapshot files; arrival order is (file_id, pos).

    Files that are not a JSON array are rejected whole and listed in ``<work_dir>/rejected``.
    """
    stage(snapshot.rejected_array_files(files), f"{work_dir}/rejected")
    records = snapshot.scan_array_files(files).withColumn(ORDER_COLUMN, arrival_order(*FILE_ORDER))
    return full_refresh(stage(records, f"{work_dir}/records"), warehouse_root)


def publish_export(rows: DataFrame, root: str) -> DataFrame:
    """Write ``rows`` as Parquet files under ``root`` and make them the current export in place of the one
    before, in one step: readers of :func:`current_export` see either of them whole."""
    exports = Warehouse(rows.sparkSession, root, {})
    version = exports.new_version()
    with exports.writing(version) as path:
        stage(rows, path)
        exports.commit([version], "export")
    exports.prune(1)
    return current_export(rows.sparkSession, root)


def current_export(spark: SparkSession, root: str) -> DataFrame:
    exports = Warehouse(spark, root, {})
    version = exports.current_version()
    if version is None:
        raise LookupError(f"nothing was exported to {root}")
    return spark.read.parquet(exports.version_path(version))
