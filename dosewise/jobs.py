"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet dataset per input table (``dose_records``, ``feed_pages``,
``snapshot_files`` and the stored warehouse ``wh_*``). Jobs that write (snapshots, the
warehouse, the stream) work in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions import age_band as _age_band
from dosewise.functions import parse_age, weekday_name as _weekday_name, weekday_number as _weekday_number
from dosewise.model import (
    DEFAULT_CITY, FACILITY_ROLE, FLAT_SCHEMA, LOOKUPS, MUNICIPIO, NO_RECORD_SITE, ORDER_COLUMN, PACIENTE, PATIENT_ROLE,
    SPECS,
)
from dosewise.operators import aggregates, dedup, filters, joins, projection
from dosewise.plans import analysis, changes, cube, followup, load, normalize, patients, reports, validate
from dosewise.session import new_work_dir, stage
from dosewise.sources import feed, snapshot, warehouse
from dosewise.sources.tables import read_stored_warehouse, read_table
from dosewise.streaming import dose_counts, feed_stream


# Default SQL of ``sql_over_tables``: how widely each municipality's facilities spread their vaccine lots.
DEFAULT_SQL = """
SELECT m.nome AS municipio, COUNT(DISTINCT a.lote) AS lotes, COUNT(DISTINCT e.id) AS estabelecimentos
FROM Municipio m
LEFT JOIN Estabelecimento e ON e.municipio_fk = m.codigo
LEFT JOIN Aplicacao a ON a.estabelecimento_fk = e.id
GROUP BY m.nome
"""

# Default SQL of ``sql_over_loaded_warehouse``: doses per manufacturer and facility state.
MANUFACTURERS_BY_STATE = """
SELECT f.descricao AS fabricante, u.nome AS uf, COUNT(*) AS total_aplicacoes
FROM Aplicacao a
JOIN Vacina v ON v.id = a.vacina_fk
JOIN Fabricante f ON f.codigo = v.fabricante_fk
JOIN Estabelecimento e ON e.id = a.estabelecimento_fk
JOIN Municipio m ON m.codigo = e.municipio_fk
JOIN UF u ON u.sigla = m.uf_sigla
GROUP BY f.descricao, u.nome
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dose_records")


def _wh(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_stored_warehouse(spark, data_dir)


# ---------------------------------------------------------------- projections and filters

def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat record projected onto the patient table's columns, nothing deduplicated."""
    mapping = {src: tgt for tgt, src in PACIENTE.roles[0]}
    return projection.project_rename(_records(spark, data_dir), mapping, keep=[ORDER_COLUMN])


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose facility code is present (the empty string counts as present)."""
    rows = _records(spark, data_dir).select(ORDER_COLUMN, "codigo_cnes_estabelecimento", "codigo_documento")
    return projection.drop_null_keys(rows, "codigo_cnes_estabelecimento")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw age text next to its declared integer form."""
    r = _records(spark, data_dir)
    return r.select(ORDER_COLUMN, "numero_idade_paciente", parse_age("numero_idade_paciente").alias("idade"))


def filter_equals(spark: SparkSession, data_dir: str, name: str = DEFAULT_CITY) -> DataFrame:
    """Stored municipalities named ``name`` exactly."""
    return filters.filter_equals(read_table(spark, data_dir, "wh_municipio"), "nome", name)


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored body sites other than the 'no record' placeholder (null descriptions dropped too)."""
    return filters.filter_sentinel(read_table(spark, data_dir, "wh_local_aplicacao"), "descricao", NO_RECORD_SITE)


def range_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four age tests behind the bands, for every stored patient row."""
    return filters.range_predicates(read_table(spark, data_dir, "wh_paciente").select("id", "idade"), "idade")


# ---------------------------------------------------------------- deduplication and tables

def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole record per dose document: the first arrival."""
    r = _records(spark, data_dir)
    return dedup.dedup_keep_first(r, "codigo_documento").select(*r.columns)


def union_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-side and facility-side municipality fields of every record, stacked."""
    return dedup.union_roles(_records(spark, data_dir), MUNICIPIO).drop("_rank")


def conform_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipio conformed with the facility role ranked first."""
    return dedup.conform_dimension(_records(spark, data_dir), MUNICIPIO, role_order=(FACILITY_ROLE, PATIENT_ROLE))


def extract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 single-role code lookups (code, first description seen) in one pass, tagged by table."""
    candidates = load.dimension_candidates(_records(spark, data_dir), specs=LOOKUPS)
    first = load.first_rows(candidates, load.DIMENSION_KEYS, [ORDER_COLUMN], f"{new_work_dir(spark, 'lookups')}/keys", few_keys=True)
    return first.select("tabela", F.col("__key").alias("codigo"), F.col("__v1").alias("descricao"))


def _table_job(table: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return normalize.build(_records(spark, data_dir), table)

    spec = SPECS[table]
    job.__name__ = f"build_{table.lower()}"
    job.__doc__ = f"The {table} table ({', '.join(spec.columns)}) built from all flat dose records."
    return job


dim_raca_cor = _table_job("RacaCor")
dim_etnia_indigena = _table_job("EtniaIndigena")
dim_uf = _table_job("UF")
dim_municipio = _table_job("Municipio")
dim_fabricante = _table_job("Fabricante")
dim_dose_vacina = _table_job("DoseVacina")
dim_grupo_atendimento = _table_job("GrupoAtendimento")
dim_categoria_atendimento = _table_job("CategoriaAtendimento")
dim_tipo_estabelecimento = _table_job("TipoEstabelecimento")
dim_natureza_estabelecimento = _table_job("NaturezaEstabelecimento")
dim_local_aplicacao = _table_job("LocalAplicacao")
dim_via_administracao = _table_job("ViaAdministracao")
dim_estrategia_vacinacao = _table_job("EstrategiaVacinacao")
dim_condicao_maternal = _table_job("CondicaoMaternal")
dim_origem_registro = _table_job("OrigemRegistro")
dim_sistema_origem = _table_job("SistemaOrigem")
entity_paciente = _table_job("Paciente")
entity_estabelecimento = _table_job("Estabelecimento")
entity_vacina = _table_job("Vacina")
fact_aplicacao = _table_job("Aplicacao")


# ---------------------------------------------------------------- scalar functions

def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored patient row with its age band."""
    p = read_table(spark, data_dir, "wh_paciente")
    return p.select("id", "idade", _age_band("idade").alias("faixa_etaria"))


def weekday_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored dose with the weekday number ('0' Sunday) of its date text."""
    a = read_table(spark, data_dir, "wh_aplicacao")
    return a.select("id", "data_aplicacao", _weekday_number("data_aplicacao").alias("dia_numero"))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored dose with the Portuguese weekday name of its date text."""
    a = read_table(spark, data_dir, "wh_aplicacao")
    return a.select("id", "data_aplicacao", _weekday_name("data_aplicacao").alias("dia_semana"))


# ---------------------------------------------------------------- joins

def join_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored dose paired with its stored patient: (id, paciente_fk, sexo, idade)."""
    w = _wh(spark, data_dir)
    return joins.join_patient(w["Aplicacao"], w["Paciente"])


def join_facility_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored dose chained to its facility and the facility's municipality."""
    w = _wh(spark, data_dir)
    return joins.join_facility_municipality(w["Aplicacao"], w["Estabelecimento"], w["Municipio"])


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored dose with its body-site code decoded: (id, local_aplicacao_fk, descricao)."""
    w = _wh(spark, data_dir)
    return joins.join_lookup(w["Aplicacao"], w["LocalAplicacao"])


def join_four_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored dose with its patient's age and its facility's municipality name."""
    w = _wh(spark, data_dir)
    return joins.join_four_way(w["Aplicacao"], w["Paciente"], w["Estabelecimento"], w["Municipio"])


# ---------------------------------------------------------------- aggregation, order, top-k

def count_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored doses per dose-type code, null included."""
    return aggregates.count_by(read_table(spark, data_dir, "wh_aplicacao"), "dose_fk")


def count_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored doses per weekday number of their date, null included."""
    a = read_table(spark, data_dir, "wh_aplicacao")
    return aggregates.count_by(a, _weekday_number("data_aplicacao"), "dia_numero")


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dose-type counts ranked 1..n, largest first, ties by code with null last."""
    counts = aggregates.count_by(read_table(spark, data_dir, "wh_aplicacao"), "dose_fk")
    ranked = aggregates.rank_rows(counts, aggregates.count_order("total", "dose_fk"))
    return ranked.select("posicao", "dose_fk", "total").orderBy("posicao")


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vaccine codes with most stored doses."""
    counts = aggregates.count_by(read_table(spark, data_dir, "wh_aplicacao"), "vacina_fk")
    top = aggregates.top_k(counts, "vacina_fk", k)
    order = aggregates.count_order("total", "vacina_fk")
    return aggregates.number_small(top, order).select("posicao", "vacina_fk", "total").orderBy("posicao")


# ---------------------------------------------------------------- reports

def doses_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored doses per patient age band (report 1), largest first."""
    w = _wh(spark, data_dir)
    return reports.doses_by_age_band(w["Aplicacao"], w["Paciente"])


def doses_by_age_band_in_city(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Report 1 restricted to facilities whose municipality is named ``city`` exactly."""
    w = _wh(spark, data_dir)
    return reports.doses_by_age_band(w["Aplicacao"], w["Paciente"], city, w["Estabelecimento"], w["Municipio"])


def doses_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored doses per weekday of the dose date, among doses whose facility has a stored municipality (report 2)."""
    w = _wh(spark, data_dir)
    return reports.doses_by_weekday(w["Aplicacao"], w["Estabelecimento"], w["Municipio"])


def doses_by_weekday_in_city(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Report 2 restricted to facilities whose municipality is named ``city`` exactly."""
    w = _wh(spark, data_dir)
    return reports.doses_by_weekday(w["Aplicacao"], w["Estabelecimento"], w["Municipio"], city)


def top_municipalities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` facility municipality names with most stored doses (report 3)."""
    w = _wh(spark, data_dir)
    return reports.top_municipalities(w["Aplicacao"], w["Estabelecimento"], w["Municipio"], k)


def top_body_sites(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most used body sites among stored doses, placeholder excluded (report 4)."""
    w = _wh(spark, data_dir)
    return reports.top_body_sites(w["Aplicacao"], w["LocalAplicacao"], k)


def age_band_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses per patient age band for every facility municipality name at once."""
    w = _wh(spark, data_dir)
    return reports.age_band_by_municipality(w["Aplicacao"], w["Paciente"], w["Estabelecimento"], w["Municipio"])


def weekday_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses per weekday for every facility municipality name at once."""
    w = _wh(spark, data_dir)
    return reports.weekday_by_municipality(w["Aplicacao"], w["Estabelecimento"], w["Municipio"])


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six dashboard reports over the stored warehouse, in one job."""
    w = _wh(spark, data_dir)
    return reports.report_suite(w["Aplicacao"], w["Paciente"], w["Estabelecimento"], w["Municipio"],
                                w["LocalAplicacao"])


# ---------------------------------------------------------------- key checks

def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored twice, or null, in the five stored tables."""
    return validate.stored_primary_key_violations(spark, data_dir)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored references with no parent row."""
    return validate.stored_foreign_key_violations(spark, data_dir)



# ---------------------------------------------------------------- feed pages and snapshots

def paged_api_scan(spark: SparkSession, data_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Pages 0..max_pages-1 of every fetch run, the recorded responses standing in for the
    HTTP feed: the earliest delivery of each page, unparsed. (:mod:`dosewise.sources.feed_api`
    is the live HTTP source with the same output.)"""
    return feed.earliest_deliveries(read_table(spark, data_dir, "feed_pages"), max_pages)


def page_prefix(spark: SparkSession, data_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Per fetch run: where it stops, how many pages it keeps, and whether it failed."""
    return feed.run_outcomes(read_table(spark, data_dir, "feed_pages"), max_pages)


def unnest_records(spark: SparkSession, data_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """The records of every run's kept pages, in arrival order (run_id, page, pos)."""
    return feed.unnest_records(read_table(spark, data_dir, "feed_pages"), max_pages)


def json_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of JSON array snapshot files, in (file_id, pos) order; unparseable files give none."""
    return snapshot.scan_array_files(read_table(spark, data_dir, "snapshot_files"))


# ---------------------------------------------------------------- sinks and loads

def json_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every flat record as a JSON Lines snapshot (arrival order included) and read it back."""
    path = f"{new_work_dir(spark, 'snapshot')}/records"
    records = _records(spark, data_dir)
    snapshot.write_json_lines(records, path, [ORDER_COLUMN])
    return snapshot.read_json_lines(spark, path, FLAT_SCHEMA)


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored patient rows to an empty Paciente table location and read it back."""
    path = f"{new_work_dir(spark, 'table')}/Paciente"
    return warehouse.table_sink(read_table(spark, data_dir, "wh_paciente"), PACIENTE, path)


def sql_over_tables(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run SQL text over the stored tables, exposed under the load's table names."""
    for name, df in _wh(spark, data_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def fetch_feed_snapshot(spark: SparkSession, data_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Collect every run's kept pages, write the raw snapshot and return it read back."""
    path = f"{new_work_dir(spark, 'feed')}/snapshot"
    load.feed_snapshot(read_table(spark, data_dir, "feed_pages"), path, max_pages)
    return load.read_feed_snapshot(spark, path)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish all 20 tables from the flat records; returns the manifest."""
    root = f"{new_work_dir(spark, 'warehouse')}"
    return load.full_refresh(_records(spark, data_dir), root)


def collect_and_load(spark: SparkSession, data_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Feed responses → raw snapshot → read back → full refresh; returns the manifest."""
    work = new_work_dir(spark, "collect")
    return load.collect_and_load(read_table(spark, data_dir, "feed_pages"), work, f"{work}/warehouse", max_pages)


def reload_from_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from saved JSON array snapshot files; returns the manifest."""
    work = new_work_dir(spark, "reload")
    return load.reload_from_array_files(read_table(spark, data_dir, "snapshot_files"), work, f"{work}/warehouse")


def incremental_merge_load(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Full refresh of the records below ``cutoff``, then a merge of the rest; returns the
    manifest, which equals a full refresh over all records. Without a cutoff the median
    arrival order is used."""
    records = _records(spark, data_dir)
    if cutoff is None:
        cutoff = records.select(F.percentile_approx(ORDER_COLUMN, 0.5)).first()[0]
    root = new_work_dir(spark, "merge")
    before = records.where(F.col(ORDER_COLUMN) < cutoff)
    if not before.isEmpty():
        load.full_refresh(before, root)
    return load.merge_load(records.where(F.col(ORDER_COLUMN) >= cutoff), root)


def validate_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key violation of the stored warehouse, written as a table and read back."""
    path = f"{new_work_dir(spark, 'violations')}/violations"
    return stage(validate.stored_violations(spark, data_dir), path)


def report_suite_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the warehouse from the flat records, then run the six reports on it."""
    root = new_work_dir(spark, "warehouse")
    load.full_refresh(_records(spark, data_dir), root)
    t = warehouse.Warehouse(spark, root).tables()
    return reports.report_suite(t["Aplicacao"], t["Paciente"], t["Estabelecimento"], t["Municipio"],
                                t["LocalAplicacao"])


def sql_over_loaded_warehouse(spark: SparkSession, data_dir: str, sql: str = MANUFACTURERS_BY_STATE) -> DataFrame:
    """Fully reload the warehouse, then run SQL text over its 20 tables."""
    root = new_work_dir(spark, "warehouse")
    load.full_refresh(_records(spark, data_dir), root)
    warehouse.Warehouse(spark, root).register_views()
    return spark.sql(sql)


# ---------------------------------------------------------------- streaming

def stream_feed_ingest(spark: SparkSession, data_dir: str, max_pages: int | None = feed.DEFAULT_MAX_PAGES) -> DataFrame:
    """Ingest the recorded feed responses as a stream into the raw snapshot, then read it back.

    The stream runs until every available response is processed (``availableNow``), one
    file per micro-batch, with its progress checkpointed in the shared folder.
    """
    work = new_work_dir(spark, "stream")
    # As a pattern the path may be one file or a folder of files; a stream takes no plain file.
    source = f"{data_dir.rstrip('/')}/feed_pages.parque[t]"
    query = feed_stream.start_feed_stream(spark, source, f"{work}/out", f"{work}/checkpoint", max_pages, files_per_batch=1)
    query.awaitTermination()
    return feed_stream.read_snapshot(spark, f"{work}/out")


# ---------------------------------------------------------------- data quality and extra reports

def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dose document: records received, first arrival, distinct statuses and dates."""
    return normalize.document_versions(_records(spark, data_dir))


def doses_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses per vaccine description, over the Aplicacao and Vacina tables built from the records."""
    raw = _records(spark, data_dir)
    return reports.doses_by_vaccine(normalize.build(raw, "Aplicacao"), normalize.build(raw, "Vacina"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose documents per import delay band (import day minus dose day, in UTC)."""
    return normalize.late_arrivals(_records(spark, data_dir))


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that a re-sent dose document changed; the warehouse ignores these corrections."""
    return analysis.correction_log(_records(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that arrive with several descriptions, and which one a load keeps."""
    return analysis.description_conflicts(_records(spark, data_dir))


def _built(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    raw = _records(spark, data_dir)
    return [normalize.build(raw, name) for name in names]


def daily_dose_trend(spark: SparkSession, data_dir: str, ano: int = 2025) -> DataFrame:
    """Doses per vaccine and calendar day of the year ``ano``, with seven-day average and running total."""
    return analysis.daily_dose_trend(*_built(spark, data_dir, "Aplicacao"), ano)


def double_registered_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses that were probably registered twice under different document ids."""
    return analysis.double_registered_doses(*_built(spark, data_dir, "Aplicacao"))


def lot_recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facilities that used each vaccine lot, with doses, patients and dates."""
    return analysis.lot_recall_list(*_built(spark, data_dir, "Aplicacao", "Estabelecimento", "Municipio"))


def patient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses from each home municipality to each facility municipality."""
    return analysis.patient_flows(*_built(spark, data_dir, "Aplicacao", "Paciente", "Estabelecimento", "Municipio"))


def vaccine_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vaccine, how many patients never came back and how long the others waited."""
    return analysis.vaccine_dropout(*_built(spark, data_dir, "Aplicacao", "Vacina"))


def export_decoded_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then export every dose as one flat row with its codes decoded."""
    work = new_work_dir(spark, "export")
    load.full_refresh(_records(spark, data_dir), f"{work}/warehouse")
    return load.publish_export(analysis.decoded_doses(warehouse.Warehouse(spark, f"{work}/warehouse").tables()), f"{work}/doses")


# ---------------------------------------------------------------- versions of the warehouse

def _try_load(job, *args) -> None:
    """A load without any record publishes nothing, and the version before it stays."""
    try:
        job(*args)
    except warehouse.EmptyInputError:
        pass


def prune_warehouse_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Load the warehouse from the snapshot files, the feed and the flat records, one after the other, and
    remove all versions but the newest ``keep``. Returns the row counts of those that remain, 1 being the current one."""
    if keep < 1:
        raise ValueError("the current version can't be removed: keep must be at least 1")
    work = new_work_dir(spark, "versions")
    root = f"{work}/warehouse"
    _try_load(load.reload_from_array_files, read_table(spark, data_dir, "snapshot_files"), f"{work}/files", root)
    _try_load(load.collect_and_load, read_table(spark, data_dir, "feed_pages"), f"{work}/feed", root)
    _try_load(load.full_refresh, _records(spark, data_dir), root)
    wh = warehouse.Warehouse(spark, root)
    wh.prune(keep)
    rows = [wh.manifest(version).select(F.lit(i).alias("versao"), "tabela", "linhas") for i, version in enumerate(wh.published_versions(), 1)]
    if not rows:
        return spark.createDataFrame([], "versao int, tabela string, linhas long")
    return reduce(DataFrame.unionByName, rows)


def warehouse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the snapshot files, then from the flat records, and list every row that changed."""
    work = new_work_dir(spark, "changes")
    wh = warehouse.Warehouse(spark, f"{work}/warehouse")
    _try_load(load.reload_from_array_files, read_table(spark, data_dir, "snapshot_files"), f"{work}/files", wh.root)
    old = wh.current_version()
    before = wh.tables(old) if old else {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
    _try_load(load.full_refresh, _records(spark, data_dir), wh.root)
    new = wh.current_version()
    return changes.version_changes(before, wh.tables(new) if new else before)


def dose_cube(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Dose counts for every mix of state, vaccine, age band and month, subtotals included.

    The counts of the records below ``cutoff`` (by default the median arrival number) are stored,
    then the others are merged in.
    """
    records = _records(spark, data_dir)
    if cutoff is None:
        cutoff = records.select(F.percentile_approx(ORDER_COLUMN, 0.5)).first()[0] or 0
    work = new_work_dir(spark, "cube")
    wh = warehouse.Warehouse(spark, f"{work}/warehouse")
    _try_load(load.full_refresh, records.where(F.col(ORDER_COLUMN) < cutoff), wh.root)
    stored = before = None
    if old := wh.current_version():
        before = wh.table("Aplicacao", old)
        stored = stage(cube.dose_cells(wh.tables(old)), f"{work}/cells-0")
    _try_load(load.merge_load, records.where(F.col(ORDER_COLUMN) >= cutoff), wh.root)
    if not wh.current_version():
        return cube.dose_cube(*(spark.createDataFrame([], t) for t in ("municipio_fk string, vacina_fk string, faixa_etaria string, mes string, doses long", MUNICIPIO.schema)))
    tables = wh.tables()
    new = cube.dose_cells(tables, before)
    cells = stage(new if stored is None else cube.merge_cells(stored, new), f"{work}/cells-1")
    return cube.dose_cube(cells, tables["Municipio"])


# ---------------------------------------------------------------- patients, facilities and places through time

def live_dose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flat records and return the doses per day and facility municipality after the last one."""
    work = new_work_dir(spark, "live")
    # As a pattern the path may be one file or a folder of files; a stream takes no plain file.
    source = f"{data_dir.rstrip('/')}/dose_records.parque[t]"
    dose_counts.start_dose_counts(spark, source, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return dose_counts.read_dose_counts(spark, f"{work}/out")


def doses_too_early(spark: SparkSession, data_dir: str, dias: int = 28, dias_por_vacina: dict[str, int] | None = None) -> DataFrame:
    """Doses given fewer than ``dias`` days after the patient's previous dose of the same vaccine."""
    return followup.doses_too_early(*_built(spark, data_dir, "Aplicacao"), dias, dias_por_vacina)


def vaccination_campaigns(spark: SparkSession, data_dir: str, pausa: int = 7) -> DataFrame:
    """The periods in which each facility vaccinated without a pause of more than ``pausa`` days."""
    return followup.vaccination_campaigns(*_built(spark, data_dir, "Aplicacao"), pausa)


def vaccine_sequences(spark: SparkSession, data_dir: str, minimo: float = 1.0) -> DataFrame:
    """The orders of vaccines that at least ``minimo`` percent of the patients follow."""
    return followup.vaccine_sequences(*_built(spark, data_dir, "Aplicacao"), new_work_dir(spark, "sequences"), minimo)


def vaccination_coverage(spark: SparkSession, data_dir: str, habitantes: DataFrame | None = None) -> DataFrame:
    """The share of known patients that got each vaccine, per home municipality and age band."""
    return followup.vaccination_coverage(*_built(spark, data_dir, "Aplicacao", "Paciente", "Vacina", "Municipio"), habitantes)


def catchment_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities grouped into the areas that their patients travel in, each around its centre."""
    return followup.catchment_areas(patient_flows(spark, data_dir), *_built(spark, data_dir, "Municipio"), new_work_dir(spark, "areas"))


def probable_same_patient(spark: SparkSession, data_dir: str, peso_minimo: float | None = None) -> DataFrame:
    """Pairs of patient ids that probably stand for one person, with the weight of the evidence."""
    work = new_work_dir(spark, "same-patient")
    people = stage(*_built(spark, data_dir, "Paciente"), f"{work}/patients")
    return patients.probable_same_patient(people, work, peso_minimo)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each patient, with the arrival numbers between which it held."""
    return patients.patient_history(_records(spark, data_dir))


def patients_by_any_period(spark: SparkSession, data_dir: str, ano: int = 2025) -> DataFrame:
    """About how many different people got a dose in each municipality, state and the country, for every run of months."""
    monthly = patients.monthly_patients(*_built(spark, data_dir, "Aplicacao", "Estabelecimento", "Municipio"), ano)
    return patients.patients_by_any_period(stage(monthly, f"{new_work_dir(spark, 'periods')}/monthly"))
