"""The Parquet warehouse: versioned table folders published by a commit log.

Layout under a warehouse root::

    <root>/versions/<version>/<Table>/          declared columns, one Parquet dataset per table
    <root>/versions/<version>/_state/<Table>/   the same rows plus the winner's role rank and
                                                arrival order, read by incremental merges
    <root>/_commits/                            one JSON line per published version

A load writes a whole new version next to the current one, checks its keys, and only
then appends one commit line. Readers take the newest committed version, so the old
tables stay readable until every new table has passed, and then all 20 switch together.
Parquet enforces no keys, which is why the checks run on the written tables before the
commit. Uncommitted versions (a failed check, a lost job) are never read.

Replaced versions are removed on request only, and only those that this process wrote: it knows
them to be complete and its own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosewise.model import RANK_COLUMN, SPECS, TableSpec
from dosewise.session import stage

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
])


# Version folders that this process made, and whether their load has ended.
_MADE: dict[str, bool] = {}
REMOVED = "removed"


class KeyViolationError(RuntimeError):
    """A freshly written version broke a primary or foreign key; it was not published."""

    def __init__(self, version: str, count: int, path: str, violations: list):
        super().__init__(f"version {version} not published: {count} key violation(s), listed in {path}, e.g. {violations}")
        self.count, self.path = count, path
        self.version = version
        self.violations = violations


class ConcurrentLoadError(RuntimeError):
    """Another load published a version meanwhile; publishing this one would lose it."""


class EmptyInputError(RuntimeError):
    """A load was asked to replace the warehouse with nothing; the old tables stay."""


def table_sink(df: DataFrame, spec: TableSpec, path: str, mode: str = "append") -> DataFrame:
    """Append ``df`` to the declared table at ``path`` by column name, and return the table read back.

    Columns are matched by name, not position; extra columns are not written and a missing
    declared column is an error. No index column is added. Types are the declared ones.
    """
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise KeyError(f"{spec.name}: missing declared columns {missing}")
    out = df.select(*[F.col(c).cast(spec.type_of(c)).alias(c) for c in spec.columns])
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(spec.schema).parquet(path)


class Warehouse:
    """A versioned set of warehouse tables under ``root`` (any path Spark can write)."""

    def __init__(self, spark: SparkSession, root: str, specs: Mapping[str, TableSpec] = SPECS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = dict(specs)

    # ------------------------------------------------------------------ reading

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing was published yet
                return None
            raise

    def published_versions(self) -> list[str]:
        """The versions that readers can use, the current one first."""
        commits = self._commits()
        if commits is None:
            return []
        kept = commits.groupBy("version").agg(F.min("committed_at").alias("at"), F.max(F.col("kind") == REMOVED).alias("gone")).where("not gone")
        return [r[0] for r in kept.orderBy(F.col("at").desc(), F.col("version").desc()).select("version").collect()]

    def current_version(self) -> str | None:
        return next(iter(self.published_versions()), None)

    def _version_dir(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def version_path(self, version: str) -> str:
        """Folder of an (unpublished or published) version."""
        return self._version_dir(version)

    @staticmethod
    def new_version() -> str:
        """A new, unique version name that sorts by creation time."""
        stamp = dt.datetime.now(dt.timezone.utc)
        return f"{stamp:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"

    def table(self, name: str, version: str | None = None) -> DataFrame:
        """The named table of the current (or given) version, with its declared schema."""
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"no published version under {self.root}")
        return self.spark.read.schema(self.specs[name].schema).parquet(f"{self._version_dir(version)}/{name}")

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        version = version or self.current_version()
        return {n: self.table(n, version) for n in self.specs}

    def state(self, name: str, version: str | None = None) -> DataFrame:
        """The table's rows with their provenance (role rank and arrival order)."""
        version = version or self.current_version()
        return self.spark.read.parquet(f"{self._version_dir(version)}/_state/{name}")

    def register_views(self, version: str | None = None) -> None:
        """Expose the tables of a version as temporary views under their load names."""
        for n, df in self.tables(version).items():
            df.createOrReplaceTempView(n)

    def manifest(self, version: str | None = None) -> DataFrame:
        """(tabela, linhas): row count per table, read from Parquet footers."""
        frames = [df.groupBy().agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(n).alias("tabela"), "linhas")
                  for n, df in self.tables(version).items()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # ------------------------------------------------------------------ writing

    def publish(self, state: Mapping[str, DataFrame], order: Sequence[str], kind: str = "full_refresh",
                parallelism: int = 8, version: str | None = None, state_written: Sequence[str] = (),
                base: str | None = None) -> str:
        """Write a new version from per-table state frames, check its keys, then commit it.

        ``state[name]`` holds the table's declared columns plus ``_rank`` and the ``order``
        columns of each winner. The state is written once to the shared storage (which also
        cuts the lineage); the declared table is a projection of what was written, so no
        table is computed twice and a lost executor recomputes only its own tasks.
        ``base`` is the version the load started from (None: there was none); if another
        one is current by now, nothing is published.
        """
        version = version or self.new_version()
        with self.writing(version) as vdir:
            self._write_checked(state, order, parallelism, version, vdir, set(state_written))
            if (now := self.current_version()) != base:
                raise ConcurrentLoadError(f"version {version} not published: it started from {base}, but {now} is current")
            self.commit([version], kind)
        return version

    def _write_checked(self, state: Mapping[str, DataFrame], order: Sequence[str], parallelism: int, version: str, vdir: str, already: set[str]) -> None:
        from dosewise.plans.validate import warehouse_violations

        def write(name: str) -> None:
            spec = self.specs[name]
            if name in already:
                written = state[name]
            else:
                cols = [*spec.columns, RANK_COLUMN, *order]
                state[name].select(*cols).write.mode("errorifexists").parquet(f"{vdir}/_state/{name}")
                written = self.spark.read.parquet(f"{vdir}/_state/{name}")
            written.select(*spec.columns).write.mode("errorifexists").parquet(f"{vdir}/{name}")

        # Small dimensions finish quickly; running several table jobs at once keeps the
        # cluster busy instead of serialising 20 short jobs.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(write, list(state)))

        new_tables = {n: self.table(n, version) for n in state}
        violations = stage(warehouse_violations(new_tables, self.specs), f"{vdir}/_violations")
        if count := violations.count():
            raise KeyViolationError(version, count, f"{vdir}/_violations", violations.take(5))

    def commit(self, versions: Sequence[str], kind: str) -> None:
        """Add a line for each version to the log that tells readers what to use."""
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        lines = self.spark.createDataFrame([(version, stamp, kind) for version in versions], COMMIT_SCHEMA)
        lines.coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    @contextmanager
    def writing(self, version: str) -> Iterator[str]:
        """The folder of a new version, known as this process's own and as unfinished until the end."""
        path = self.version_path(version)
        _MADE[path] = False
        try:
            yield path
        finally:
            _MADE[path] = True

    def prune(self, keep: int = 2) -> list[str]:
        """Remove replaced versions from storage, all but the newest ``keep``, and what failed loads
        left behind. Returns the names of the removed versions.

        Only versions that this process wrote are removed. Readers stop using a version before its
        files go. Doing it twice equals doing it once, and the current version always stays.
        """
        if keep < 1:
            raise ValueError("the current version can't be removed: keep must be at least 1")
        published = self.published_versions()
        replaced = [v for v in published[keep:] if _MADE.get(self.version_path(v))]
        if replaced:
            self.commit(replaced, REMOVED)
        folder = f"{self.root}/versions/"
        failed = [path.removeprefix(folder) for path, ended in _MADE.items() if ended and path.startswith(folder)]
        removed = [*replaced, *(v for v in failed if v not in published)]
        for version in removed:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.version_path(version))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del _MADE[self.version_path(version)]
        return removed
