"""dosewise: Spark jobs that ingest vaccination-dose feeds, normalise them into a
20-table snowflake warehouse and report on it.

Subpackages:

* ``functions``  - column expressions (age parsing and bands, weekday of a text date).
* ``operators``  - generic DataFrame operators (projection, keep-first deduplication,
  role conforming, joins, counts, top-k, key checks).
* ``sources``    - feed pages, JSON snapshots and the versioned Parquet warehouse.
* ``plans``      - the normaliser, the reports and the load jobs built from the operators.
* ``streaming``  - incremental ingestion of feed responses with Structured Streaming.
* ``jobs``       - one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
