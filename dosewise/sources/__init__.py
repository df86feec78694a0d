"""Sources and sinks: input tables, feed pages, JSON snapshots and the Parquet warehouse."""
