"""tidemark: incremental analytics over tables partitioned by time window and category.

A *partition* here is one (time window, category) cell: a UTC day, or a week that
starts on a chosen weekday, paired with a category code.  The package turns raw
deliveries of such partitions into clean raw, staging, mart and export layers,
keeps those layers current one window at a time, and answers the operational
questions around them (what is missing, stale, late, invalid or ready) as plain
Spark DataFrame jobs.

Subpackages
-----------
functions   Column expressions: calendars, week starts, key and bound texts.
sources     Declared schemas, readers and the Parquet table store (sinks).
operators   DataFrame -> DataFrame operators: validation, grids, marts,
            exports, status checks, run-log analytics and profiling.
plans       Named jobs that wire readers, operators and sinks together.
streaming   Structured Streaming versions of the change-driven jobs.
"""

__version__ = "0.1.0"
