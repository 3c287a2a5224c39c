"""flowmetrics: sales, purchase and trip analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   – readers and writers: the sales CSV export, Parquet layers,
  landed JSON event files (batch and stream) and sink snapshots.
* ``functions`` – column expressions shared by the operators: strict date and
  event-time parsing, epoch-aligned time buckets, "newest first" orderings.
* ``operators`` – pure ``DataFrame -> DataFrame`` transformations: cleaning,
  sales KPIs, purchase and trip metrics, gap-filled time series, top-k.
* ``plans``     – end-to-end batch jobs: the sales pipeline, KPI publishing and
  the purchase / trip dashboard reports.
* ``streaming`` – Structured Streaming ingest and live (incrementally
  maintained) metrics with checkpointed state and atomic result publishing.

Every function takes the ``SparkSession`` or DataFrames it works on and paths
as arguments; nothing in the package starts a session or names a fixed folder.
"""

__version__ = "0.1.0"
