"""vellum: a PySpark data-quality and curation engine for engineering-drawing metadata.

The library reads raw drawing-revision rows, gives each row a data-quality verdict
(missing drawing number, missing client, duplicate key), quarantines the bad rows,
raises an alert, stops a run when too many rows are bad, and publishes the rest as
month-partitioned Parquet registered for Spark SQL.  Around that core it offers
reports over the published data, change-feed merging, streaming forms of the
cleaning job, and a distributed generator of synthetic revision histories with
known faults for testing pipelines at any scale.

Every operator is a DataFrame (or Column) function built from Spark's own
primitives, so Catalyst plans, prunes and pushes down the work.

Sub-packages:

* ``vellum.functions`` - column expressions (blank tests, date parsing, seeded draws).
* ``vellum.sources``   - table, CSV, publication and catalog readers and writers.
* ``vellum.operators`` - DataFrame operators (verdicts, metrics, reports, graphs, generator).
* ``vellum.plans``     - named jobs that chain the operators over a folder of tables.
* ``vellum.streaming`` - Structured Streaming forms of the cleaning and merge jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
