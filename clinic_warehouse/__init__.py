"""Clinic reporting warehouse on Apache Spark.

The package loads daily visit files from clinic sites into an operational
visits table, and builds a star schema from the operational tables: cleansed
dimensions with dense surrogate keys, a generated calendar, a type-2 patient
history, and fact tables for visits and doctor shifts, with audits and
verified table snapshots around each load.

Layout:

- ``functions``: column expressions shared by every transform.
- ``sources``: readers for the operational tables, the versioned table store,
  snapshots and restores.
- ``operators``: pure DataFrame transforms (keys, dimensions, history, facts,
  landing-zone ingest, audits, reports, approximate reports).
- ``plans``: the jobs that chain operators and write tables, and one function
  per named query taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the landing-zone load.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
