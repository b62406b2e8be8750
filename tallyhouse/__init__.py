"""tallyhouse: a Spark-native finance, sales-funnel and inventory warehouse.

The package cleans raw spreadsheet feeds, loads them into a star schema of six
dimensions and three facts, and computes the reports and KPIs that sit on top.
Every step is a DataFrame transformation so Catalyst plans the work and the
cluster scales it; Python runs inside tasks only where a built-in expression
cannot (decoding .xlsx files, FIFO lot matching, small model fits).

Layout:
  functions/  Column -> Column helpers (title case, dates, numbers, vocabularies)
  operators/  DataFrame -> DataFrame building blocks (keep-first, surrogate ids,
              ordered scans, top-n)
  sources/    raw feeds, workbooks, staged CSV and the warehouse table store
  plans/      the jobs and reports themselves
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
