"""vitrine: a Spark-native e-commerce lakehouse.

Upload files of customers, products and sales land as JSON envelopes. They are
validated, unnested and appended to raw ("bronze") tables; the raw history is
cleansed into one current row per key ("silver"); and analytics reports are
computed from the cleansed tables. Everything is expressed with DataFrame
operators so Catalyst plans it and the work scales with the cluster.

Packages:
  functions  column expressions (trimming, rounding, dates, JSON typing, labels)
  operators  DataFrame -> DataFrame building blocks (dedup, activity joins, graph)
  sources    raw tables, landing files, snapshot store and envelope writer
  plans      the cleansing rules, reports and analyses as pure DataFrame functions
  streaming  Structured Streaming ingestion and continuously maintained tables
  jobs       runnable jobs taking (spark, root) that read the tables under root
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
