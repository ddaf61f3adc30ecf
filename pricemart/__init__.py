"""Spark-native warehouse for intraday fuel-price feeds.

Raw station lists and price observations are staged, reduced to one price
per station, fuel and day, modelled as a star schema (one fact, three
dimensions) with incremental upserts and type 2 station history, and
reported on. Everything is expressed with DataFrame and Structured
Streaming operations so Catalyst plans it and executors do the work.

Layout:

- ``functions``: column expressions (parsing, surrogate keys, geometry).
- ``sources``: declared schemas, table readers, payload flattening, CSV
  extracts and bronze loads.
- ``operators``: generic table operators (latest row per key, keyed
  upsert into a date-partitioned store, type 2 history, data tests,
  size-checked broadcast, publishing).
- ``plans``: the warehouse models, reports, lookups and quality jobs.
- ``streaming``: change-feed ingestion with checkpointed streams.
- ``jobs``: one function per job, each taking ``(spark, root)`` where
  ``root`` is the folder holding the raw tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
