"""fxrates: currency exchange-rate warehouse jobs on Spark.

The package turns raw rate-provider responses (daily snapshots and date-range
backfills) into a typed fact table of quotes, loads it idempotently in batch or
with Structured Streaming, and derives marts, time-series analytics, graph
analytics and data-quality reports from it.

Layout:

- ``functions``: reusable column expressions (JSON payload decoding, strict
  date parsing, calendar arithmetic).
- ``sources``: table readers with explicit schemas, the provider fetch and the
  CSV upload parser.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (validation,
  flattening, loading, marts, series analytics, quality reports, graphs,
  sketches).
- ``sinks``: archive, table and layout writers.
- ``plans``: composed jobs and the runners that apply them to a data folder.
- ``streaming``: Structured Streaming versions of the loads and monitors.
"""

__version__ = "0.1.0"
