"""Yield-per-dollar analytics for concentrated-liquidity exchange pools, on Spark.

From decoded swap events, pool creation records, token metadata and daily USD
prices, the package works out each swap's tick range, the token reserves its
active liquidity represents, the fee it paid and the fee earned per dollar of
active liquidity; it rolls these up into time windows per pool and serves the
reports a liquidity provider reads (latest windows, pair histories, range
rankings, data-quality reports).

Everything is a DataFrame transformation built from Spark's own functions, so
Catalyst prunes columns, pushes filters into the Parquet scans and keeps the
arithmetic inside whole-stage code generation. Layout:

- ``sources``   declared schemas, table readers and CSV exchange files
- ``functions`` Column expressions (addresses, ticks, amounts, time buckets)
- ``operators`` DataFrame operators (dedup, enrichment, yields, rollups, reports)
- ``plans``     end-to-end jobs that write tables (refresh, incremental, backfill)
- ``streaming`` Structured Streaming versions of the per-swap and window jobs
"""

from pocketyield.sources.tables import SwapTables, load_tables

__all__ = ["SwapTables", "load_tables"]
