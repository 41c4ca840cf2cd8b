"""End-to-end jobs that write and maintain tables: the dashboard refresh,
CSV exchange files, incremental merges, backfills and repricing."""
