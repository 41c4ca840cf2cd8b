"""Input tables: declared schemas, Parquet readers and CSV exchange files."""
