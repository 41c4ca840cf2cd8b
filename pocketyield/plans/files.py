"""CSV exchange files: one folder per pair and pool, as the dashboard reads them.

Exports write one folder tree partitioned by ``pair`` and ``pool``
(``pair=<symbols>/pool=<address>/part-*.csv``) with dynamic partition
overwrite, so a rerun replaces only the folders it writes and two fee tiers of
one pair never overwrite each other. Times are written as UTC text without an
offset, infinite yields as ``inf``, line breaks in symbols as ``%0A``.

Readers take a whole folder tree in one distributed scan: columns are read by
header name as text and cast explicitly, pair and pool come back from the
folder names, and every row keeps the path of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.operators import reports, rollup
from pocketyield.sources.schemas import SWAP_YIELD_COLUMNS, SWAP_YIELDS, WINDOW_YIELD_COLUMNS, WINDOW_YIELDS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
FOLDER_COLUMNS = ["pair", "pool"]


def folder_pair(symbol0: str = "symbol0", symbol1: str = "symbol1") -> Column:
    """Folder label of a pool's pair: ``symbol0 + '_' + symbol1`` with a null symbol as empty text."""
    return F.concat(F.coalesce(F.col(symbol0), F.lit("")), F.lit("_"), F.coalesce(F.col(symbol1), F.lit("")))


def escape_breaks(text: Column) -> Column:
    """Text on one line: line breaks and the percent sign as ``%0A``, ``%0D`` and ``%25``.

    Spark can then split large files at any line.
    """
    for plain, written in (("%", "%25"), ("\n", "%0A"), ("\r", "%0D")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def restore_breaks(text: Column) -> Column:
    """The text that ``escape_breaks`` was given; other percent signs stay as they are."""
    for plain, written in (("\n", "%0A"), ("\r", "%0D"), ("%", "%25")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _write_csv(df: DataFrame, out_dir: str, sort_by: str | None = None) -> None:
    df = df.withColumns({c: escape_breaks(F.col(c)) for c in ("symbol0", "symbol1")})
    balanced = df.hint("rebalance", *FOLDER_COLUMNS)
    if sort_by is not None:
        balanced = balanced.sortWithinPartitions(*FOLDER_COLUMNS, sort_by)
    (
        balanced.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .partitionBy(*FOLDER_COLUMNS)
        .csv(out_dir)
    )


def export_swap_files(swap_yields: DataFrame, out_dir: str) -> DataFrame:
    """Write per-swap rows as CSV folders per pair and pool; return rows written per folder.

    The counts are a second, narrow pass over the same deterministic plan
    (pool and symbols only), which costs less than staging every wide row.
    """
    file_columns = ["evt_block_time", *[c for c in SWAP_YIELD_COLUMNS if c not in ("evt_block_time", "pool")]]
    rows = swap_yields.withColumn("pair", folder_pair())
    _write_csv(rows.select(*file_columns, *FOLDER_COLUMNS), out_dir)
    return rows.groupBy(*FOLDER_COLUMNS).agg(F.count(F.lit(1)).alias("swaps"))


def export_window_files(windows: DataFrame, out_dir: str) -> DataFrame:
    """Write window rows as time-sorted CSV folders per pair and pool; return windows written per folder."""
    yield_text = F.when(F.col("yield_per_dollar") == float("inf"), F.lit("inf")).otherwise(
        F.col("yield_per_dollar").cast("string")
    )
    staged = windows.withColumns({"pair": folder_pair(), "yield_per_dollar": yield_text}).checkpoint(eager=True)
    file_columns = ["evt_block_time", *[c for c in WINDOW_YIELD_COLUMNS if c not in ("evt_block_time", "pool")]]
    _write_csv(staged.select(*file_columns, *FOLDER_COLUMNS), out_dir, sort_by="evt_block_time")
    return staged.groupBy(*FOLDER_COLUMNS).agg(F.count(F.lit(1)).alias("windows"))


def _read_text_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file under ``folder`` with all columns as text, plus pair/pool folders and file path."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("basePath", folder)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    return raw.withColumn("source_file", F.col("_metadata.file_path"))


def parse_time(col: str) -> Column:
    """UTC text without offset to TIMESTAMP_NTZ; a value that is missing or does not parse fails the job."""
    parsed = F.to_timestamp_ntz(F.col(col), F.lit(TIME_PARSE_FORMAT))
    failed = F.raise_error(F.concat(F.lit("unparseable event time: "), F.coalesce(F.col(col), F.lit("(empty)"))))
    return F.when(parsed.isNull(), failed).otherwise(parsed)


def parse_double(col: str) -> Column:
    """Decimal text to double, with ``inf``/``-inf`` spellings as infinities; other text that is no number fails the job."""
    text = F.lower(F.trim(F.col(col)))
    number = F.col(col).try_cast("double")
    failed = F.raise_error(F.concat(F.lit(f"{col} is not a number: "), F.col(col)))
    return (
        F.when(text.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(text.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when((text != "") & number.isNull(), failed)
        .otherwise(number)
    )


def parse_int(col: str) -> Column:
    """Integer text, also written as ``60.0``, to BIGINT; other text fails the job."""
    return F.coalesce(F.col(col).try_cast("bigint"), parse_double(col).cast("bigint"))


def _typed(raw: DataFrame, schema) -> list[Column]:
    columns = []
    for field in schema.fields:
        name = field.name
        type_name = field.dataType.simpleString()
        if type_name == "timestamp_ntz":
            columns.append(parse_time(name).alias(name))
        elif type_name == "double":
            columns.append(parse_double(name).alias(name))
        elif type_name in ("int", "bigint"):
            columns.append(parse_int(name).cast(type_name).alias(name))
        else:
            columns.append(restore_breaks(F.col(name)).cast(type_name).alias(name))
    return columns


def read_swap_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-swap rows from an exported folder tree, typed like the per-swap table, with ``source_file``."""
    raw = _read_text_tree(spark, folder)
    return raw.select(*_typed(raw, SWAP_YIELDS), "source_file")


def read_window_files(spark: SparkSession, folder: str) -> DataFrame:
    """Window rows from an exported folder tree, typed like the window table, with ``source_file``."""
    raw = _read_text_tree(spark, folder)
    return raw.select(*_typed(raw, WINDOW_YIELDS), "source_file")


def rollup_swap_files(spark: SparkSession, folder: str) -> DataFrame:
    """30-minute pool windows from exported per-swap files (grouped per pool, never per file)."""
    swaps = read_swap_files(spark, folder).withColumns(
        {
            "fee_usd": F.col("fee0_usd") + F.col("fee1_usd"),
            "reserves_usd": F.col("token0_reserve_usd") + F.col("token1_reserve_usd"),
        }
    )
    return rollup.window_yields(swaps)


def latest_snapshot_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Newest window of every pool from exported window files, with the pair label."""
    windows = read_window_files(spark, folder)
    return reports.latest_snapshot(windows)
