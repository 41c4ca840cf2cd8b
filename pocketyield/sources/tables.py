"""Readers for the raw input tables.

Each table is read with its declared schema, so a file with a drifted type
fails at scan time instead of deep inside a job. Only the columns a plan uses
are read: Parquet column pruning and filter pushdown come from Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.plans.storage import read_if_exists
from pocketyield.sources import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from ``path`` (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class SwapTables:
    """The raw inputs of the yield computation.

    ``swap_events`` is the large fact table; the other four are dimensions whose
    size does not grow with the number of swaps.
    """

    swap_events: DataFrame
    pool_created: DataFrame
    erc20_tokens: DataFrame
    token_prices_daily: DataFrame
    tracked_pools: DataFrame | None = None

    def with_swaps(self, swap_events: DataFrame) -> "SwapTables":
        """Same dimensions, another swap feed (a slice, a stream or a cleaned table)."""
        return replace(self, swap_events=swap_events)

    def with_prices(self, token_prices_daily: DataFrame) -> "SwapTables":
        """Same swaps and dimensions, another daily price table."""
        return replace(self, token_prices_daily=token_prices_daily)


def read_catalog_table(spark: SparkSession, table_name: str, name: str) -> DataFrame:
    """Read a raw table registered in the catalog, keeping and typing the declared columns."""
    schema = schemas.RAW_SCHEMAS[name]
    df = spark.read.table(table_name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_catalog_tables(
    spark: SparkSession,
    swap_events: str,
    pool_created: str,
    erc20_tokens: str,
    token_prices_daily: str,
    tracked_pools: str | None = None,
) -> SwapTables:
    """The raw inputs from catalog tables given by name (``database.table``)."""
    return SwapTables(
        swap_events=read_catalog_table(spark, swap_events, "swap_events"),
        pool_created=read_catalog_table(spark, pool_created, "pool_created"),
        erc20_tokens=read_catalog_table(spark, erc20_tokens, "erc20_tokens"),
        token_prices_daily=read_catalog_table(spark, token_prices_daily, "token_prices_daily"),
        tracked_pools=read_catalog_table(spark, tracked_pools, "tracked_pools") if tracked_pools else None,
    )


def load_tables(spark: SparkSession, folder: str) -> SwapTables:
    """Read all five raw tables from a folder holding ``<name>.parquet`` for each."""
    tracked = table_path(folder, "tracked_pools")
    return SwapTables(
        swap_events=read_table(spark, table_path(folder, "swap_events"), "swap_events"),
        pool_created=read_table(spark, table_path(folder, "pool_created"), "pool_created"),
        erc20_tokens=read_table(spark, table_path(folder, "erc20_tokens"), "erc20_tokens"),
        token_prices_daily=read_table(
            spark, table_path(folder, "token_prices_daily"), "token_prices_daily"
        ),
        tracked_pools=read_if_exists(spark, tracked, schemas.RAW_SCHEMAS["tracked_pools"]),
    )
