"""Writing and re-reading the tables the jobs maintain.

Jobs return the table they wrote, read back from storage: the returned
DataFrame then has a short lineage (a Parquet scan) and later steps read the
written files instead of recomputing the plan. Day-partitioned tables are
rewritten one day partition at a time with dynamic partition overwrite; when
the new content of a partition is computed from the same table, it is first
materialized with ``checkpoint`` so the write never reads the files it
replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` grouped by output partition before a partitioned write.

    Without it every task writes one file per partition value it holds (tasks
    times partitions small files). The rebalance hint lets adaptive execution
    split a hot partition value into several right-sized files and merge small
    ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored table."""
    writer = balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df``, as it is dealt out (see ``balanced``), to the Parquet table at ``path`` (created if missing)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], own_rows: bool = True) -> None:
    """Overwrite only the partitions of ``path`` that occur in ``df``; other partitions stay as they are.

    ``df`` is checkpointed first, so it may be derived from the table it
    replaces. ``own_rows=False`` says that it is not, and saves that copy.
    """
    staged = df.checkpoint(eager=True) if own_rows else df
    (
        balanced(staged, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        # Other failures must not look like an empty store, which a job would then write anew.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

