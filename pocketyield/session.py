"""Session settings the jobs read, and recommended settings for a cluster.

The library never changes the session it is given; it only reads a few
settings from it. ``recommended_conf`` lists what a deployment should set.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session settings of this library (all optional).
STORAGE_DIR_CONF = "pocketyield.storage.dir"
BROADCAST_MAX_ROWS_CONF = "pocketyield.broadcast.maxRows"
BROADCAST_MAX_BYTES_CONF = "pocketyield.broadcast.maxBytes"
SALT_BUCKETS_CONF = "pocketyield.join.saltBuckets"

DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 256 << 20
DEFAULT_SALT_BUCKETS = 32


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings for large runs: adaptive execution with skew splitting and partition coalescing."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Jobs checkpoint intermediate results; let Spark delete them once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value if value not in (None, "") else None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def storage_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no explicit path is given.

    ``pocketyield.storage.dir`` if set, else ``<spark.checkpoint.dir>/pocketyield``.
    Both must name storage every executor can reach.
    """
    explicit = _conf(spark, STORAGE_DIR_CONF)
    if explicit:
        return explicit
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError(
            f"set {STORAGE_DIR_CONF} or spark.checkpoint.dir to a shared folder for written tables"
        )
    return os.path.join(base, "pocketyield")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A table location under ``storage_root``."""
    return os.path.join(storage_root(spark), *parts)


def broadcast_max_rows(spark: SparkSession) -> int:
    """Largest dimension, in rows, that joins may broadcast."""
    value = _conf(spark, BROADCAST_MAX_ROWS_CONF)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_max_bytes(spark: SparkSession) -> int:
    """Largest dimension, in bytes of its values, that joins may broadcast."""
    value = _conf(spark, BROADCAST_MAX_BYTES_CONF)
    return int(value) if value else DEFAULT_BROADCAST_MAX_BYTES


def salt_buckets(spark: SparkSession) -> int:
    """Number of salt buckets for shuffled joins against a large dimension."""
    value = _conf(spark, SALT_BUCKETS_CONF)
    return int(value) if value else DEFAULT_SALT_BUCKETS
