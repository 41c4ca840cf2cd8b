"""A local Spark session with a scratch folder for checkpoints and tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("pocketyield.storage.dir", os.path.join(scratch, "storage"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


# Texts made up for the tests: null, empty, tied, repeated and very long ones.
PASSAGE = "a passage that several documents share, word for word, and that runs on for long enough to count " * 3


@pytest.fixture(scope="session")
def documents(spark):
    """Odd documents, with a repeated row, a missing doc_id and columns that operators also use as names."""
    rows = [
        (1, "Alpha beta gamma delta epsilon zeta eta theta. " + PASSAGE, "a"),
        (2, PASSAGE + " Another ending, written by somebody else.", "a"),
        (2, PASSAGE + " Another ending, written by somebody else.", "a"),
        (3, None, None),
        (4, "", "b"),
        (5, "é" * 300 + " mañana – 東京 😀 x\x1cy", "b"),
        (6, " ".join(f"word{i % 977}" for i in range(30_000)), "a"),
        (7, "one two", "c"),
        (8, "aaaa " * 200, "a"),
        (None, "a row without a number", "c"),
    ]
    rows = [(*r, 0, "x", 1.5) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot int, row string, score double")
