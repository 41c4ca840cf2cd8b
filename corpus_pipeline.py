"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents again; the source mix adds their
place in the order, and the last stage returns their tokens, packed in it. ``run`` writes every stage's result as Parquet and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.llm import mixing, packing, personal_data, quality, simhash
from pocketyield.session import checkpoint_dir, storage_path
from pocketyield.sources.tables import table_path

# Documents below this score go. At 0.5 as many would go as are labelled bad; a lower bound spares good ones.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the table ``labels``."""
    model = quality.train_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the least doc_id, and all without a doc_id."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    groups = simhash.near_duplicates(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add slot and block_start, by which the documents keep to the sources' target weights when ordered."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).drop("block")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a sequence of at most 2048 tokens.

    By sequence_id, the sequences follow the documents' slots, so any stretch of them keeps to the target weights.
    """
    # Ordered before the texts become tokens: ranges need a second look at the rows, and texts are cheap to read again.
    order = ["slot", "block_start", "doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return packing.pack_in_order(ordered)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", redacted_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = storage_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
