"""The corpus operators applied to a folder of tables: each query takes a session and the folder.

Tables are ``<name>.parquet`` in the folder: documents (doc_id, text, source),
labels (doc_id, quality), pages (page_id, url) and embeddings (vec_id,
embedding). Every query covers its whole table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.llm import (
    digests,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    simhash,
    url_templates,
    warc,
    wavelet,
)
from pocketyield.plans.storage import write_table
from pocketyield.session import checkpoint_dir, storage_path
from pocketyield.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def with_checkpoints(spark: SparkSession) -> None:
    """Let Spark write checkpoints to the shared folder that the session's settings name."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents")))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a new wavelet index and describe each document as read back from it."""
    path = storage_path(spark, "token_index", uuid.uuid4().hex)
    wavelet.write_token_index(_table(spark, folder, "documents"), path)
    return wavelet.read_token_index(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    with_checkpoints(spark)
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url, by rule or by learned path template."""
    with_checkpoints(spark)
    return url_templates.judge_urls(_table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 200 or more repeated bytes leaves of every document."""
    with_checkpoints(spark)
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds, their digest, and all spans."""
    spans = F.col("personal_data")
    basic = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(personal_data.spans_text(F.filter(spans, lambda s: s["kind"] < len(basic))), 256).alias("base_sha256"),
        personal_data.spans_text(spans).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the third of the labels that is held out to test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality(documents, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints recognise every document after a third of its text was replaced."""
    return digests.compare_with_edits(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix that favours small sources."""
    documents = _table(spark, folder, "documents")
    mixed = mixing.mix(documents, mixing.tempered_weights(documents))
    return mixed.select("doc_id", "source", "block", "slot", "block_start")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new WARC archive, equal payloads once, and describe each page as read back from it."""
    path = storage_path(spark, "archive", uuid.uuid4().hex)
    chunks = write_table(warc.page_chunks(_table(spark, folder, "pages")), f"{path}/chunks")
    warc.write_archive(chunks, f"{path}/warc", dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_payloads(spark, f"{path}/warc")
