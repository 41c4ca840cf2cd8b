"""WARC archives written and read as tables of chunks, so that no step needs a whole payload.

A payload of any size is a run of rows, one per chunk: the record's number, the
chunk's number, at most ``CHUNK_BYTES`` of data, and the size and SHA-1 of the
payload so far. The last chunk's digest is the payload's.

In the archive each chunk is a record of its own: the first one a ``response``,
the others its ``continuation`` segments, as the format provides for records
that are too large. A payload that an archived page already holds becomes a
``revisit``, which names that page instead of repeating the data.

Readers find records by the version that each begins with. Chunks are therefore
also cut wherever a payload itself holds that text, so no record contains it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.operators.joins import lookup_join

CHUNK_BYTES = 1 << 15  # an Arrow batch of 10,000 chunks then stays below 330 MB
VERSION = b"WARC/1.1"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


class _Payload:
    """Size and digest of a payload whose chunks arrive one after another."""

    def __init__(self, record: int) -> None:
        self.record, self.chunk, self.size, self.sha1 = record, 0, 0, hashlib.sha1()

    def add(self, data: memoryview | bytes) -> tuple[int, int, str]:
        self.chunk, self.size = self.chunk + 1, self.size + len(data)
        self.sha1.update(data)
        return self.chunk, self.size, base64.b32encode(self.sha1.digest()).decode()


def _cut_at_versions(data: bytes) -> Iterator[bytes]:
    """The data, cut inside every place that reads like the beginning of a record."""
    start = 0
    while (at := data.find(VERSION, start)) >= 0:
        yield data[start : at + 4]
        start = at + 4
    yield data[start:]


def with_digests(chunks: DataFrame) -> DataFrame:
    """Number the chunks of each record from 1 and add the payload's size and SHA-1 up to each.

    Reads record, data and last (whether the payload ends here), and passes
    other columns on. The chunks of a record must follow one another within a
    partition. Adds chunk, size and digest (base32).
    """
    added = [("chunk", pa.int32()), ("size", pa.int64()), ("digest", pa.string())]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payload = None
        for batch in batches:
            rows, parts, found = [], [], []
            records, last = batch["record"].to_pylist(), batch["last"].to_pylist()
            for row, record in enumerate(records):
                if payload is None or payload.record != record:
                    payload = _Payload(record)
                for part in _cut_at_versions(batch["data"][row].as_py()):
                    rows.append(row)
                    parts.append(part)
                    found.append(payload.add(part))
            ends = [last[row] and (i + 1 == len(rows) or rows[i + 1] != row) for i, row in enumerate(rows)]
            new = {"data": pa.array(parts, pa.binary()), "last": pa.array(ends, pa.bool_())}
            kept = {n: new[n] if n in new else batch[n].take(pa.array(rows, pa.int32())) for n in batch.schema.names}
            values = zip(*found, strict=True) if found else ([], [], [])
            yield pa.record_batch(kept | {n: pa.array(v, k) for (n, k), v in zip(added, values, strict=True)})

    schema = ", ".join(f"`{name}` {kind}" for name, kind in chunks.dtypes)
    return chunks.mapInArrow(digested, f"{schema}, chunk int, size long, digest string")


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of pages as a chunk table: page_id, url, record, data, last, chunk, size, digest.

    Reads page_id, url and html (null: an empty payload, which has one empty
    chunk). ``record`` numbers the rows, repeated ones too. The numbers can
    change when the table is computed again, so store it before using it twice.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.monotonically_increasing_id().alias("record"), payload.alias("_payload"),
    )
    last = F.floor(F.greatest(F.octet_length("_payload") - 1, F.lit(0)) / chunk_bytes).cast("int")
    chunks = records.select("*", last.alias("_last")).select("*", F.explode(F.sequence(F.lit(0), "_last")).alias("_at"))
    data = F.substring("_payload", F.col("_at") * chunk_bytes + 1, F.lit(chunk_bytes))
    return with_digests(
        chunks.select("page_id", "url", "record", data.alias("data"), (F.col("_at") == F.col("_last")).alias("last"))
    )


def first_holders(chunks: DataFrame, least_bytes: int = 0) -> DataFrame:
    """For every record: size and digest of its whole payload, and the page it repeats, if any.

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the largest page_id holds the data (all of them, if repeated rows
    share it) and the others refer to it.
    """
    whole = chunks.where("last").select("record", "page_id", F.col("size").alias("payload_size"), F.col("digest").alias("payload_digest"))
    holders = (
        whole.where(F.col("payload_size") >= least_bytes)
        .groupBy("payload_digest", "payload_size")
        .agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_records"))
        .where((F.col("_records") > 1) & F.col("_holder").isNotNull())
        .drop("_records")
    )
    # One payload can be that of a third of all pages, so the join is salted if it is not a broadcast.
    found = lookup_join(whole, holders, ["payload_digest", "payload_size"], "left", salt_from=["record"])
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("_holder")), F.col("_holder"))
    return found.select("record", "payload_size", "payload_digest", refers_to.alias("refers_to"))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archive(chunks: DataFrame, path: str, date: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write a stored chunk table as WARC files at ``path``, which must not exist yet.

    ``date`` is the capture time for all records, such as 2024-01-01T00:00:00Z.
    """
    holders = first_holders(chunks, least_bytes)
    rows = lookup_join(chunks, holders, ["record"], "inner", skewed_keys=False)
    rows = rows.where(F.col("refers_to").isNull() | (F.col("chunk") == 1))
    first, revisit = F.col("chunk") == 1, F.col("refers_to").isNotNull()
    segmented = ~revisit & ~(first & F.col("last"))
    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    name = lambda chunk: F.concat(F.lit("<urn:record:"), F.col("record"), F.lit(":"), chunk, F.lit(">"))
    # A url must neither end its line nor read like the beginning of a record.
    url = F.replace(F.regexp_replace("url", r"[\r\n]", " "), F.lit("WARC/"), F.lit("WARC%2F"))
    data = F.when(revisit, F.lit("")).when(first, F.concat(F.lit(_HTTP), F.col("data").cast("string"))).otherwise(F.col("data").cast("string"))
    header = F.concat(
        F.lit(VERSION.decode() + "\r\n"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", name(F.col("chunk"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", url),
        _line("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _line("WARC-Profile", F.when(revisit, F.lit(_REVISIT))),
        _line("WARC-Segment-Number", F.when(segmented, F.col("chunk"))),
        _line("WARC-Segment-Origin-ID", F.when(~first, name(F.lit(1)))),
        _line("WARC-Segment-Total-Length", F.when(segmented & F.col("last"), F.col("size") + len(_HTTP))),
        # Fields of our own, which the format allows.
        _line("Page-ID", F.col("page_id")),
        _line("Page-Refers-To", F.col("refers_to")),
        _line("Page-Payload-Length", F.col("payload_size")),
        _line("Content-Length", F.octet_length("_data")),
    )
    records = rows.withColumn("_data", data).select(F.concat(header, F.lit("\r\n"), F.col("_data"), F.lit("\r\n")))
    # The line end that the writer adds completes the two that close a record.
    records.write.option("lineSep", "\r\n").option("compression", compression).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive that ``write_archive`` wrote, one row per chunk.

    Columns: record, chunk, segmented, last, page_id, record_type, refers_to,
    declared_digest, declared_size and data. A record cut short fails the job.
    """
    value, header = F.col("value"), F.col("_header")
    text = lambda name: F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    found = spark.read.option("lineSep", VERSION.decode()).text(path).where(F.octet_length(value) > 0)
    found = found.withColumn("_header", F.substring_index(value, _END, 1))
    size = text("Content-Length").cast("int")
    block = F.substring(value.cast("binary"), F.octet_length(header) + len(_END) + 1, size)
    ids = F.split(F.regexp_extract(header, "WARC-Record-ID: <urn:record:([0-9:]+)>", 1), ":")
    rows = found.select(
        ids[0].cast("long").alias("record"),
        ids[1].cast("int").alias("chunk"),
        text("WARC-Segment-Number").isNotNull().alias("segmented"),
        (text("WARC-Segment-Number").isNull() | text("WARC-Segment-Total-Length").isNotNull()).alias("last"),
        text("Page-ID").cast("long").alias("page_id"),
        text("WARC-Type").alias("record_type"),
        text("Page-Refers-To").cast("long").alias("refers_to"),
        F.regexp_extract(header, "WARC-Payload-Digest: sha1:([A-Z2-7]+)", 1).alias("declared_digest"),
        text("Page-Payload-Length").cast("long").alias("declared_size"),
        F.when(F.octet_length(block) == size, block).otherwise(F.raise_error(F.concat(F.lit("incomplete record: "), header))).alias("_block"),
    )
    data = F.when(F.col("record_type") == "response", F.substring("_block", F.lit(len(_HTTP) + 1), F.octet_length("_block")))
    return rows.withColumn("data", F.coalesce(data, F.col("_block"))).drop("_block")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Sizes and digests are worked out from the stored data and must equal what
    the record declares; a revisit, which has no data, passes on what it declares.
    """
    chunks = read_archive(spark, path)
    whole = lambda rows: with_digests(rows.drop("chunk")).where("last")
    # Only payloads of several chunks have to be brought together again.
    parts = chunks.where("segmented").repartition("record").sortWithinPartitions("record", "chunk")
    found = whole(chunks.where("not segmented")).unionByName(whole(parts))
    revisit = F.col("record_type") == "revisit"
    intact = (F.col("size") == F.col("declared_size")) & (F.col("digest") == F.col("declared_digest"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload of record "), F.col("record")))
    return found.select(
        "page_id",
        F.col("declared_size").alias("payload_bytes"),
        F.when(revisit | intact, F.col("declared_digest")).otherwise(damaged).alias("payload_digest"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "refers_to",
    )
