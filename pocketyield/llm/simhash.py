"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

Fingerprints link when they differ in few bits. Golay keys bring every such
pair together in some bucket; there the distances are checked and the links
that hold the bucket's groups together are kept, never all pairs of a group.
Equal fingerprints count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.llm.components import connected_components
from pocketyield.llm.golay import MOST_BITS, fingerprint_keys

SHINGLE_WORDS = 4
SEED = 42
BLOCK = 32_768  # fingerprints of a bucket that are compared at a time


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = SEED) -> bytes:
    """SimHash of a text's word shingles, eight bytes; no words give zero.

    A-Z are lower-cased and words end at ASCII white space. A bit is 1 if it is
    set in over half of the shingles' XXH64 values.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return bytes(8)
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), seed) for run in runs])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes()


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and bits (the same as a signed long) of every document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words, seed) for text in batch["text"]]
            bits = np.frombuffer(b"".join(found), ">i8").astype(np.int64)
            yield pa.record_batch(
                [batch["doc_id"], pa.array([f.hex() for f in found], pa.string()), pa.array(bits)],
                ["doc_id", "fingerprint", "bits"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(digest, "doc_id long, fingerprint string, bits long")


def forest(values: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links, as index pairs, that connect what fingerprints at most ``most_bits`` apart connect.

    Fingerprints are unsigned. Each one reached from another leaves the search, so a group of n
    gives n - 1 links.
    """
    rest, links = np.arange(len(values)), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= most_bits
            if near.any():
                links.append((np.full(int(near.sum()), at), rest[near]))
                reached += rest[near].tolist()
                rest = rest[~near]
    return links


def _links(most_bits: int):
    """Streams buckets, which arrive one after another, and yields the links of each."""

    def linked(key: np.ndarray, bits: np.ndarray, node: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(starts, len(key)))
        source, target = [], []
        pair = starts[sizes == 2]  # most buckets with anything to compare hold two
        near = pair[np.bitwise_count(bits[pair] ^ bits[pair + 1]) <= most_bits]
        source.append(node[near])
        target.append(node[near + 1])
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            own = slice(start, start + size)
            for a, b in forest(bits[own], most_bits):
                source.append(node[own][a])
                target.append(node[own][b])
        yield pa.record_batch([pa.array(np.concatenate(source)), pa.array(np.concatenate(target))], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for batch in batches:
            new = [np.asarray(batch["key"]), np.asarray(batch["bits"]).view(np.uint64), np.asarray(batch["node"])]
            if not len(new[0]):
                continue
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            end = int(np.searchsorted(held[0], held[0][-1]))
            if end:  # the last bucket may go on in the next batch
                yield from linked(*(x[:end] for x in held))
                held = [x[end:] for x in held]
        if len(held[0]):
            yield from linked(*held)

    return run


def near_links(nodes: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links between distinct fingerprints: src and dst, from node and bits.

    Any two fingerprints at most ``most_bits`` (4 or fewer) apart end up
    connected. Buckets of more than ``block`` fingerprints are cut into blocks
    and every two blocks meet in a task of their own.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find up to {MOST_BITS} differing bits, not {most_bits}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, node = np.asarray(batch["bits"]), np.asarray(batch["node"])
            for at in range(0, len(bits), 5000):
                keys, rows = fingerprint_keys(bits[at : at + 5000])
                columns = [keys, bits[at : at + 5000][rows], node[at : at + 5000][rows]]
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "bits", "node"])

    keys = nodes.select("bits", "node").mapInArrow(keyed, "key long, bits long, node long")
    sizes = keys.groupBy("key").count().where(F.col("count") > block)
    large = sizes.select("key", F.ceil(F.col("count") / block).alias("blocks")).checkpoint()
    if not large.isEmpty():
        # Each fingerprint of a large bucket goes to the pairs of blocks that hold its own.
        split = keys.join(large, "key").withColumn("own", F.pmod(F.xxhash64("bits"), F.col("blocks")))
        split = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        meeting = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
        keys = keys.join(large, "key", "left_anti").unionByName(split.select(meeting.alias("key"), "bits", "node"))
    buckets = keys.repartition("key").sortWithinPartitions("key", "bits")
    return buckets.mapInArrow(_links(most_bits), "src long, dst long")


def near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, seed: int = SEED
) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint and component_id.

    component_id is the least doc_id that links lead to, the document itself
    included. Reads doc_id and text; null and empty texts have fingerprint zero
    and link like any other. Repeated rows each return. Rows without a doc_id
    get a fingerprint but belong to no group.
    """
    found = fingerprints(documents, words, seed).checkpoint()
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull()).checkpoint()
    groups = connected_components(near_links(nodes, most_bits))
    groups = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return found.join(groups, "bits", "left").select("doc_id", "fingerprint", component)
