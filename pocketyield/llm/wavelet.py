"""Token storage in wavelet matrices, one per shard of documents.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit, highest
first; each plane moves the ids whose bit is 0 before those whose bit is 1.
The planes take no more room than the ids and still answer, without being
unpacked: the id at a position, how often an id occurs, and where.

``write_token_index`` stores the documents in ascending doc_id order as a
Parquet table, one row per shard, so any storage that Spark writes to can hold
it. Columns of a shard:

- part, shard: its place in the order; part_start: ids in the part before it
- doc_ids, sizes: the documents, and the number of ids of each
- planes: the bit-planes, eight positions to a byte, lowest bit first
- zeros: how many ids have a 0 in each plane
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.llm.tokens import default_vocabulary, encoder

END_ID = 2
SHARD_TOKENS = 1 << 20
_BLOCK = 64  # bytes of a plane between two stored ranks
_SHARD = (
    "part int, shard int, part_start long, doc_ids array<long>, sizes array<long>, "
    "planes array<binary>, zeros array<long>"
)


class WaveletMatrix:
    """Access, rank and select over a sequence of unsigned ids."""

    def __init__(self, size: int, planes: list[bytes], zeros: list[int]) -> None:
        self.size, self.zeros = size, list(zeros)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ranks: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the matrix of ``ids``."""
        bits = max(1, int(ids.max(initial=0)).bit_length())
        rest, planes, zeros = ids.astype(np.uint16 if bits <= 16 else np.uint32), [], []
        for level in reversed(range(bits)):
            ones = (rest >> level) & 1 == 1
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low = rest[~ones]
            zeros.append(len(low))
            rest = np.concatenate((low, rest[ones]))
        return cls(len(ids), planes, zeros)

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        plane, ranks = self.planes[level], self._ranks[level]
        if ranks is None:
            counts = np.add.reduceat(np.bitwise_count(plane).astype(np.int64), np.arange(0, len(plane), _BLOCK))
            ranks = self._ranks[level] = np.concatenate(([0], np.cumsum(counts)))
        byte, bit = divmod(end, 8)
        block = byte // _BLOCK
        ones = int(ranks[block]) + int(np.bitwise_count(plane[block * _BLOCK : byte]).sum(dtype=np.int64))
        return ones + (int(plane[byte]) & ((1 << bit) - 1)).bit_count() if bit else ones

    def _step(self, level: int, position: int, one: bool) -> int:
        """Where a position of one plane continues in the next, among the ids with this bit."""
        ones = self._ones(level, position)
        return self.zeros[level] + ones if one else position - ones

    def access(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for level, plane in enumerate(self.planes):
            one = bool(plane[position >> 3] >> (position & 7) & 1)
            found = found << 1 | one
            position = self._step(level, position, one)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie behind the last plane."""
        if token >> len(self.planes) or not self.size:
            return 0, 0
        low, high = 0, end
        for level in range(len(self.planes)):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            low, high = self._step(level, low, one), self._step(level, high, one)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end`` (everywhere by default)."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of an id, counted from 0."""
        low, high = self._range(token, self.size)
        if not 0 <= k < high - low:
            raise IndexError(f"id {token} occurs {high - low} times")
        position = low + k
        for level in reversed(range(len(self.planes))):
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            wanted = position - self.zeros[level] if one else position
            low, high = 0, self.size - 1  # the least position with wanted + 1 such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            position = low
        return position

    def find(self, token: int) -> np.ndarray:
        """All positions of an id, in their order."""
        low, high = self._range(token, self.size)
        places = np.arange(low, high)
        if len(places):
            for level in reversed(range(len(self.planes))):
                one = token >> (len(self.planes) - 1 - level) & 1
                bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little")
                places = np.flatnonzero(bits == one)[places - self.zeros[level] * one]
        return places

    def to_array(self) -> np.ndarray:
        """All ids in their order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            before = np.empty(self.size, kind)
            before[~ones] = ids[: self.zeros[level]]
            before[ones] = ids[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            ids = before
        return ids


def write_token_index(
    documents: DataFrame,
    path: str,
    vocabulary: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode doc_id and text (null: empty) and store the ids at ``path``, which must not exist yet.

    Each document's ids end with ``end_id``. Rows without a doc_id come first;
    rows that share one are stored one after another. A shard holds whole
    documents and closes at ``shard_tokens`` ids.
    """
    file = vocabulary or default_vocabulary()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(file).encode, TaskContext.get().partitionId()
        held, docs, sizes, done, shard = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            matrix = WaveletMatrix.of(ids)
            values = [part, shard, done, docs, sizes, [p.tobytes() for p in matrix.planes], matrix.zeros]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = ["part", "shard", "part_start", "doc_ids", "sizes", "planes", "zeros"]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            ids, starts = encode(batch["text"])
            ids, starts = np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
            doc_ids, at = batch["doc_id"].to_pylist(), 0
            while at < len(doc_ids):
                room = shard_tokens - sum(sizes)
                to = max(at + 1, int(np.searchsorted(starts, starts[at] + room, "right")) - 1)
                held.append(ids[starts[at] : starts[to]])
                docs += doc_ids[at:to]
                sizes += np.diff(starts[at : to + 1]).tolist()
                at = to
                if at < len(doc_ids) or sum(sizes) >= shard_tokens:
                    yield row()
                    done, shard = done + sum(sizes), shard + 1
                    held, docs, sizes = [], [], []
        if docs:
            yield row()

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(shards, _SHARD).write.option("compression", "zstd").parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an index, decoded: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before. The crc is that of the
    ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    # One row per part of the index, of which there are as many as there were tasks.
    parts = stored.groupBy("part").agg(F.max(F.col("part_start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)))
    before, starts = 0, {}
    for part, size in sorted(parts.collect()):
        starts[part] = before
        before += size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                row = {name: batch[name][shard] for name in batch.schema.names}
                sizes = np.array(row["sizes"].as_py(), np.int64)
                planes = [p.as_py() for p in row["planes"]]
                ids = WaveletMatrix(int(sizes.sum()), planes, row["zeros"].as_py()).to_array().astype("<u4")
                ends = np.cumsum(sizes)
                data, begin = memoryview(ids).cast("B"), ends - sizes
                yield pa.record_batch(
                    {
                        "doc_id": row["doc_ids"].values,
                        "start": pa.array(begin + row["part_start"].as_py() + starts[row["part"].as_py()]),
                        "n_tokens": pa.array(sizes),
                        "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin, ends, strict=True)], pa.int64()),
                    }
                )

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _stored_matrix(row: dict[str, pa.Scalar]) -> WaveletMatrix:
    """The matrix of a shard as it is stored, not unpacked."""
    return WaveletMatrix(sum(row["sizes"].as_py()), [p.as_py() for p in row["planes"]], row["zeros"].as_py())


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of the given ids occurs in an index: token, occurrences (0 for absent ids)."""
    wanted = sorted(set(tokens))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                matrix = _stored_matrix({name: batch[name][shard] for name in batch.schema.names})
                found = [matrix.rank(token) for token in wanted]
                yield pa.record_batch({"token": pa.array(wanted, pa.int64()), "occurrences": pa.array(found, pa.int64())})

    shards = spark.read.parquet(path).select("sizes", "planes", "zeros")
    asked = spark.createDataFrame([(token, 0) for token in wanted], "token long, occurrences long")
    found = shards.mapInArrow(counts, asked.schema).unionByName(asked)
    return found.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Where the given ids occur in an index: token, doc_id, position in the document (from 0).

    Only shards that hold an id unpack their planes for it.
    """
    wanted = sorted(set(tokens))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                row = {name: batch[name][shard] for name in batch.schema.names}
                matrix, ends = _stored_matrix(row), np.cumsum(row["sizes"].as_py())
                for token in wanted:
                    at = matrix.find(token)
                    document = np.searchsorted(ends, at, "right")
                    begin = np.concatenate(([0], ends))[document]
                    columns = [pa.array(np.full(len(at), token)), row["doc_ids"].values.take(pa.array(document)), pa.array(at - begin)]
                    yield pa.record_batch(columns, ["token", "doc_id", "position"])

    shards = spark.read.parquet(path).select("doc_ids", "sizes", "planes", "zeros")
    return shards.mapInArrow(places, "token long, doc_id long, position long")
