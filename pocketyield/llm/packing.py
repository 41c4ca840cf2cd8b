"""Packing tokenized documents into sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens, and each partition
places its pieces by bounded-space online best fit: a fixed number of
sequences stay open, a bitset holds which amounts of free space occur among
them, a piece goes where it leaves the least room, and when too many are open
the fullest closes. A piece is placed once and for all when it arrives, so the
rows stream through and memory holds only the open sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.llm.arrow import batch_slices
from pocketyield.llm.tokens import default_vocabulary, encoder

CAPACITY = 2048
OPEN_SEQUENCES = 8192
STRETCH = 256  # sequences' worth of tokens within which ordered pieces may change places
END_ID = 0
TEXT_BYTES = 4 << 20  # of text that becomes tokens at a time


class OpenSequences:
    """The open sequences of one partition, keyed by their free space."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.spaces = 0  # bit k is set if some open sequence has k tokens free
        self.with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.with_space[space]
        sequence = found.pop()
        if not found:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.with_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space

    def renumber(self, first: int, numbers: np.ndarray) -> None:
        """Give the sequences from ``first`` on new numbers, and close all older ones."""
        self.with_space = [[int(numbers[s - first]) for s in found if s >= first] for found in self.with_space]
        self.spaces = sum(1 << space for space, found in enumerate(self.with_space) if found)
        self.open = sum(map(len, self.with_space))


def _piece_schema(with_ids: bool) -> str:
    return "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids


def _cut(
    batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents in some batches of doc_id and text, a bounded amount of text at a time."""
    encode = encoder(vocabulary).encode
    for batch in (part for whole in batches for part in batch_slices(whole, "text", TEXT_BYTES)):
        ids, starts = encode(batch["text"])
        # Put the end id behind every document's ids.
        ids, starts = np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
        count = -(-np.diff(starts) // capacity)
        document = np.repeat(np.arange(len(count)), count)
        piece = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
        begin = starts[document] + piece * capacity
        end = np.minimum(begin + capacity, starts[document + 1])
        data = memoryview(ids.astype("<u4")).cast("B")
        columns = {
            "doc_id": batch["doc_id"].take(pa.array(document)),
            "piece": pa.array(piece, pa.int32()),
            "start": pa.array(piece * capacity, pa.int64()),
            "length": pa.array(end - begin, pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin, end, strict=True)], pa.int64()),
        }
        if with_ids:
            bounds = pa.array(np.append(begin, len(ids)), pa.int32())
            columns["ids"] = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32)))
        yield pa.record_batch(columns)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def token_pieces(
    documents: DataFrame,
    vocabulary: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Token ids of every document, each ended by ``end_id``, in pieces of at most ``capacity``.

    Reads doc_id and text (null: empty, which leaves the end id alone). Returns
    doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.
    Repeated rows are separate documents; no rows give no pieces.
    """
    path = vocabulary or default_vocabulary()
    cut = lambda batches: _cut(batches, path, capacity, end_id, with_ids)
    return _texts(documents).mapInArrow(cut, _piece_schema(with_ids))


def pack(pieces: DataFrame, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Place pieces into sequences: adds sequence_id and offset to the rows of ``token_pieces``.

    Pieces are dealt out by a hash, so every partition sees the same mix of
    lengths, and arrive in a fixed order: a task that runs again after a lost
    executor makes the same sequences. Each length must be 1 to ``capacity``.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            # Long pieces first: the short ones then fill the room they leave.
            lengths = np.asarray(batch["length"])
            found = np.empty((len(lengths), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                found[i] = sequences.place(int(lengths[i]))
            ids, offsets = found.T
            columns = [*batch.columns, pa.array(ids + first), pa.array(offsets)]
            yield pa.record_batch(columns, [*batch.schema.names, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.withColumn("_order", order).repartition("_order")
    dealt = dealt.sortWithinPartitions("_order", "doc_id", "piece").drop("_order")
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def _place_in_order(batches: Iterator[pa.RecordBatch], capacity: int, stretch: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their places, in sequences numbered by where the piece that began each one stands."""
    sequences, first = OpenSequences(capacity, stretch * 4), TaskContext.get().partitionId() << 40
    for batch in batches:
        lengths = np.asarray(batch["length"])
        ends = np.cumsum(lengths)
        # Stretches of about equal length, so that none is a short remainder.
        group = (ends - lengths) * -(-ends[-1] // (stretch * capacity)) // ends[-1]
        found = np.empty((len(lengths), 2), np.int64)
        for rows in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(group)) + 1):
            begun, openers = sequences.made, []
            for i in rows[np.argsort(-lengths[rows], kind="stable")].tolist():
                made = sequences.made
                found[i] = sequences.place(int(lengths[i]))
                if sequences.made > made:
                    openers.append(i)
            numbers = begun + np.argsort(np.argsort(openers))
            new = rows[found[rows, 0] >= begun]
            found[new, 0] = numbers[found[new, 0] - begun]
            sequences.renumber(begun, numbers)
        ids, offsets = found.T
        columns = [*batch.columns, pa.array(ids + first), pa.array(offsets)]
        yield pa.record_batch(columns, [*batch.schema.names, "sequence_id", "offset"])


def pack_in_order(
    documents: DataFrame,
    vocabulary: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    stretch: int = STRETCH,
) -> DataFrame:
    """Documents' pieces with their ids and places, in sequences whose numbers follow the order of the rows.

    Takes what ``token_pieces`` takes and returns what ``pack`` returns of it.
    Rows stay in their partitions. Their texts become tokens and are placed a
    few stretches at a time, in one pass, into sequences begun in the same
    stretch or the one before.
    """
    path = vocabulary or default_vocabulary()
    packed = lambda batches: _place_in_order(_cut(batches, path, capacity, end_id, True), capacity, stretch)
    return _texts(documents).mapInArrow(packed, f"{_piece_schema(True)}, sequence_id long, offset long")
