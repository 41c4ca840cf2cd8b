"""Small helpers for functions that run over Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs with about ``most_bytes`` in a text column; nothing is copied."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // most_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def text_slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts of a string column in runs of about ``most_bytes``; a null text is empty.

    Yields the index of the first text of each run with the run. A single text
    longer than the bound makes a run of its own.
    """
    column = column.cast(pa.large_binary())
    start, held, run = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_py() or b""
        if run and held + len(text) > most_bytes:
            yield start, run
            start, held, run = i, 0, []
        run.append(text)
        held += len(text)
    if run:
        yield start, run


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (with the end appended)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum(sizes)))
