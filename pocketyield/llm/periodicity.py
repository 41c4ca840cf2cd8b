"""Finding stretches of words that repeat with a period, by internal pattern matching.

A run is a stretch of at least ``LEAST_WORDS`` words in which words a period
apart are equal, for at least ``LEAST_PERIODS`` periods, and which no
neighbouring word extends.

1. Blocks of words of a few dyadic lengths are laid over each text. A run holds
   a block no shorter than its period, and that block again one period later.
2. The suffix array has all occurrences of a block in one range. A wavelet
   matrix over the array finds the first one behind the block. In a run, the
   occurrences form a progression, so this distance is the candidate period.
3. Each candidate is extended to both sides by comparing longer and longer
   equal stretches. What is long enough is a run, and its period the smallest.

Words are told apart by text, so nothing matches across texts. A text takes
about 200 bytes of memory per word that can be part of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.llm.arrow import joined, text_slices
from pocketyield.llm.minima import gram_hashes

LEAST_WORDS, LEAST_PERIODS = 24, 3
TEXT_BYTES = 2 << 20  # of text that is searched at a time
_BLOCK = 8  # words in the shortest block
_RUNS = "array<struct<start:long,length:long,period:long>>"


class SuffixOrder:
    """The suffixes of a sequence in order, and for each power of two names that tell its stretches apart."""

    def __init__(self, values: np.ndarray, longest: int) -> None:
        # One place behind the end, with a name below all others, stands for every place outside.
        self.size = len(values)
        self.names = [np.append(np.unique(values, return_inverse=True)[1] + 1, 0).astype(np.int64)]
        while 1 << (len(self.names) - 1) < longest:
            names, step = self.names[-1], 1 << (len(self.names) - 1)
            pairs = names[:-1] * (self.size + 2) + names[np.minimum(np.arange(self.size) + step, self.size)]
            self.names.append(np.append(np.unique(pairs, return_inverse=True)[1] + 1, 0))
        self.suffixes = np.argsort(self.names[-1][:-1], kind="stable")
        self.place = np.empty(self.size, np.int64)
        self.place[self.suffixes] = np.arange(self.size)

    def ranges(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the order, the range of suffixes that share its first ``length`` values."""
        level = length.bit_length() - 1
        names = self.names[level]
        shift = names[np.minimum(self.suffixes + length - (1 << level), self.size)]
        names = names[self.suffixes]
        first = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (shift[1:] != shift[:-1]))))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, self.size)))
        return first[group], np.append(first, self.size)[group + 1]

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values agree from places ``a`` and ``b`` (which is behind ``a``) on."""
        start = a
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            step = (names[a] == names[np.minimum(b, self.size)]) * (1 << level)
            a, b = a + step, b + step
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values agree right before places ``a`` and ``b``."""
        start = a
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            step = ((a >= size) & (names[np.maximum(a - size, 0)] == names[np.maximum(b - size, 0)])) * size
            a, b = a - step, b - step
        return start - a


class RangeSuccessor:
    """A wavelet matrix that finds the least value above a bound in many ranges of a sequence at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.zeros, self.levels = [], len(values).bit_length()
        for level in reversed(range(self.levels)):
            ones = (values >> level) & 1 == 1
            self.zeros.append(np.concatenate(([0], np.cumsum(~ones))))
            values = np.concatenate((values[~ones], values[ones]))

    def _step(self, depth: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Where ranges begin and end among the zeros of a plane, and how many zeros it has."""
        zeros = self.zeros[depth]
        return zeros[low], zeros[high], int(zeros[-1])

    def above(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value above each bound in positions ``low`` to ``high`` (exclusive); -1 if there is none."""
        start, end, limit = low, high, bound + 1
        rank = np.zeros_like(low)
        for depth in range(self.levels):
            a, b, zeros = self._step(depth, start, end)
            one = (limit >> (self.levels - 1 - depth)) & 1 == 1
            rank += one * (b - a)
            start, end = np.where(one, zeros + start - a, a), np.where(one, zeros + end - b, b)
        found, none = np.zeros_like(low), rank >= high - low
        rank = np.where(none, 0, rank)
        for depth in range(self.levels):
            a, b, zeros = self._step(depth, low, high)
            one = rank >= b - a
            rank -= one * (b - a)
            found = found << 1 | one
            low, high = np.where(one, zeros + low - a, a), np.where(one, zeros + high - b, b)
        return np.where(none, -1, found)


def _block_steps(longest: int) -> Iterator[tuple[int, int]]:
    """Block lengths, and the distances at which blocks are laid out.

    A run of period q has 2q words (at least 16) in which a block can begin so
    that its repetition lies in the run too. A block serves the periods from
    two thirds or three quarters of its length up to its length; each distance
    leaves room for a whole block among those words.
    """
    yield _BLOCK, _BLOCK
    size = _BLOCK
    while LEAST_PERIODS * size < longest:
        yield size * 3 // 2, size // 2
        yield size * 2, size
        size *= 2


def find_runs(values: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence, as rows of start, length and period in this order.

    ``longest`` bounds the length of a run; texts in one sequence must not share values.
    """
    if len(values) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    order = SuffixOrder(values, longest)
    successor, found = RangeSuccessor(order.suffixes), []
    for length, step in _block_steps(longest):
        low, high = order.ranges(length)
        blocks = np.arange(0, len(values) - length + 1, step)
        place = order.place[blocks]
        again = high[place] - low[place] > 1
        blocks, place = blocks[again], place[again]
        period = successor.above(low[place], high[place], blocks) - blocks
        near = (period > 0) & (period <= length)
        blocks, period = blocks[near], period[near]
        start = blocks - order.common_before(blocks, blocks + period)
        size = blocks - start + period + order.common_after(blocks, blocks + period)
        runs = np.stack((start, size, period), axis=1)
        found.append(runs[size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def split_words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, between spaces and ASCII line marks, and where each text's words start."""
    data, bounds = joined(texts)
    letters = (data != 32) & ((data < 9) | (data > 13))
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    begins[first] = letters[first]
    starts = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(letters)[starts] - 1, np.count_nonzero(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[letters]))
    return words, np.searchsorted(starts, bounds)


def runs_of_texts(words: pa.StringArray, bounds: np.ndarray) -> np.ndarray:
    """The runs in some texts, as rows of start, length and period; starts count the words of all texts."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    coded = words.dictionary_encode()
    values = text * len(coded.dictionary) + np.asarray(coded.indices)
    # A text with a run has some short block twice; the others need no suffix array.
    blocks = gram_hashes(values, _BLOCK.bit_length() - 1)
    order = np.argsort(blocks)
    twice = order[1:][blocks[order[1:]] == blocks[order[:-1]]]
    sizes = np.diff(bounds) * np.isin(np.arange(len(bounds) - 1), text[twice])
    kept = np.flatnonzero((sizes >= LEAST_WORDS)[text]) if len(text) else text
    runs = find_runs(values[kept], int(sizes.max(initial=0)))
    runs[:, 0] = kept[runs[:, 0]]
    return runs


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text, and the text with one period of each left.

    Reads doc_id and text (null: empty; no runs). Returns, for every row,
    doc_id; runs by start and then period, with starts counted in words from 0;
    and collapsed, the words outside all repetitions joined by single spaces. A
    word is a repetition if it lies behind the first period of any run.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"], TEXT_BYTES):
                words, bounds = split_words(texts)
                runs = runs_of_texts(words, bounds)
                start, size, period = runs.T
                # Count at each word the runs that repeat it.
                repeats = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + size, minlength=len(words) + 1)
                kept = np.cumsum(repeats)[:-1] == 0
                ends = np.concatenate(([0], np.cumsum(kept)))[bounds].astype(np.int32)
                lines = pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept)))
                text = np.searchsorted(bounds, start, "right") - 1
                fields = [pa.array(column) for column in (start - bounds[text], size, period)]
                of_text = pa.array(np.searchsorted(text, np.arange(len(bounds))), pa.int32())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row, len(texts)),
                        "runs": pa.ListArray.from_arrays(of_text, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                        "collapsed": pc.binary_join(lines, " "),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(searched, f"doc_id long, runs {_RUNS}, collapsed string")
