"""Removing passages that occur more than once, by prefix-free parsing.

A string counts as repeated if it has ``LENGTH`` bytes and starts at more than
one place in all documents; every byte that such a string covers goes.

1. Rolling hashes choose triggers: of the 64-byte strings inside each window
   of ``LENGTH`` bytes, the one with the least hash. The stretch of windows that
   share a trigger is a phrase; equal windows lie in phrases with equal
   triggers, wherever they occur. No phrase is longer than two windows.
2. The dictionary holds the distinct phrases of each trigger. A phrase that
   occurs twice is repeated as a whole, which settles most of a repetitive
   corpus without looking at its text again.
3. Where a trigger has several distinct phrases, a suffix array of these shows
   which of their windows agree. Together with how the documents are parsed
   into phrases this gives the repeats of the whole corpus.

Every trigger's phrases are in one place, so the parts of the dictionary are
sorted on their own and no part grows with the corpus as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.llm.arrow import joined, text_slices
from pocketyield.llm.minima import gram_hashes, minimum_places, mixed

LENGTH = 200
_TRIGGER = 6  # doublings: triggers are 64 bytes long
_RUN_BYTES = 1 << 18
_SORT_BYTES = 1 << 21  # of phrases that are sorted at a time


def phrases(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The phrases of some texts: text index, first and last window start in the text, trigger hash, whole hash."""
    data, bounds = joined(texts)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = mixed(gram_hashes(data, _TRIGGER))
    places = minimum_places(grams >> np.uint64(24), length - (1 << _TRIGGER) + 1)[: len(data) - length + 1]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(places)]
    inside = np.arange(len(places)) + length <= bounds[text + 1]
    starts = np.flatnonzero(inside & np.concatenate(([True], (places[1:] != places[:-1]) | (text[1:] != text[:-1]))))
    ends = np.flatnonzero(inside & np.concatenate(((places[1:] != places[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], [True])))
    view = memoryview(data)
    whole = [xxhash.xxh3_64_intdigest(view[a : b + length]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    text = text[starts]
    return text, starts - bounds[text], ends - bounds[text], grams[places[starts]].view(np.int64), np.array(whole, np.uint64).view(np.int64)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of the keys, and which keys occur more than once."""
    order = np.argsort(keys)
    found = keys[order]
    new = np.concatenate(([True], found[1:] != found[:-1]))
    ranks, again = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    ranks[order] = np.cumsum(new) - 1
    again[order] = ~(new & np.append(new[1:], True))
    return ranks, again


def repeated_windows(texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """Which positions of some phrases, taken together, start a window that also starts elsewhere in them.

    A suffix array by prefix doubling, stopped at ``length`` bytes. A suffix
    whose beginning is already unique leaves it, since only repeats matter.
    """
    data, bounds = joined(texts)
    words = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    known = 1
    while known < min(8, length):  # the first ranks compare up to eight bytes at once
        words, known = words << np.uint64(8 * known) | np.roll(words, -known), 2 * known
    ranks, again = _ranks(words[: len(data)])
    while known < length:
        step = min(known, length - known)
        active = np.flatnonzero(again[: len(data) - step] & again[step:])
        again = np.zeros(len(data), bool)
        if not len(active):
            return again
        found, twice = _ranks(ranks[active] * len(data) + ranks[active + step])
        again[active] = twice
        ranks = np.zeros(len(data), np.int64)
        ranks[active] = found
        known += step
    # Windows that run past their phrase are not windows of a document.
    whole = np.arange(len(data)) + length <= np.repeat(bounds[1:], np.diff(bounds))
    return _ranks(np.where(whole, ranks, -1 - np.arange(len(data))))[1] & again & whole


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns.values()], list(columns))


_PHRASES = "trigger long, whole long, row long, first long, last long, settled boolean"
_REPEATED, _ALONE, _COPY = 0, 1, 2


def _settled(trigger: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Phrases that occur at least twice before in the same texts.

    They are repeated whatever the rest of the corpus holds, and the first two
    stand for them where phrases meet by trigger, so that a phrase found
    everywhere doesn't fill one task.
    """
    order = np.lexsort((whole, trigger))
    trigger, whole = trigger[order], whole[order]
    settled = np.zeros(len(order), bool)
    settled[order[2:]] = (trigger[2:] == trigger[:-2]) & (whole[2:] == whole[:-2])
    return settled


def _by_trigger(parsed: DataFrame) -> DataFrame:
    """Phrases in the order that ``_sort_out`` takes, with settled ones dealt out evenly."""
    place = F.when(F.col("settled"), F.xxhash64("row", "first")).otherwise(F.col("trigger"))
    return parsed.repartition(place).sortWithinPartitions("trigger", "whole", "row", "first")


def _parse(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch["row"])
            for at, texts in text_slices(batch["text"], _RUN_BYTES):
                text, first, last, trigger, whole = phrases(texts, length)
                if len(text):
                    settled = _settled(trigger, whole)
                    yield _batch(trigger=trigger, whole=whole, row=rows[at:][text], first=first, last=last, settled=settled)

    return run


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeated phrases from those that a trigger's other phrases must be compared with.

    Phrases arrive by trigger and whole hash. Every occurrence of a repeated
    phrase returns as such, and the last one once more as a copy to compare
    with if the trigger has other phrases; so does a phrase that stands alone.
    Only a row at each end of a batch is kept, however common a phrase is.
    """
    names = ("trigger", "whole", "row", "first", "last")
    held, other_before, before = None, False, None

    def settle(rows: list[np.ndarray], following: tuple | None) -> Iterator[pa.RecordBatch]:
        nonlocal other_before, before
        trigger, whole = rows[0], rows[1]
        same_trigger = np.append(trigger[1:] == trigger[:-1], following is not None and following[0] == trigger[-1])
        same = same_trigger & np.append(whole[1:] == whole[:-1], following is not None and following[1] == whole[-1])
        first_trigger = before is not None and before[0] == trigger[0]
        first_same = first_trigger and before[1] == whole[0]
        after_same = np.concatenate(([first_same], same[:-1]))
        # Whether the trigger had another phrase before this one, known where a phrase begins.
        begins = np.flatnonzero(~after_same)
        earlier = np.concatenate(([first_trigger], same_trigger[:-1]))
        known = np.full(len(trigger), other_before)
        if len(begins):
            place = np.searchsorted(begins, np.arange(len(trigger)), "right") - 1
            known = np.where(place >= 0, earlier[begins[np.maximum(place, 0)]], other_before)
        repeated = same | after_same
        compare = ~same & (known | same_trigger)
        for chosen, kind in ((repeated, _REPEATED), (compare & ~repeated, _ALONE), (compare & repeated, _COPY)):
            if chosen.any():
                columns = {n: r[chosen] for n, r in zip(names, rows, strict=True) if n != "whole"}
                yield _batch(**columns, kind=np.full(int(chosen.sum()), kind))
        other_before, before = bool(known[-1]), (trigger[-1], whole[-1])

    for batch in batches:
        rows = [np.asarray(batch[n]) for n in names]
        settled = batch["settled"].to_numpy(zero_copy_only=False)
        if settled.any():
            columns = {n: r[settled] for n, r in zip(names, rows, strict=True) if n != "whole"}
            yield _batch(**columns, kind=np.full(int(settled.sum()), _REPEATED))
            rows = [r[~settled] for r in rows]
        if len(rows[0]):
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)]
            if len(rows[0]) > 1:
                yield from settle([r[:-1] for r in rows], (rows[0][-1], rows[1][-1]))
            held = [r[-1:] for r in rows]
    if held is not None:
        yield from settle(held, None)


def _compare(length: int):
    """Suffix-sort the phrases of whole triggers, some megabytes at a time."""

    def repeats(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        again = repeated_windows([h[4] for h in held], length)
        # Repeated phrases are only there to be compared with.
        sizes = np.fromiter((len(h[4]) for h in held), np.int64, len(held))
        phrase = np.repeat(np.arange(len(held)), sizes)
        alone = np.fromiter((h[3] == _ALONE for h in held), bool, len(held))
        at = np.flatnonzero(again & alone[phrase])
        if len(at):
            start = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (phrase[at[1:]] != phrase[at[:-1]]))))
            end = np.append(start[1:], len(at)) - 1
            own = phrase[at[start]]
            row, first = (np.array([h[i] for h in held], np.int64)[own] for i in (1, 2))
            offset = first - (np.cumsum(sizes) - sizes)[own]
            yield _batch(row=row, first=at[start] + offset, last=at[end] + offset)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for phrase in zip(*(batch[n].to_pylist() for n in ("trigger", "row", "first", "kind", "bytes")), strict=True):
                if size >= _SORT_BYTES and phrase[0] != held[-1][0]:
                    yield from repeats(held)
                    held, size = [], 0
                held.append(phrase)
                size += len(phrase[4])
        if held:
            yield from repeats(held)

    return run


def repeated_passages(rows: DataFrame, length: int = LENGTH, most_phrases: int = 5000) -> DataFrame:
    """Runs of repeated windows: row, first and last window start in the text's bytes.

    ``rows`` has row (long), doc_id and text. Triggers with more than
    ``most_phrases`` phrases to compare are too many for one sort; their
    windows are then dealt out one by one, by their own hashes.
    """
    parsed = rows.select("row", "text").mapInArrow(_parse(length), _PHRASES)
    kinds = "trigger long, row long, first long, last long, kind long"
    sorted_out = _by_trigger(parsed).mapInArrow(_sort_out, kinds).checkpoint()
    repeated = sorted_out.where(F.col("kind") == _REPEATED).select("row", "first", "last")
    compared = sorted_out.where(F.col("kind") != _REPEATED)
    common = compared.groupBy("trigger").count().where(F.col("count") > most_phrases).select("trigger", F.lit(True).alias("common"))
    compared = compared.join(common, "trigger", "left")
    wanted = compared.groupBy("row").agg(F.collect_list(F.struct("trigger", "first", "last", "kind", "common")).alias("phrases"))

    def fetch(common_ones: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for row, text, chosen in zip(batch["row"].to_pylist(), batch["text"], batch["phrases"].to_pylist(), strict=True):
                    data = (text.as_py() or "").encode()
                    for p in chosen:
                        if bool(p["common"]) != common_ones:
                            continue
                        if not common_ones:
                            found.append((p["trigger"], row, p["first"], p["kind"], data[p["first"] : p["last"] + length]))
                            continue
                        for at in range(p["first"], p["last"] + 1):
                            digest = xxhash.xxh3_128_digest(data[at : at + length])
                            high, low = np.frombuffer(digest, np.int64).tolist()
                            found.append((high, low, row, at, at, False))
                if found:
                    names = ["trigger", "whole", "row", "first", "last", "settled"] if common_ones else ["trigger", "row", "first", "kind", "bytes"]
                    yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], names)

        return run

    texts = rows.join(wanted, "row").select("row", "text", "phrases")
    phrase_bytes = texts.mapInArrow(fetch(False), "trigger long, row long, first long, kind long, bytes binary")
    by_trigger = phrase_bytes.repartition("trigger").sortWithinPartitions("trigger")
    partly = by_trigger.mapInArrow(_compare(length), "row long, first long, last long")
    found = repeated.unionByName(partly)
    if not common.isEmpty():
        windows = texts.where(F.exists("phrases", lambda p: p["common"])).mapInArrow(fetch(True), _PHRASES)
        windows = _by_trigger(windows).mapInArrow(_sort_out, kinds)
        found = found.unionByName(windows.where(F.col("kind") == _REPEATED).select("row", "first", "last"))
    return found


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without its repeated passages: doc_id, n_bytes, kept (bytes) and spans (start and end, in bytes).

    Reads doc_id and text; a null text is empty, and a text shorter than
    ``length`` stays whole. Rows that repeat a document repeat all its passages.
    Kept bytes may begin or end inside a character, since passages are bytes.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    found = repeated_passages(rows, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["found"].to_pylist(), strict=True):
                data, spans = text.as_py().encode(), []
                for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], last + length)
                    else:
                        spans.append({"start": first, "end": last + length})
                edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
                out.append((doc_id, len(data), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), spans))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "kept", "spans"])

    whole = rows.join(found, "row", "left").select("doc_id", "text", "found")
    return whole.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
