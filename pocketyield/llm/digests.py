"""Fingerprints of documents from their improbable features.

A feature is a run of 64 bytes. Its rank is how rare its entropy is among all
runs of the corpus; where a run keeps the lowest rank over many neighbouring
positions it is selected, so equal passages select equal features. Short texts
have few such positions or none, so runs of 8 bytes stand in for them. Selected
features go into Bloom filters, chained so that none gets too full, and two
fingerprints are compared by the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.llm.arrow import joined, text_slices
from pocketyield.llm.minima import gram_hashes, minimum_places, mixed

FEATURE = 64  # bytes
LEVELS = 1000  # of entropy
NEIGHBOURS = 64  # positions among which a feature must be the rarest
LEAST_POPULAR = 16  # of the NEIGHBOURS-wide windows
SHORT_TEXT = 2 * (FEATURE + NEIGHBOURS)  # bytes below which a text gets short runs as well
SHORT_RUNS = 128  # at most, the ones with the lowest hashes
FILTER_BITS = 2048
FILTER_FEATURES = 160
_HASHES = 5
_RUN_BYTES = 1 << 18


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the FEATURE bytes from each position, from 0 to LEVELS."""
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for step in range(1, FEATURE):  # how often a byte occurs in the run that it begins or ends
        same = (data[step:] == data[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    counts = np.arange(FEATURE + 1)
    term = np.round(counts * np.log2(np.maximum(counts, 1)) * 2**20).astype(np.int64)
    leaves = (term[1:] - term[:-1])[ahead[:-FEATURE] - 1]
    enters = (term[1:] - term[:-1])[behind[FEATURE:] - 1]
    first = term[np.bincount(data[:FEATURE], minlength=256)].sum()
    order = np.concatenate(([first], first + np.cumsum(enters - leaves)))
    most = FEATURE * int(np.log2(FEATURE)) * 2**20
    return (most - order) * LEVELS // most


def rarity(documents: DataFrame) -> np.ndarray:
    """Rank of every entropy level by how few runs of all documents have it; equal counts by level."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch["text"], _RUN_BYTES):
                data, bounds = joined(texts)
                if len(data) >= FEATURE:
                    whole = np.arange(len(data) - FEATURE + 1) + FEATURE <= np.repeat(bounds[1:], np.diff(bounds))[: len(data) - FEATURE + 1]
                    total += np.bincount(entropy_levels(data)[whole], minlength=LEVELS + 1)
        yield pa.record_batch([pa.array(np.arange(LEVELS + 1)), pa.array(total)], ["level", "runs"])

    levels = documents.select(F.col("text").cast("string")).mapInArrow(counted, "level long, runs long")
    runs = np.zeros(LEVELS + 1, np.int64)
    for level, count in levels.groupBy("level").sum("runs").collect():
        runs[level] = count
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((np.arange(LEVELS + 1), runs))] = np.arange(LEVELS + 1)
    return ranks


def _short_runs(text: bytes) -> np.ndarray:
    """Hashes of a text's runs of 8 bytes. Zeros go before it, so that even a few bytes have a run for each."""
    data = np.frombuffer(bytes(7) + text, np.uint8)
    return np.unique(mixed(gram_hashes(data, 3)[: len(text)]))[:SHORT_RUNS]


def _features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected features, and the text each belongs to."""
    data, bounds = joined(texts)
    chosen, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    reach = FEATURE + NEIGHBOURS - 1
    if len(data) >= reach:
        places = minimum_places(ranks[entropy_levels(data)], NEIGHBOURS)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(places)]
        places = places[np.arange(len(places)) + reach <= bounds[text + 1]]
        starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1]))) if len(places) else np.zeros(0, np.int64)
        popular = places[starts[np.diff(np.append(starts, len(places))) >= LEAST_POPULAR]]
        chosen = mixed(gram_hashes(data, 6)[popular])
        owner = np.searchsorted(bounds, popular, "right") - 1
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & ((sizes < SHORT_TEXT) | (np.bincount(owner, minlength=len(texts)) == 0)))
    runs = [_short_runs(texts[i]) for i in short]
    chosen = np.concatenate((chosen, *runs))
    owner = np.concatenate((owner, np.repeat(short, np.array([len(r) for r in runs], np.int64))))
    order = np.argsort(owner, kind="stable")
    return chosen[order], owner[order]


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chained filters of each text, one row of bytes a filter; an empty text has none."""
    hashes, owner = _features(texts, ranks)
    count = np.bincount(owner, minlength=len(texts))
    filters = -(-count // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    own = first[owner] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for i in range(_HASHES):
        bits[own, (hashes >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared bits of two fingerprints beyond chance, from 0 to 1: the longer one's filters, each at its best match."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) < len(other):
        one, other = other, one
    size, others = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (one, other))
    shared = np.bitwise_count(one[:, None] & other).sum(axis=2, dtype=np.int64)
    chance = size[:, None] * others / FILTER_BITS
    most = np.maximum(size[:, None], others)
    best = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1)
    return float((best * size).sum() / size.sum())


def in_text(fingerprint: np.ndarray) -> str:
    """A fingerprint in printable characters."""
    return base64.b64encode(fingerprint.tobytes()).decode()


def with_next(documents: DataFrame, part_rows: int = 4000, most_parts: int = 2000) -> DataFrame:
    """doc_id, text and next_text, the text of the next document by descending doc_id; the last one's is the first's.

    Documents are dealt out in ranges of doc_id, and each range gets a copy of
    the next one's first document. Rows without a doc_id come last; rows that
    share one follow each other by a hash of their text.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    parts = min(most_parts, rows.count() // part_rows + 1)
    shares = [i / parts for i in range(1, parts)]
    splits = rows.stat.approxQuantile("doc_id", shares, 0.1 / parts) if shares else []
    splits = F.array(*[F.lit(int(s)).cast("long") for s in sorted(set(splits or []))]).cast("array<bigint>")
    rows = rows.withColumn("part", F.size(F.filter(splits, lambda s: s <= order)))
    # One row per range: its first document goes to the range above as well.
    heads = [(r.part, r.head) for r in rows.groupBy("part").agg(F.max("doc_id").alias("head")).orderBy(F.desc("part")).collect()]
    above = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    copies = F.create_map(*[F.lit(x) for pair in above.items() if pair[0] is not None for x in pair]) if above else None
    if copies is None or not [h for h in above if h is not None]:
        target = F.lit(0) if above else F.lit(None).cast("int")
    else:
        target = copies[F.col("doc_id")]
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("copy")), F.when(target.isNotNull(), F.struct(target.alias("part"), F.lit(True).alias("copy")))))
    dealt = rows.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.part", "place.copy")
    dealt = dealt.repartition("part").sortWithinPartitions("part", "copy", F.desc("doc_id"), F.xxhash64("text"))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            rows = batch if held is None else pa.concat_tables([held, batch])
            if rows.num_rows > 1:
                now, after = rows.slice(0, rows.num_rows - 1), rows.slice(1)
                own = pa.Table.from_arrays([now["doc_id"], now["text"], after["text"], now["copy"]], ["doc_id", "text", "next_text", "copy"])
                yield from own.filter(pa.compute.invert(own["copy"])).drop_columns("copy").combine_chunks().to_batches()
            held = rows.slice(rows.num_rows - 1)

    return dealt.mapInArrow(paired, "doc_id long, text string, next_text string")


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many of the next text's first characters."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How a document's fingerprint resembles those of its edited text and of the next document.

    Reads doc_id and text (null: empty). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Repeated rows each return; a single document is its own next one.
    """
    ranks = rarity(documents)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts, following = part["text"].to_pylist(), part["next_text"].to_pylist()
                changed = [edited(t, f).encode() for t, f in zip(texts, following, strict=True)]
                # The next document is mostly the next row, whose fingerprint is needed anyway.
                own = fingerprints([*(t.encode() for t in texts), following[-1].encode()], ranks)
                new = fingerprints(changed, ranks)
                after = [own[i + 1] if i + 1 == len(texts) or texts[i + 1] == f else fingerprints([f.encode()], ranks)[0] for i, f in enumerate(following)]
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "n_chars": pa.array(map(len, texts), pa.int64()),
                        "edited_sha256": pa.array([hashlib.sha256(c).hexdigest() for c in changed]),
                        "fingerprint": pa.array(map(in_text, own[: len(texts)]), pa.string()),
                        "edited_fingerprint": pa.array(map(in_text, new), pa.string()),
                        "near_edited": pa.array(map(likeness, own, new), pa.float64()),
                        "near_next": pa.array(map(likeness, own, after), pa.float64()),
                    }
                )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(documents).mapInArrow(compared, schema)
