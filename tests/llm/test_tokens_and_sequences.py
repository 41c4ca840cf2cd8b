"""Token ids equal the tokenizers library's own, and packing and storage give them back whole."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

import corpus_pipeline
from pocketyield.llm import mixing, packing, wavelet
from pocketyield.llm.tokens import default_vocabulary, encoder


def plain_ids(text):
    return encoder(default_vocabulary()).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text("aB'sσΣİé.,!_ \n\x1c\x85́1½<|>", max_size=30)), max_size=5))
@example(["YENİ.", "İ:", "K'lar ΟΔΟΣ! ΟΔΟΣ"])
def test_column_encoding_equals_encoding_each_text(texts):
    ids, starts = encoder(default_vocabulary()).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain_ids(t) for t in texts]


def test_packed_pieces_fill_sequences_without_gaps(documents):
    pieces = packing.token_pieces(documents, capacity=64, with_ids=True)
    packed = packing.pack(pieces, capacity=64, most_open=8).toPandas()
    whole = documents.toPandas()
    assert packed.length.sum() == sum(len(plain_ids(t)) + 1 for t in whole.text)
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 64
    one = packed[packed.doc_id == 6].sort_values("piece")
    assert np.concatenate(list(one.ids)).tolist() == [*plain_ids(whole.text[whole.doc_id == 6].iloc[0]), 0]
    assert (one.length.iloc[:-1] == 64).all()


def test_sequences_follow_the_source_mix(spark):
    # Made-up texts: one source has ten times the text of the other, and so five times its weight.
    choose = np.random.default_rng(0)
    rows = [(i, " ".join(f"w{n}" for n in choose.integers(0, 99, choose.integers(50, 2000))), "b" if i % 11 == 0 else "a") for i in range(2200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, table, "")
    packed = corpus_pipeline.packed_sequences(spark, mixed, "").drop("ids").toPandas()
    packed["small"] = packed.length * (packed.doc_id % 11 == 0)
    sequences = packed.groupby("sequence_id")[["length", "small"]].sum()
    assert sequences.length.max() <= 2048 and sequences.length.sum() > 0.97 * 2048 * len(sequences)
    ends = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() for _, s in ends)
    half = sequences.iloc[: len(sequences) // 2]
    weight = 1 / (1 + 10**0.7)
    assert abs(half.small.sum() / half.length.sum() - weight) < 0.035


def test_empty_tables_give_no_rows(documents):
    none = documents.limit(0)
    assert packing.pack(packing.token_pieces(none)).count() == 0
    assert mixing.mix(none, mixing.tempered_weights(none)).count() == 0


def test_stored_tokens_read_back_in_order(spark, documents, tmp_path):
    path = os.path.join(tmp_path, "index")
    wavelet.write_token_index(documents, path, shard_tokens=500)
    found = wavelet.read_token_index(spark, path).toPandas().sort_values("start", ignore_index=True)
    assert (found.start == found.n_tokens.cumsum() - found.n_tokens).all()
    ordered = documents.toPandas().sort_values("doc_id", na_position="first")
    expected = [zlib.crc32(np.array([*plain_ids(t), 2], "<u4").tobytes()) for t in ordered.text]
    assert found.ids_crc32.tolist() == expected


def test_ids_are_counted_and_found_in_stored_files(spark, documents, tmp_path):
    path = str(tmp_path / "index")
    wavelet.write_token_index(documents, path, shard_tokens=500)
    texts = [(r.doc_id, [*plain_ids(r.text), wavelet.END_ID]) for r in documents.collect()]
    common = texts[0][1][0]
    wanted = [wavelet.END_ID, common, 49_000, 10**6]
    places = [(token, doc, at) for doc, ids in texts for at, token in enumerate(ids) if token in wanted]
    found = wavelet.find_tokens(spark, path, wanted)
    assert found.columns == ["token", "doc_id", "position"] and sorted(map(tuple, found.collect()), key=str) == sorted(places, key=str)
    counts = {r.token: r.occurrences for r in wavelet.count_tokens(spark, path, wanted).collect()}
    assert counts == {token: sum(p[0] == token for p in places) for token in wanted}


@pytest.mark.parametrize("highest", [1, 2, 300, 70_000])
def test_wavelet_matrix_answers_like_the_ids(highest):
    ids = np.random.default_rng(0).integers(0, highest, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert matrix.to_array().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, 3000, 101)] == ids[::101].tolist()
    places = np.flatnonzero(ids == ids[5]).tolist()
    assert matrix.rank(int(ids[5])) == len(places) and matrix.rank(highest + 5) == 0
    assert [matrix.select(int(ids[5]), k) for k in range(min(20, len(places)))] == places[:20]


def test_sources_keep_within_one_block_of_their_weights(spark, documents):
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.5), ("", 0.0), ("c", 1.0)], "source string, weight double")
    slots = mixing.schedule(weights, 97).toPandas().sort_values("slot")
    assert slots.slot.tolist() == list(range(97))
    for _, own in slots.groupby("source"):
        done = np.concatenate(([0], np.cumsum(np.isin(np.arange(97), own.slot))))
        assert np.abs(done - np.arange(98) * len(own) / 97).max() < 1
    mixed = mixing.mix(documents, weights, 97, block_chars=100).toPandas()
    assert len(mixed) == documents.count() and mixed.slot.notna().all()


def test_sources_do_not_drift_from_their_weights(spark):
    given = {f"s{i}": 1.0 for i in range(19)} | {"large": 9.7}
    weights = spark.createDataFrame(list(given.items()), "source string, weight double")
    slots = mixing.schedule(weights, 100, periods=60).toPandas().sort_values("slot")
    assert slots.slot.tolist() == list(range(6000))
    for source, weight in given.items():
        done = np.concatenate(([0], np.cumsum(slots.source == source)))
        assert np.abs(done - np.arange(6001) * weight / sum(given.values())).max() < 2
        assert slots.block[slots.source == source].tolist() == list(range(done[-1]))


def test_sources_below_a_slot_a_period_take_common_turns(spark):
    # Made-up texts of 99 characters: a block each. One source has half the weight, 60 share the other half.
    rows = [(i, "x" * 99, "large" if i % 2 else f"s{i // 2 % 60}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.fixed_weights(table, {"large": 60.0} | {f"s{i}": 1.0 for i in range(60)})
    mixed = mixing.mix(table, weights, 20, block_chars=100).toPandas().sort_values("slot")
    assert mixed.slot.tolist() == list(range(600))
    done = np.cumsum(mixed.source == "large")
    assert np.abs(done - np.arange(1, 601) / 2).max() < 2
    for _, own in mixed[mixed.source != "large"].groupby("source"):
        assert own.block.tolist() == list(range(5)) and np.diff(own.slot).min() > 60
