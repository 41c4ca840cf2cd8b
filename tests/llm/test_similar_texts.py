"""Near-duplicates, repeated passages, fingerprints and neighbours agree with brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np

from pocketyield.llm import digests, golay, minima, neighbours, repeats, simhash


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    choose = np.random.default_rng(3)
    one = choose.integers(-(2**63), 2**63, 4000, dtype=np.int64)
    other = one.copy()
    for i in range(len(one)):
        for bit in choose.choice(64, choose.integers(0, 5), replace=False):
            other[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    found = [set(zip(*(x.tolist() for x in golay.fingerprint_keys(v)))) for v in (one, other)]
    assert {row for _, row in found[0] & found[1]} == set(range(4000))


def components(bits, nodes, most_bits):
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= most_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(n for n, g in zip(nodes, group) if g == own) for own in group]


def test_groups_equal_brute_force_with_and_without_large_buckets(spark):
    choose = np.random.default_rng(5)
    centres = choose.integers(0, 2**63, 12)
    bits = {int(c) ^ sum(1 << int(b) for b in choose.choice(64, choose.integers(0, 7), replace=False)) for c in centres for _ in range(25)}
    values = [v - 2**64 if v >= 2**63 else v for v in sorted(bits)]
    nodes = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "node long, bits long")
    expected = components([v % 2**64 for v in values], range(len(values)), 4)
    for block in (10_000, 5):
        links = simhash.near_links(nodes, 4, block)
        found = {r.node: r.component for r in simhash.connected_components(links).collect()}
        assert [found.get(i, i) for i in range(len(values))] == expected


def test_near_duplicates_of_odd_documents(documents):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert found[3].fingerprint == found[4].fingerprint == "0" * 16
    assert found[3].component_id == found[4].component_id == 3
    assert found[None].component_id is None and len(found[None].fingerprint) == 16
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def without_repeats(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept.append(bytes(b for b, g in zip(text, gone) if not g))
    return kept


def test_removed_passages_equal_brute_force(documents):
    rows = documents.collect()
    expected = without_repeats([(r.text or "").encode() for r in rows], 200)
    found = repeats.remove_repeats(documents).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter(zip((r.doc_id for r in rows), expected))


def test_passages_of_common_triggers_are_found_too(documents):
    rows = documents.select(repeats.F.xxhash64("doc_id", "text").alias("row"), "text")
    plain, dealt = (
        sorted({(r.row, p) for r in repeats.repeated_passages(rows, most_phrases=most).collect() for p in range(r.first, r["last"] + 1)})
        for most in (5000, 0)
    )
    assert plain == dealt


def test_least_places_do_not_depend_on_blocks():
    ranks = np.random.default_rng(2).integers(0, 50, 1000)
    expected = [i + int(np.argmin(ranks[i : i + 17])) for i in range(1000 - 16)]
    for block in (1, 100, 984, 1 << 23):
        assert minima.minimum_places(ranks, 17, block).tolist() == expected


def test_edited_documents_stay_recognisable(documents):
    found = digests.compare_with_edits(documents).collect()
    assert len(found) == documents.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert len({r.fingerprint for r in found if r.doc_id == 2}) == 1
    long = next(r for r in found if r.doc_id == 6)
    assert long.near_edited > 0.5 > long.near_next


def test_next_document_goes_round_by_descending_number(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(57)], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in digests.with_next(rows, part_rows=10).collect()}
    assert found == {i: f"text {(i - 1) % 57}" for i in range(57)}


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, vectors[7].tolist()) for i in range(40)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0]), (9005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 100 = 0 or vec_id = 7")
    found = neighbours.nearest(table, asked, 20).toPandas()
    every, ids, hits = np.array([r[1] for r in rows]), np.array([r[0] for r in rows]), 0
    queries = [i for i in range(len(rows)) if ids[i] % 100 == 0 or ids[i] == 7]
    for i in queries:
        scores = every @ every[i]
        best = [j for j in np.lexsort((ids, -scores.round(9))) if j != i][:20]
        own = found[found.query_id == ids[i]].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        hits += len(set(own.vec_id) & set(ids[best].tolist()))
    assert hits >= 0.9 * 20 * len(queries)
    assert found[found.query_id == 7].sort_values("rank").vec_id.tolist() == list(range(5000, 5020))
    assert neighbours.nearest(table.limit(0), asked).count() == 0


def test_equal_vectors_score_the_same_wherever_they_stand():
    choose = np.random.default_rng(4)
    for size in range(3, 130):
        vectors = choose.normal(size=(200, size))
        copies = np.sort(choose.choice(200, 20, replace=False))
        vectors[copies] = vectors[copies[0]]
        index = neighbours.PermutationIndex(np.arange(200), vectors, vectors[:16])
        own = vectors[copies[0]]
        found, scores = index.search(own, index.weights(own[None])[0], 200, 200)
        assert len(set(scores[np.isin(found, copies)])) == 1
        assert found[np.isin(found, copies)].tolist() == copies.tolist()


def test_edits_of_short_texts_are_recognised(spark):
    # Made-up texts of 3 to 250 letters.
    choose = np.random.default_rng(0)
    rows = [(i, "".join(choose.choice(list("abcdefghijklmnopqrstuvwxyz "), 3 + i))) for i in range(248)]
    found = digests.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert found.near_edited.min() > 0.3
    assert found.near_edited.mean() > 0.5 and found.near_next.mean() < 0.1
    long = [" ".join(choose.choice(["alpha", "beta", "gamma", "delta", "9", "x.y"], 500)).encode()]
    assert len(digests.fingerprints(long, np.arange(digests.LEVELS + 1))) == 1, "no short text among them"
