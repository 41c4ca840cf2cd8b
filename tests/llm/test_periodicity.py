"""Runs equal those of a plain search over all periods, and one period of each stays."""

from __future__ import annotations

import random
import re

import numpy as np

from pocketyield.llm.periodicity import find_runs, periodic_runs


def plain_runs(words):
    """Every maximal stretch for every period, without those that a smaller period explains."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            stretch = words[start : start + length]
            if length >= max(24, 3 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(choose, most=400):
    """Words of a small vocabulary with repeated stretches, some of them nested or broken."""
    words = []
    while len(words) < most:
        unit = choose.choices("abcdefgh"[: choose.randint(1, 8)], k=choose.randint(1, 60))
        words += (unit * choose.randint(1, 8))[: choose.randint(1, 200)]
    return words[: choose.randint(1, most)]


def test_runs_equal_a_search_over_all_periods():
    choose = random.Random(5)
    for _ in range(400):
        words = made_up(choose)
        codes = np.unique(words, return_inverse=True)[1]
        assert list(map(tuple, find_runs(codes, len(codes)).tolist())) == plain_runs(words)


def test_texts_keep_one_period_of_each_run(spark, documents):
    choose = random.Random(6)
    spaces = [" ", "\n", "\t ", "\x0b\r"]
    texts = ["".join(w + choose.choice(spaces) for w in made_up(choose, 900)) for _ in range(60)]
    texts += ["é\x1c x\xa0y " * 30, " lead " * 40, "", " ", "w " * 24, "w " * 23]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = made.unionByName(documents.select("doc_id", "text").where("doc_id is null or doc_id < 9").selectExpr("doc_id + 1000 doc_id", "text"))
    originals = sorted(map(tuple, rows.collect()), key=repr)
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(rows).collect()), key=lambda r: repr(r[:1]))
    expected = []
    for doc_id, text in originals:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, 30_000, 977)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert periodic_runs(rows.limit(0)).isEmpty()
