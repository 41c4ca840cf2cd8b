"""Spelling variants equal those found by comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from pocketyield.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, least_letters=5, least_count=3):
    found = Counter(
        "".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    counts = {w: n for w, n in found.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    forms = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    forms = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in forms.items()}
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return sorted(rows)


def test_variants_equal_a_comparison_of_all_words(spark, documents):
    choose = random.Random(2)
    # Made-up words over few letters, so that many are one edit apart, and some with repeated letters.
    texts = []
    for size in (5, 6, 7, 9):
        for word in {"".join(choose.choices("abÉé", k=size)) for _ in range(60)}:
            texts.append(" ".join([choose.choice((word, word.upper().replace("É", "é") if word.isascii() else word))] * choose.choice((1, 3, 4, 8, 20, 50))))
    texts += ["Hello,hello hello-hellp hellp hellp_hellp!", "straße" * 2 + " straœe", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = rows.unionByName(documents.select("doc_id", "text"))
    found = spelling.spelling_variants(spelling.words(rows)).collect()
    expected = plain_variants([r.text for r in rows.collect()])
    assert sorted(map(tuple, found)) == expected
    assert sum(r[1] is not None for r in expected) > 10 and any(r[2] != r[1] for r in expected if r[1])


def test_no_words_give_no_rows(spark, documents):
    assert spelling.spelling_variants(spelling.words(documents.limit(0))).isEmpty()
