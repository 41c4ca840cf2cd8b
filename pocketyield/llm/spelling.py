"""Grouping spelling variants: words one letter apart, and the common form that each rare one stands for.

One edit leaves one half of a word whole. So each word contributes two disjoint
chunks, its halves, and meets the words that hold one of them as a gram within
one place of where the chunk stands. A common half, such as a frequent
beginning, would bring very many words together. The other half therefore joins
in, less one letter: an edit changes only that letter. Words that share a key
then differ by little more than a letter, so their number is bounded by the
alphabet and not by the vocabulary, and each meeting is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 5, 3, 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(documents: DataFrame) -> DataFrame:
    """Every word of every text (null: none), one row per occurrence: doc_id, word. Only A to Z are lower-cased."""
    found = F.regexp_extract_all(F.translate(F.col("text").cast("string"), _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    return documents.select("doc_id", F.explode(found).alias("word"))


def _part(word: Column, start: Column, length: Column) -> Column:
    return F.substring(word, start + 1, length)


def _half_keys(longer: Column, side: int, chunk: Column, rest: Column, shorter: bool) -> Column:
    """Keys of one half with the rest of the word, which a shorter word keeps and others give less one letter."""
    key = lambda rest: F.xxhash64(longer, F.lit(side), chunk, rest)
    if shorter:
        return F.array(key(rest))
    size = F.char_length(rest)
    less = lambda i: key(F.concat(_part(rest, F.lit(0), i), _part(rest, i + 1, size)))
    return F.transform(F.sequence(F.lit(0), size - 1), less)


def meeting_keys(word: Column) -> Column:
    """Hashes of which two words share one if they are one edit apart."""
    size, keys = F.char_length(word), []
    # A word meets those of its own length, those one letter shorter, and as such a shorter word those one longer.
    for shorter in (False, True):
        longer = size + int(shorter)
        half = F.floor(longer / 2).cast("int")
        back = longer - half
        start, end = _part(word, F.lit(0), half), _part(word, size - back, back)
        keys.append(_half_keys(longer, 0, start, _part(word, half, size - half), shorter))
        keys.append(_half_keys(longer, 1, end, _part(word, F.lit(0), size - back), shorter))
    return F.array_distinct(F.concat(*keys))


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    Reads word (distinct, of two letters or more) and n; returns word, near and near_n.
    """
    keyed = counts.select(F.explode(meeting_keys(F.col("word"))).alias("_key"), "word", "n")
    groups = keyed.groupBy("_key").agg(F.collect_list(F.struct("word", "n")).alias("_group")).where(F.size("_group") > 1)
    each = groups.select("_group", F.explode("_group").alias("_one"))
    pairs = each.select(F.col("_one.word").alias("word"), F.explode("_group").alias("_other"))
    pairs = pairs.select("word", F.col("_other.word").alias("near"), F.col("_other.n").alias("near_n"))
    # Two words can share several keys.
    return pairs.where(F.levenshtein("word", "near", 1) == 1).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow word, form links to their ends: word, root. Links must not form circles.

    Every step doubles how far each word has looked, and is checkpointed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next").checkpoint()
        roots = moved.select("word", "root")
        if moved.where(F.col("_next").isNotNull()).isEmpty():
            return roots


def spelling_variants(
    occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: float = FORM_RATIO
) -> DataFrame:
    """Every word with the common form it may be a misspelling of.

    Reads word, one row per occurrence (null: none). Words count from
    ``least_letters`` letters and ``least_count`` occurrences on. A word's form
    is its most frequent near word (ties: the first in code-point order), if
    that is at least ``ratio`` times as frequent; its root is where the forms
    end. Returns word, form, root, n, n_near and form_n, with a null form and
    form_n, and the word as its own root, where there is none.
    """
    counts = (
        occurrences.where(F.char_length("word") >= least_letters)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
        .checkpoint()
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    common = -F.col("_best.less") >= ratio * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("_best.word")).alias("form"),
        F.when(common, -F.col("_best.less")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
