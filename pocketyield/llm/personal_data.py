"""Finding personal data in texts: patterns propose, checksums confirm, context decides.

Everything is a column expression. Positions are code points, ends exclusive.

Emails, IP addresses, payment cards and international phone numbers always
count when their own check passes. Further kinds need a score of at least
``LEAST_SCORE``: account numbers confirmed by their check digits have it, while
national phone numbers and secrets reach it through a telling word nearby.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "secret", "number")
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "secret": "token|secret|password|passwd|api[_ -]?key|access[_ -]?key|bearer",
    "number": "phone|tel|telephone|mobile|cell|fax|call",
}
# Stand-ins of one character each, which texts must not hold themselves: a
# separator inside a number, a dot inside a name, and the edge of a match.
_GAP, _DOT, _EDGE = "\x01", "\x02", "\x03"
_NONE = "array<struct<start:int,end:int,match:string,before:string>>"
_BLOCK = 4096  # characters of text that are cut at a time
_RUN = 1024  # pieces of text whose matches are gathered at a time


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches with their places, and up to ``context`` characters before each.

    Appending to an array copies it, so matches are gathered in short runs,
    which keeps the time for a text full of matches in proportion to its length.
    """

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece)
        match = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("match"), state["before"].alias("before"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"])
        before = F.right(F.concat(state["before"], piece), F.lit(context)) if context else state["before"]
        return F.struct(end.alias("at"), before.alias("before"), (~state["inside"]).alias("inside"), found.alias("found"))

    def gather(pieces: Column) -> Column:
        def run(state: Column, first: Column) -> Column:
            # Runs begin outside a match, since pieces alternate and a run has an even number of them.
            none = F.array().cast(_NONE)
            start = F.struct(state["at"], state["before"], F.lit(False).alias("inside"), none.alias("found"))
            end = lambda e: F.struct(e["at"], e["before"], F.concat(state["runs"], F.array(e["found"])).alias("runs"))
            return F.aggregate(F.slice(pieces, first, _RUN), start, step, end)

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{_NONE}>").alias("runs"))
        return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(_RUN)), start, run, lambda s: F.flatten(s["runs"]))

    marked = F.regexp_replace(text, pattern, f"{_EDGE}$0{_EDGE}")
    return F.when(F.contains(marked, F.lit(_EDGE)), _once(F.split(marked, _EDGE), gather)).otherwise(F.array().cast(_NONE))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(values, F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v))
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number's check digits are right: it leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, "[^A-Z0-9]", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55  # A is 10
        return F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step) == 1


def _is_address(ip: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return ip.rlike(rf"^{part}(\.{part}){{3}}$")


def _base(text: Column) -> dict[str, Column]:
    """Matches of the kinds that count whatever stands around them."""
    # Joined-up runs keep the patterns free of nested repetition, which long texts could exhaust.
    numbers = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", _GAP)
    names = F.regexp_replace(text, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    local = rf"A-Za-z0-9._%+{_DOT}-"
    email = rf"(?:\G|(?<![{local}]))[{local}]+@[A-Za-z0-9-]+{_DOT}[A-Za-z0-9{_DOT}-]+"
    none = F.array().cast(_NONE)
    size = lambda m: F.length(_digits(m["match"]))
    card = lambda m: F.when(size(m).between(12, 19), passes_luhn(_digits(m["match"]))).otherwise(False)
    return {
        "email": F.when(F.contains(text, F.lit("@")), _matches(names, email)).otherwise(none),
        "ip": F.filter(_matches(text, r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), lambda m: _is_address(m["match"])),
        # Twelve digits take as many characters at least.
        "card": F.filter(_matches(numbers, f"[0-9][0-9{_GAP}]{{10,}}[0-9]"), card),
        "phone": F.when(
            F.contains(text, F.lit("+")),
            F.filter(_matches(text, r"\+[0-9][ ().0-9-]+[0-9]"), lambda m: size(m).between(9, 15)),
        ).otherwise(none),
    }


def _further(text: Column) -> dict[str, tuple[Column, Callable[[Column], Column]]]:
    """Proposals of the other kinds, and their score before context."""
    return {
        "iban": (
            _matches(text, r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"),
            lambda m: F.when(passes_mod97(m["match"]), 0.9).otherwise(0.0),
        ),
        "secret": (_matches(text, r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}", CONTEXT_CHARS), lambda m: F.lit(0.3)),
        "number": (
            _matches(text, r"(?<![0-9+(.-])\(?[0-9]{2,5}[ )/.-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])", CONTEXT_CHARS),
            lambda m: F.lit(0.3),
        ),
    }


def personal_data(text: Column) -> Column:
    """All spans in a text, by start and then kind: an array of kind (its place in KINDS), start, end and score."""
    span = lambda kind, m, score: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), score.alias("score")
    )
    found = [F.transform(matches, _spanned(kind, span, lambda m: F.lit(1.0))) for kind, matches in _base(text).items()]
    for kind, (matches, score) in _further(text).items():
        scored = _in_context(score, CONTEXT_WORDS[kind]) if kind in CONTEXT_WORDS else score
        spans = F.transform(matches, _spanned(kind, span, scored))
        found.append(F.filter(spans, lambda s: s["score"] >= LEAST_SCORE))
    return F.array_sort(F.concat(*found))


def _in_context(score: Callable[[Column], Column], words: str) -> Callable[[Column], Column]:
    """The score of a match, raised if one of the words stands shortly before it."""
    return lambda m: score(m) + F.when(m["before"].rlike(rf"(?i)\b({words})\b"), 0.5).otherwise(0.0)


def _spanned(kind: str, span: Callable, score: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda m: span(kind, m, score(m))


def _text(column: str = "text") -> Column:
    """The text, with the characters that serve as stand-ins replaced one for one."""
    return F.translate(F.coalesce(F.col(column).cast("string"), F.lit("")), _GAP + _DOT + _EDGE, ";;;")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Adds ``personal_data``, the spans in each row's whole text, to the documents.

    Reads text (null: empty, no spans). Every row returns; an input column
    named ``personal_data`` is replaced.
    """
    return documents.withColumn("_plain", _text()).withColumn("personal_data", personal_data(F.col("_plain"))).drop("_plain")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(documents: DataFrame) -> DataFrame:
    """Replace the personal data in ``text`` by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    found = find_personal_data(documents)
    text, spans = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("personal_data")
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def parts(blocks: Column) -> Column:
        # Cutting from blocks of the text spares a walk from its beginning for every span.
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1), "")
            return F.substring(near, start - first * _BLOCK + 1, end - start)

        def step(state: Column, s: Column) -> Column:
            kept = F.concat(state["text"], F.array(between(state["at"], s["start"]), names[s["kind"]]))
            kept = F.when(s["start"] >= state["at"], kept).otherwise(state["text"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), kept.alias("text"))

        def run(state: Column, first: Column) -> Column:
            start = F.struct(state["at"], F.array().cast("array<string>").alias("text"))
            end = lambda e: F.struct(e["at"], F.concat(state["text"], F.array(F.array_join(e["text"], ""))).alias("text"))
            return F.aggregate(F.slice(spans, first, _RUN), start, step, end)

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("text"))
        rest = lambda state: F.concat(state["text"], F.array(between(state["at"], F.char_length(text))))
        return F.aggregate(F.sequence(F.lit(1), F.size(spans), F.lit(_RUN)), start, run, rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    clean = F.when(F.size(spans) > 0, F.array_join(_once(blocks, parts), "")).otherwise(F.col("text"))
    return found.withColumn("text", clean).drop("personal_data")
