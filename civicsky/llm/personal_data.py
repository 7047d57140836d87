"""Finding and masking personal data with built-in functions alone, in one scan without a shuffle.

A pattern proposes spans, a validator such as a checksum confirms them, and the words around a span raise
or lower its score. Patterns are possessive or anchored to the start of a run, so that they take linear
time and no stack however long a text is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words which suggest that a number names a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)

# The countries whose international bank account numbers fill their last group of four, by length.
WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Matches of `pattern` that pass `is_valid` get `score`, and more with a `context` word nearby.

    Texts without the literal `cue` are not searched.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    is_valid: Callable[[Column], Column] = F.isnotnull
    cue: str = ""


def passes_luhn(match: Column) -> Column:
    """Whether a match has the 13 to 19 digits and the check digit of a payment card."""
    digits = F.reverse(_extract_digits(match))
    doubled = F.transform(
        F.split(digits, ""),
        lambda digit, place: F.when(
            place % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(
        doubled, F.lit(0), lambda so_far, digit: so_far + digit.cast("int")
    )
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Whether a match has the length and the check digits of an international bank account number."""
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    rest = F.aggregate(
        values,
        F.lit(0),
        lambda rest, value: (rest * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return F.length(compact).between(15, 34) & (rest == 1)


def _iban_pattern() -> str:
    """A short last group ends a number. Where there is none, the country's length keeps the next word out."""
    group = "(?: ?[A-Z0-9]{4})"
    of_known_length = "|".join(
        f"(?<=(?:{'|'.join(countries.split())})..){group}{{{length // 4 - 1}}}"
        for length, countries in WHOLE_GROUP_IBANS.items()
    )
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{of_known_length}|{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b"


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: part.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike(r"^(000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


# These score so high that at the default threshold no context makes them go.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
        cue="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("address", "host", "ip"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "payment"),
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        ("call", "fax", "phone", "tel"),
        _has_phone_length,
        "+",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban", _iban_pattern(), 0.8, ("account", "bank", "iban"), passes_mod_97
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}\b",
        0.5,
        ("social security", "ssn"),
        _is_valid_ssn,
        "-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+",
        0.25,
        ("apikey", "bearer", "key", "password", "secret", "token"),
        _mixes_letters_and_digits,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """For each row its doc_id, the `spans` that reach `min_score`, and the `text` with them masked.

    A span has a kind, a start and an exclusive end in code points, and a score. Spans are listed by
    recognizer, then by start; those of one kind never overlap. A null text is empty. Every row is judged
    by itself, whatever its doc_id.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    proposed = F.concat(
        *(_find_scored_spans(F.col("text"), recognizer) for recognizer in recognizers)
    )
    found = texts.withColumn(
        "spans", F.filter(proposed, lambda span: span["score"] >= min_score)
    )
    return found.select(
        "doc_id", "spans", mask_spans(F.col("text"), F.col("spans")).alias("text")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span by its kind, as in `[EMAIL]`. Overlapping spans go together, named after the first."""
    in_order = F.array_sort(
        F.transform(
            spans, lambda span: F.struct(*(span[f] for f in ("start", "end", "kind")))
        )
    )

    def rebuild(wide: Column, ordered: Column, reached: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            # Four bytes per code point give constant-time access. The added byte order mark shields a real one.
            characters = F.substr(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), characters), "UTF-32")

        def up_to(span: Column, index: Column) -> Column:
            done = F.coalesce(F.get(reached, index - 1), F.lit(0))
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= done, F.concat(piece(done, span["start"]), label)
            )

        return F.concat(
            F.array_join(F.transform(ordered, up_to), ""),
            piece(F.array_max(reached), F.length(text)),
        )

    reach = _prefix_scan(F.transform(in_order, lambda span: span["end"]), F.greatest)
    return F.when(
        F.size(spans) > 0, _let(rebuild, F.encode(text, "UTF-32"), in_order, reach)
    ).otherwise(text)


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """All matches, invalid ones with a null score. The matches and the gaps between them give the offsets."""

    def locate(matches: Column, gaps: Column) -> Column:
        def span(end: Column, index: Column) -> Column:
            match = matches[index]
            reach = F.lit(CONTEXT_CHARS)
            nearby = F.concat_ws(
                " ", F.right(gaps[index], reach), F.left(gaps[index + 1], reach)
            )
            score = F.when(
                recognizer.is_valid(match), _score_with_context(nearby, recognizer)
            )
            return F.struct(F.lit(recognizer.kind), end - F.length(match), end, score)

        steps = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            _prefix_scan(steps, lambda left, right: left + right), span
        ).cast(_SPANS_SCHEMA)

    def if_any(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _let(locate, matches, F.split(text, recognizer.pattern)),
        )

    spans = _let(if_any, F.regexp_extract_all(text, F.lit(recognizer.pattern), 0))
    return F.coalesce(
        F.when(text.contains(recognizer.cue), spans), F.array().cast(_SPANS_SCHEMA)
    )


def _score_with_context(nearby: Column, recognizer: Recognizer) -> Column:
    def mentions(words: Sequence[str]) -> Column:
        return (
            nearby.rlike(rf"(?i)(?<!\pL)(?:{'|'.join(words)})(?!\pL)").cast("int")
            if words
            else F.lit(0)
        )

    score = (
        recognizer.score
        + CONTEXT_BOOST * mentions(recognizer.context)
        - NEGATIVE_CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of a non-empty array of non-negative integers, doubling their reach each pass."""

    def widen(so_far: Column, power: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda value, at: combine(
                value, F.coalesce(F.get(so_far, at - reach), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
        values.cast("array<int>"),
        widen,
    )


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """`body(*values)` with each value computed once, rather than for every element that a lambda visits."""
    bound = F.array(
        F.struct(*(value.alias(f"_{number}") for number, value in enumerate(values)))
    )
    return F.transform(
        bound, lambda row: body(*(row[f"_{number}"] for number in range(len(values))))
    )[0]
