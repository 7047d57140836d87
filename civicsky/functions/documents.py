"""Strict parsing of JSON response bodies, independent of session configuration.

`from_json` can read every value as a string, but doing so loses the JSON type and reformats numbers.
Markers inserted before parsing preserve both the type and the original formatting. They are random
to avoid collisions with the response content.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARK, _NUMBER_MARK, _OPENING, _CLOSING = (
    f"m{uuid4().hex[-15:]}" for _ in range(4)
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CLOSING,
}

# JSON grammar for a string (after its opening quote) and for a number.
_STRING_TAIL_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_json_document(body: Column, schema: str) -> Column:
    """Parse `body`, returning null unless it is exactly one JSON document matching `schema`.

    Plain `from_json` ignores trailing content, coerces a single object to a one-element array and may
    return partial results for truncated input. Wrapping the body in an envelope rejects these cases:
    only a complete document leaves the envelope with exactly its two expected keys.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"members":{{"{_OPENING}":['),
            body,
            F.lit(f'],"{_CLOSING}":[]}}}}'),
        ),
        f"members map<string, array<{schema}>>, {_CLOSING} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        documents = F.try_element_at(parsed["members"], F.lit(_OPENING))
        is_valid = parsed[_CLOSING].isNull() & (
            F.map_keys(parsed["members"]) == F.lit([_OPENING, _CLOSING])
        )
        return F.when(is_valid & (F.size(documents) == 1), F.get(documents, 0))

    # Bind the envelope to a lambda variable so it is parsed once, however often `unwrap` references it.
    return F.get(F.transform(F.array(envelope), unwrap), 0)


def mark_numbers(body: Column) -> Column:
    """Convert each numeric literal to a marker-prefixed string without affecting the body's validity."""
    next_number_pattern = rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    return F.regexp_replace(body, next_number_pattern, f'$1"{_NUMBER_MARK}$2"')


def mark_strings(body: Column) -> Column:
    """Prefix every JSON string, including object keys, with `STRING_MARK`."""
    return F.regexp_replace(
        body, rf'\G([^"]*+")({_STRING_TAIL_PATTERN})', f"$1{STRING_MARK}$2"
    )


def unmark_numbers(value: Column) -> Column:
    """Restore the original numeric literals in a value parsed as a string after `mark_numbers`."""
    restored = F.regexp_replace(value, f'"?{_NUMBER_MARK}([^"]*)"?', "$1")
    return F.when(value.contains(_NUMBER_MARK), restored).otherwise(value)


def number_text(value: Column) -> Column:
    """Return the original literal of a number marked by `mark_numbers`, or null for any other value."""
    return F.when(
        value.startswith(_NUMBER_MARK), F.substr(value, F.lit(len(_NUMBER_MARK) + 1))
    )
