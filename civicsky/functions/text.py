"""Cleaning and normalization of the feed's free-text fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicsky import rules

SEPARATOR_PATTERN = r"([^\p{L}\p{N}])"
# Java's `$` would also accept a trailing line break.
ZIP_CODE_PATTERN = r"^[0-9]{5}\z"
BOROUGH_ALIASES = {
    alias: name
    for name, code in rules.BOROUGH_CODES.items()
    for alias in (name.upper(), code)
}

# Unicode whitespace and the four information separators; U+3000 is the highest such code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SIMPLE_TITLE_CASE_PATTERN = r"^(?:[A-Z0-9][\p{Ll}0-9]*+(?:[ -/]++|\z))*+\z"


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike `trim`, which only removes spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and digits, so 'HEAT/HOT WATER' becomes 'Heat/Hot Water'.

    `initcap` starts a word only after a space, so a space is lent to every separator and taken back.
    Most texts arrive in the right case and are spared that work.
    """
    titled = F.regexp_replace(
        F.initcap(F.regexp_replace(text, SEPARATOR_PATTERN, "$1 ")),
        SEPARATOR_PATTERN + " ",
        "$1",
    )
    return F.when(text.rlike(_SIMPLE_TITLE_CASE_PATTERN), text).otherwise(titled)


def standard_type(raw_type: Column) -> Column:
    """Trim and title-case the complaint type for reporting."""
    return title_case(F.trim(raw_type))


def type_key(raw_type: Column) -> Column:
    """Build a cheap grouping key. Two keys are equal if and only if their `standard_type` values are.

    Title casing is the most expensive cleaning step. Grouping by this key and then calling
    `type_from_key` runs it once per group instead of once per complaint.
    """
    trimmed = F.trim(raw_type)
    titled = standard_type(raw_type)
    key = F.when(_is_ascii(trimmed), F.lower(trimmed)).when(
        _is_ascii(titled), F.lower(titled)
    )
    return key.otherwise(titled)


def type_from_key(key: Column) -> Column:
    """Convert a `type_key` value to its standard complaint type."""
    return F.when(_is_ascii(key), title_case(key)).otherwise(key)


def standard_borough(raw_borough: Column) -> Column:
    """Map a borough name or code to its canonical name, ignoring case. Null or unmatched values become 'Unknown'."""
    lookup = F.map_from_arrays(
        F.lit(list(BOROUGH_ALIASES)), F.lit(list(BOROUGH_ALIASES.values()))
    )
    return F.coalesce(
        F.try_element_at(lookup, F.upper(F.trim(raw_borough))),
        F.lit(rules.UNKNOWN_BOROUGH),
    )


def valid_zip(text: Column) -> Column:
    """Return `text` if it is exactly five ASCII digits, otherwise null."""
    return F.when(text.rlike(ZIP_CODE_PATTERN), text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.when(_is_ascii(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalize_words(text: Column) -> Column:
    """Normalize to lowercase, single-spaced words without digits or punctuation. Null becomes ''."""
    return F.coalesce(
        F.trim(F.regexp_replace(F.lower(text), r"\P{L}+", " ")), F.lit("")
    )


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)
