"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "  Tab\tand\r\nbreak  ",
    "no\u00a0break \u2003 İstanbul ΟΔΟΣ Straße e\u0301 \u0301x 𝒳😀 \x00 \x1c",
    "12345 !!! ...",
    "x" * 30_000,
    "again " * 60,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size count kept copies words other score bucket start group row name variant shingles".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: int, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples. `text` may be a list of words."""

    def build_row(doc_id, text, lang="en", source="web"):
        text = " ".join(text) if isinstance(text, list) else text
        return doc_id, text, lang, source, None if text is None else len(text)

    return spark.createDataFrame(
        [build_row(*row) for row in rows], DOCUMENT_SCHEMA
    ).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
