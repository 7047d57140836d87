"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

from civicsky.llm import queries
from civicsky.llm.personal_data import find_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mask_texts(spark, *texts):
    return [
        row.text
        for row in find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_high_confidence_pii_types_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.-_+ (1😀é\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000255",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        " order ",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:8],
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(500)),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_id(queries.personal_data_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        assert results[doc_id]["spans"].startswith(",".join(spans))
        assert (
            results[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        for pii_type in REFERENCE_RULES:
            assert results[doc_id][f"n_{pii_type}"] == sum(
                span.startswith(pii_type) for span in spans
            )


def test_masks_cards_and_ibans_only_with_valid_checksums(spark):
    invalid = ["4111111111111112", "GB83 WEST 1234 5698 7654 32"]
    valid = [
        "4111111111111111",
        "to GB82 WEST 1234 5698 7654 32.",
        "DE89370400440532013000",
    ]
    assert mask_texts(spark, *invalid, *valid) == [
        *invalid,
        "[CARD]",
        "to [IBAN].",
        "[IBAN]",
    ]


def test_iban_span_excludes_trailing_uppercase_and_numeric_tokens(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    suffixes = [" BIC follows", " EUR 20", " 2031", " A. Person"]
    texts = [iban + suffix for iban in ibans for suffix in suffixes]
    assert mask_texts(spark, *texts, " ".join(ibans)) == [
        *(f"[IBAN]{suffix}" for _ in ibans for suffix in suffixes),
        "[IBAN] [IBAN] [IBAN] [IBAN]",
    ]


def test_context_words_determine_masking_of_low_confidence_spans(spark):
    secret = "f0" * 20
    texts = [
        f'token = "{secret}"',
        secret,
        "Call 212-555-0100",
        "212-555-0100",
        "078-05-1120",
        "order 078-05-1120",
    ]
    assert mask_texts(spark, *texts) == [
        'token = "[SECRET]"',
        secret,
        "Call [LOCAL_PHONE]",
        texts[3],
        "[SSN]",
        texts[5],
    ]


def test_context_words_adjust_scores_of_high_confidence_spans(spark):
    results = collect_by_id(
        find_personal_data(
            documents(spark, enumerate(["1.2.3.4", "host 1.2.3.4", "version 1.2.3.4"]))
        )
    )
    assert [results[doc_id]["spans"][0]["score"] for doc_id in range(3)] == [
        0.75,
        1.0,
        0.55,
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_characters(spark):
    assert mask_texts(spark, "\ufeff😀 a@10.0.0.1.org\ufeff 𝒳 1.1.1.1") == [
        "\ufeff😀 [EMAIL]\ufeff 𝒳 [IP]"
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "+1" + "(" * 300_000]
    texts = [*runs, "a@" + "b." * 100_000, "é a@b.c " * 20_000]
    assert mask_texts(spark, *texts) == [*runs, "[EMAIL].", "é [EMAIL] " * 20_000]


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [(None, None), (None, None)]))
    assert find_personal_data(docs).collect() == [(None, [], "")] * 2
    assert find_personal_data(documents(spark, [])).count() == 0
