import random
import re
from collections import Counter

import numpy as np
import pytest

from civicsky.llm import quality, queries, sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_echo_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def generate_markup(seed):
    return [f"<{word}>" for word in generate_words(seed, 120)]


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "b# ", "é\n", "\n", " \n", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(5, 150))) for _ in range(200)),
    ]
    results = collect_by_id(
        quality.evaluate_quality(documents(spark, enumerate(texts)))
    )
    for doc_id, expected in enumerate(map(brute_force, texts)):
        assert {name: results[doc_id][name] for name in expected} == expected
        assert not (results[doc_id]["kept"] and expected["base_failed"])


def test_thresholds_are_per_group_and_small_groups_fall_back_to_coarser_sketches(
    spark, large
):
    rows = [
        *((n, generate_words(n, 120), "en", "news") for n in range(150)),
        *((n, generate_markup(n), "en", "markup") for n in range(200, 240)),
        *((n, generate_markup(n), None, f"small{n % 8}") for n in range(300, 332)),
        *((n, generate_words(n, 120), "de", "news") for n in range(400, 500)),
        (1001, generate_markup(0), "en", "news"),
        (1002, generate_markup(0), "en", "markup"),
        (1003, generate_markup(0), "en", None),
        (1004, generate_markup(0), None, None),
        (1005, generate_markup(0), "rare", "rare"),
    ]
    rejected = collect_by_id(
        quality.evaluate_quality(documents(spark, rows)).filter("NOT kept")
    )
    assert rejected.keys() == {1001, 1003, 1005}
    assert "symbols" in rejected[1001]["failed_signals"]


def test_filter_decisions_match_quality_labels(spark, typical):
    labelled_df = queries.quality_verdicts(spark, typical).join(
        queries.read_table(spark, typical, "labels"), "doc_id"
    )
    decisions_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    pass_rates = dict(decisions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_filter_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    valid_text = generate_words(0, 50)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (None, valid_text),
                (None, None),
                (1, valid_text),
                (1, valid_text),
                (1, "short"),
            ],
        )
    )
    assert Counter(quality.filter_by_quality(docs).collect()) == Counter(
        docs.filter("n_chars > 10").collect()
    )
    assert quality.evaluate_quality(documents(spark, [])).count() == 0


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    df = spark.createDataFrame(
        [(0, None), *enumerate(values.tolist())], "id long, value double"
    )
    sketches_df = sketches.build_quantile_sketches(
        df.selectExpr("0 AS whole", "id % 7 AS part", "value"),
        ["whole", "part"],
        "value",
    )
    estimates = sketches.estimate_quantiles(
        sketches.merge(sketches_df, ["whole"]), ["whole"], {"low": 0.1, "high": 0.99}
    ).first()
    exact_quantiles = np.quantile(values, [0.1, 0.99], method="inverted_cdf")
    assert estimates["count"] == 3000
    assert [estimates.low, estimates.high] == pytest.approx(
        exact_quantiles, rel=sketches.RELATIVE_ERROR
    )
