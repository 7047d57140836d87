import random

import numpy as np
import pytest

from civicsky.llm import suffix_trees
from civicsky.llm.substrings import deduplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def deduplicate_brute_force(texts, width):
    seen = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        yield removed_positions, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@pytest.mark.parametrize("width, max_samples", [(20, 10**6), (7, 300), (1, 10**6)])
def test_removed_words_match_brute_force(spark, monkeypatch, width, max_samples):
    monkeypatch.setattr(suffix_trees, "MAX_SAMPLED_SUFFIXES", max_samples)
    rng = random.Random(0)
    passage = generate_words(0, 55)
    overlapping_docs = [
        generate_words(n, 30)
        + passage[n % 40 : n % 40 + 15 + n % 9]
        + generate_words(-n - 100, n % 4)
        for n in range(1, 60)
    ]
    repetitive_docs = [rng.choices("ab", [9, 1], k=200) for _ in range(10)]
    long_doc = generate_words(1000, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(
            " ".join,
            [
                passage,
                *overlapping_docs,
                passage,
                *repetitive_docs,
                long_doc + long_doc[:25],
            ],
        ),
    ]

    results = collect_by_id(
        deduplicate_substrings(documents(spark, enumerate(texts, -5)), width)
    )
    for doc_id, (removed_positions, remaining_words) in enumerate(
        deduplicate_brute_force(texts, width), -5
    ):
        row = results[doc_id]
        assert {
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        } == removed_positions
        assert (row["n_words"], row["n_removed"]) == (
            len(removed_positions) + len(remaining_words),
            len(removed_positions),
        )
        assert words_of(row["text"]) == remaining_words


def test_handles_null_ids_and_duplicate_rows_and_preserves_whitespace(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\ty a  b c\nz\n"),
        (3, "p q r 1"),
        (3, "p q r 2"),
    ]
    results = (
        deduplicate_substrings(with_conflicting_columns(documents(spark, rows)), 3)
        .orderBy("doc_id", "n_removed")
        .collect()
    )
    assert [(row.doc_id, row.n_removed) for row in results] == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 3),
        (3, 0),
        (3, 3),
    ]
    assert results[3].text == "x\n\ty z\n"


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0


def test_partitioner_splits_skewed_word_using_longer_prefixes(spark):
    symbols = np.random.default_rng(0).integers(1, 5000, 40_000).astype(np.int32)
    symbols[::2] = 0
    schema = "doc_id long, variant int, position int, symbols array<int>"
    partitioner = suffix_trees.build_partitioner(
        spark.createDataFrame([(1, 0, 0, symbols.tolist())], schema), 20
    )
    partition_sizes = np.bincount(
        partitioner.groups(symbols, np.arange(len(symbols) - 19), 20)
    )
    assert partition_sizes.max() < 2 * partition_sizes.mean()


def test_leaf_branch_depth_equals_longest_common_prefix_length():
    labels = np.array([[1, 2, 3], [2, 0, 0], [1, 2, 4], [1, 2, 3], [1, 5, 3]], np.int32)
    leaves, depths = suffix_trees.build_subtrees(labels)
    assert (leaves.tolist(), depths.tolist()) == ([0, 3, 2, 4, 1], [0, 3, 2, 1, 0])
