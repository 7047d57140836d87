import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from civicsky.llm import crowds, near_duplicates
from civicsky.llm.components import connected_components
from civicsky.llm.minhash import CirculantMinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def shingles_of(text):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def generate_near_duplicate_texts():
    """Generate variants near the similarity threshold, a transitive chain, texts sharing a prefix, and exact duplicates."""
    rng = random.Random(0)
    passage = generate_words(0, 70)
    variants = [
        apply_random_edits(generate_words(1, 100), rng, rng.randint(1, 3))
        for _ in range(120)
    ]
    chain = [generate_words(2, 400)[start : start + 100] for start in range(0, 300, 6)]
    shared_prefix_docs = [
        passage + generate_words(100 + n // 2, rng.randint(2, 40)) for n in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(
            " ".join,
            variants + chain + shared_prefix_docs + [generate_words(3, 30)] * 40,
        ),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, monkeypatch, large):
    threshold_pct, small_bucket_size = (85, 8) if large else (80, 1)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket_size)
    monkeypatch.setattr(crowds, "FIRST_PIVOTS", small_bucket_size / 2)
    texts = generate_near_duplicate_texts()
    shingles = list(map(shingles_of, texts))
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": label,
            "kept": label == doc_id,
        }
        for doc_id, label in label_connected_components(
            range(len(shingles)), edges
        ).items()
    }
    assert (
        collect_by_id(
            near_duplicates.group_near_duplicates(
                documents(spark, enumerate(texts)), threshold_pct
            )
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_words(0, 104)),
        (2, generate_words(0, 89)),
        (3, generate_words(1, 104)),
        (4, generate_words(1, 88)),
    ]
    groups = collect_by_id(
        near_duplicates.group_near_duplicates(documents(spark, rows), 85)
    )
    assert [groups[doc_id]["component_id"] for doc_id in (1, 2, 3, 4)] == [1, 1, 3, 4]


def test_drop_near_duplicates_handles_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        1,
        3,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=400)
    words = generate_words(0, 4004)
    shingles = minhash.shingle_sets(
        pa.array([" ".join(words[:3004]), " ".join(words[1000:])])
    )
    assert np.mean(
        minhash.signature(shingles[0]) == minhash.signature(shingles[1])
    ) == pytest.approx(0.5, abs=0.04)


def test_connected_components_handles_long_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (2, 1),
        (2, 1),
    ]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "doc_id long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )
