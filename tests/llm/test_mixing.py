import random
from collections import Counter

import numpy as np
import pytest

from civicsky.llm import mixing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    words_of,
)


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_weights_cycle_over_sources_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark,
        [
            (n, "a", "en", source)
            for n, source in enumerate(["b", None, "Z", "é", "a", "b"])
        ],
    )
    assert dict(mixing.assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_budget_from_capped_sources(spark, large):
    sizes = {"a": 10, "b": 40, "c": 150, "wordless": 0, "unweighted": 40}
    docs = documents(
        spark,
        [
            (n, "w " * size, "en", source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    weights_df = weights(
        spark, [("a", 50.0), ("b", 2.0), ("c", 1.0), ("wordless", 9.0), ("absent", 9.0)]
    )
    targets = dict(
        mixing.plan_mix(docs, weights_df, total_share=1.25)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"a": 20, "b": 80, "c": 200, "wordless": 0, "unweighted": 0}
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randint(1, 60) for _ in range(400))]
    rows = [
        (n, text, None, rng.choice(["hot", "hot", "cold", None]))
        for n, text in enumerate(texts)
    ]
    weights_df = weights(spark, [("hot", 1.0), ("cold", 1.0), (None, 0.5)])
    plan = collect_by_id(mixing.plan_mix(documents(spark, rows), weights_df))

    assert [plan[n]["size"] for n in range(len(texts))] == [
        len(words_of(text)) for text in texts
    ]
    for source in ("hot", "cold", None):
        source_rows = [row for row in plan.values() if row["source"] == source]
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 30.001
        )
        assert all(
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            for row in source_rows
        )
    assert (
        collect_by_id(
            mixing.plan_mix(documents(spark, rows[::-1], partitions=5), weights_df)
        )
        == plan
    )


def test_pivotal_rounding_preserves_inclusion_probabilities_and_total_size():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 1.0, 0.0, 0.4])
    sizes = np.array([5, 1, 20, 7, 3, 3, 0])
    rng = np.random.default_rng(0)
    samples = np.array(
        [mixing.pivotal_rounding(probabilities, sizes, rng) for _ in range(4000)]
    )
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.03)
    assert samples @ sizes == pytest.approx(probabilities @ sizes, abs=1e-5)
    assert (samples % 1 > 0).sum(axis=1).max() == 1


def test_apply_mix_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b", None, None),
        (1, "a", None, None),
        (1, "a", None, None),
        (2, "c d", "en", "out"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs, weights(spark, [(None, 1.0)]), total_share=3)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * docs.filter("source IS NULL").collect()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1,))).count() == 0
