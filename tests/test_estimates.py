"""Tests that compare approximate aggregations, sampling and hotspot clustering with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from civicsky.plans import complaints, estimates
from civicsky.queries import analysis, quality
from civicsky.sources.tables import InputTables
from tests.brute_force import flood_fill
from tests.compare import assert_same_rows, to_rows, get_reference_rows


def test_approx_distinct_keys_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in get_reference_rows("complaint_rows", data_dir):
        if row["unique_key"] is not None and row["ingested_at"]:
            for period in ("All", f"{row['ingested_at']:%Y-%m}"):
                keys_by_period[period].append(row["unique_key"])

    rows = analysis.approx_distinct_keys(spark, data_dir).collect()
    assert sorted((row.period, row.raw_rows) for row in rows) == sorted(
        (p, len(keys_by_period[p])) for p in keys_by_period
    )
    for row in rows:
        exact_count = len(set(keys_by_period[row.period]))
        assert abs(row.distinct_keys - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    hours_by_group = defaultdict(list)
    for row in get_reference_rows("stage_complaints", data_dir):
        if row["resolution_hours"]:
            hours_by_group[row["borough"], row["complaint_date"].replace(day=1)].append(
                row["resolution_hours"]
            )

    rows = analysis.approx_resolution_percentiles(spark, data_dir).collect()
    assert len(rows) == len(hours_by_group)
    for row in rows:
        hours = sorted(hours_by_group[row.borough, row.month_start])
        assert row.resolved == len(hours)
        for quantile, value in [
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ]:
            assert value in hours
            assert bisect_right(hours, value) >= (quantile - 0.005) * len(hours)
            assert bisect_left(hours, value) <= (quantile + 0.005) * len(hours)


def test_approx_percentiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    row_count = 300_000
    rank_expr = f"double(1 + id * 7919 % {row_count})"
    staged_df = spark.range(row_count, numPartitions=24).selectExpr(
        "'Bronx' AS borough",
        "DATE '2025-01-01' AS complaint_date",
        f"{rank_expr} AS resolution_hours",
    )
    row = estimates.estimate_resolution_percentiles(staged_df).first()
    ranks = [row.p50_hours, row.p90_hours, row.p99_hours]
    assert ranks == pytest.approx([150_000, 270_000, 297_000], abs=row_count // 1_000)


def test_frequent_descriptors_are_found_with_counts_within_tolerance(spark, data_dir):
    valid_rows = (
        row
        for row in get_reference_rows("judged_complaints", data_dir)
        if not row["reason"]
    )
    # Use bytes.lower() so that only ASCII letters are lowercased.
    counts = Counter(
        (row["descriptor"] or "").strip(" ").encode().lower().decode()
        for row in valid_rows
    )
    del counts[""]
    total = counts.total()

    frequent_rows = analysis.approx_frequent_descriptors(spark, data_dir).collect()
    assert {row.descriptor for row in frequent_rows} >= {
        text for text in counts if counts[text] >= 0.005 * total
    }
    for row in frequent_rows:
        assert row.total == total
        assert counts[row.descriptor] >= 0.004 * total
        assert abs(row.estimated_count - counts[row.descriptor]) <= 0.001 * total


def test_frequent_descriptors_are_found_when_cardinality_exceeds_sketch_size(spark):
    descriptor_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 256 = 1 THEN 'too few' ELSE string(id) END"
    staged_df = spark.range(400_000, numPartitions=8).selectExpr(
        f"{descriptor_expr} AS descriptor"
    )
    (row,) = estimates.estimate_frequent_descriptors(staged_df).collect()
    assert row.descriptor == "just enough"
    assert abs(row.estimated_count - 2_000) <= 400


def test_review_sample_is_uniform_per_borough_and_independent_of_row_order(
    spark, data_dir
):
    staged_by_key = {
        row["unique_key"]: row
        for row in get_reference_rows("stage_complaints", data_dir)
    }
    sample = to_rows(quality.review_sample(spark, data_dir))
    assert len({row["unique_key"] for row in sample}) == len(sample)
    for row in sample:
        assert all(
            row[name] == staged_by_key[row["unique_key"]][name]
            for name in row.keys() - {"weight"}
        )

    for borough in {row["borough"] for row in staged_by_key.values()}:
        population = sorted(
            row["created_at"]
            for row in staged_by_key.values()
            if row["borough"] == borough
        )
        sampled = sorted(
            row["created_at"] for row in sample if row["borough"] == borough
        )
        assert len(sampled) == min(200, len(population))
        assert {row["weight"] for row in sample if row["borough"] == borough} == {
            len(population) / len(sampled)
        }
        for timestamp in population:
            cdf_values = [
                bisect_left(times, timestamp) / len(times)
                for times in (sampled, population)
            ]
            assert abs(cdf_values[0] - cdf_values[1]) <= 0.17

    repartitioned_df = (
        InputTables(spark, data_dir).read("raw_complaints").repartition(5)
    )
    assert_same_rows(
        estimates.sample_by_borough(complaints.get_current_versions(repartitioned_df)),
        sample,
    )


def test_hotspot_clusters_match_flood_fill(spark, data_dir):
    cells = {
        (row["cell_y"], row["cell_x"]): row
        for row in get_reference_rows("dense_cells", data_dir)
    }
    clusters = defaultdict(list)
    for cell, root_cell in flood_fill(list(cells)).items():
        clusters[root_cell].append(cells[cell])
    expected = []
    for (y, x), members in clusters.items():
        totals = {
            "spot_cells": len(members),
            "spot_complaints": sum(row["complaints"] for row in members),
        }
        expected += [{**row, "spot_y": y, "spot_x": x, **totals} for row in members]
    assert_same_rows(analysis.hotspot_clusters(spark, data_dir), expected)
