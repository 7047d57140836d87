"""Tests for the shared operators against brute-force results, covering both hot-key and default code paths."""

import random
from datetime import timedelta
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicsky.operators import skew
from civicsky.operators.grid import label_connected_cells
from civicsky.operators.ordering import with_row_index
from civicsky.operators.percentiles import exact_percentiles
from civicsky.operators.stretches import build_state_intervals
from civicsky.queries import analysis, loading, quality
from tests.brute_force import flood_fill
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import NOON, make_complaint, make_df


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force large-data code paths on small inputs: zero the hot-key row minimum and disable partition coalescing."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_find_hot_keys_returns_only_keys_that_skew_a_partition(spark):
    key_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(300_000).withColumn("key", key_col)
    assert skew.find_hot_keys(df, "key") == ["hot"]
    assert skew.find_hot_keys(df, "id") == []


def test_large_lookup_is_broadcast_only_for_hot_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    joined_rows = skew.join_lookup(
        df, spark.range(2_000).selectExpr("id AS key", "-id AS value"), ["key"]
    ).collect()
    assert sorted(row.id for row in joined_rows) == list(range(3_000))
    assert all(
        row.value == (-row.key if row.key < 2_000 else None) for row in joined_rows
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    lookup_df = spark.range(2_000).selectExpr("id % 1000 AS key", "id AS value")
    salted_df = skew.join_salted(
        df, lookup_df, "key", skew.find_hot_keys(df, "key"), "id"
    )
    assert_same_rows(salted_df, df.join(lookup_df, "key"))
    assert (
        len(
            {
                part_id
                for key, part_id in salted_df.select(
                    "key", F.spark_partition_id()
                ).collect()
                if key == 7
            }
        )
        > 3
    )


def test_row_index_is_contiguous_across_partitions(spark, as_if_large):
    df = spark.range(500).withColumn("tied", F.col("id") % 3)
    indexed_rows = (
        with_row_index(df, F.desc("tied"), "id").orderBy("row_index").collect()
    )
    assert [row.id for row in indexed_rows] == sorted(
        range(500), key=lambda row_id: (-(row_id % 3), row_id)
    )
    assert [(row.row_index, row.row_total) for row in indexed_rows] == [
        (index, 500) for index in range(500)
    ]


@pytest.mark.parametrize("chance_of_change", [0, 0.01, 0.6])
def test_state_intervals_are_merged_across_blocks(spark, as_if_large, chance_of_change):
    rng, raw_rows, expected = random.Random(5), [], []
    for key, row_count in {"hot": 900, "warm": 300, "calm": 4, "once": 1}.items():
        status, key_rows = None, []
        for i in range(row_count):
            status = (
                rng.choice(["Open", "Closed", None])
                if rng.random() < chance_of_change
                else status
            )
            key_rows.append(
                make_complaint(
                    len(raw_rows) + i, key, at=NOON + timedelta(i // 200), status=status
                )
            )
        status_runs = [
            list(run) for _, run in groupby(key_rows, lambda row: row["status"])
        ]
        for version, run in enumerate(status_runs, 1):
            expected.append(
                {
                    "unique_key": key,
                    "version": version,
                    "status": run[0]["status"],
                    "valid_from": run[0]["ingested_at"],
                    "valid_to": (
                        status_runs[version][0]["ingested_at"]
                        if version < len(status_runs)
                        else None
                    ),
                    "deliveries": len(run),
                }
            )
        raw_rows += key_rows
    rng.shuffle(raw_rows)
    assert_same_rows(
        build_state_intervals(
            make_df(spark, "raw_complaints", raw_rows), "unique_key", ["status"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query", [quality.complaint_status_history, loading.quarantine_rejected_complaints]
)
def test_hot_key_path_matches_reference_sql(spark, as_if_large, awkward, query):
    assert_matches_sql(query(spark, awkward), query.__name__, awkward)


@pytest.mark.parametrize(
    "query",
    [
        loading.refresh_mart_incremental,
        loading.upsert_current_complaints,
        analysis.resolution_percentiles_by_type,
    ],
)
def test_results_match_reference_sql_above_broadcast_threshold(
    spark, monkeypatch, settings, awkward, query
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, awkward), query.__name__, awkward)


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.lognormal(2, 3, 5_000),
        "one band": 100 + rng.random(700) / 1_000,
        "ties": rng.choice([1.0, 2.0, 50.0], 301),
        "pair": np.array([1e-6, 1e6]),
        None: np.array([3.5]),
    }
    quantiles = {"lowest": 0, "median": 0.5, "tail": 0.99, "highest": 1}
    table = pa.Table.from_pylist(
        [{"kind": key, "hours": v} for key, values in groups.items() for v in values]
    )
    expected = [
        {
            "kind": key,
            "size": len(values),
            **{name: np.quantile(values, p) for name, p in quantiles.items()},
        }
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(spark.createDataFrame(table), "kind", "hours", quantiles),
        expected,
    )


@pytest.mark.parametrize("tile_size", [2, 64])
@pytest.mark.parametrize("shape", ["scattered", "snake", "edges"])
def test_connected_components_match_flood_fill(spark, shape, tile_size):
    y_range = range(100, 140)
    x_range = range(-20, 20)
    rng = random.Random(8)
    is_filled = {
        "scattered": lambda y, x: rng.random() < 0.38,
        "snake": lambda y, x: y % 2 == 0
        or x == (x_range[0] if y % 4 == 1 else x_range[-1]),
        "edges": lambda y, x: x in (x_range[0], x_range[-1]),
    }[shape]
    cells = [cell for cell in product(y_range, x_range) if is_filled(*cell)]
    table = pa.table(dict(zip(["cell_y", "cell_x"], zip(*cells))))
    labelled_rows = label_connected_cells(
        spark.createDataFrame(table), y_range, x_range, tile_size
    ).collect()
    assert len(labelled_rows) == len(cells)
    assert {
        (row.cell_y, row.cell_x): (row.spot_y, row.spot_x) for row in labelled_rows
    } == flood_fill(cells)
