"""Tests that incrementally updated tables match a full rebuild, regardless of how the raw rows are batched."""

from datetime import date, timedelta

import pytest

from civicsky.jobs import review, upserts
from civicsky.jobs.refresh import MartRefresh
from civicsky.plans import estimates, mart
from civicsky.sources.store import VersionLog
from civicsky.sources.tables import InputTables
from civicsky.warehouse import MART, RAW_COMPLAINTS, RAW_WEATHER, Warehouse
from tests.compare import assert_same_rows
from tests.samples import NOON, make_complaint, make_df, reading


def append_rows(warehouse: Warehouse, table_name: str, rows: list[dict]) -> None:
    warehouse.table(table_name).append(make_df(warehouse.spark, table_name, rows))


def append_in_three_batches(warehouse: Warehouse, data_dir: str):
    """Append the raw rows from `data_dir` in three out-of-order batches, yielding after each."""
    for batch_index in range(3):
        for table_name in (RAW_COMPLAINTS, RAW_WEATHER):
            raw_df = InputTables(warehouse.spark, data_dir).read(table_name)
            warehouse.table(table_name).append(
                raw_df.filter(f"pmod(ingest_id, 3) = {batch_index}")
            )
        yield


def test_refresh_replaces_only_affected_days_and_can_be_retried_after_crash(
    warehouse, monkeypatch
):
    def get_counts_by_day() -> dict[int, int]:
        return {
            row.complaint_date.day: row.complaint_count
            for row in warehouse.table(MART).read().collect()
        }

    def fail_commit(*_):
        raise OSError("made-up crash")

    append_rows(
        warehouse,
        RAW_COMPLAINTS,
        [
            make_complaint(day, str(day), f"2025-06-0{day}T08:00:00")
            for day in range(1, 6)
        ],
    )
    MartRefresh.of(warehouse).update()
    date_update = make_complaint(6, "1", "2025-06-02T09:00:00")
    invalid_update = make_complaint(7, "3", "unreadable")
    stale_update = make_complaint(
        8, "4", "2025-06-09T08:00:00", at=NOON - timedelta(days=1)
    )
    append_rows(warehouse, RAW_COMPLAINTS, [date_update, invalid_update, stale_update])
    append_rows(warehouse, RAW_WEATHER, [reading(1, "2025-06-05", "TMAX", 30)])

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionLog, "commit", fail_commit)
        MartRefresh.of(warehouse).update()
    assert get_counts_by_day() == dict.fromkeys(range(1, 6), 1)

    assert MartRefresh.of(warehouse).refresh_touched_days() == [
        date(2025, 6, day) for day in (1, 2, 3, 5)
    ]
    assert get_counts_by_day() == {2: 2, 4: 1, 5: 1}
    assert [part.rows for part in warehouse.table(MART).parts] == [5, 2]
    assert MartRefresh.of(warehouse).refresh_touched_days() == []


@pytest.mark.parametrize(
    "update",
    [
        lambda warehouse: MartRefresh.of(warehouse).update(),
        upserts.update_current_complaints,
        upserts.update_latest_readings,
    ],
)
def test_next_update_recovers_from_crash_after_first_commit(
    spark, warehouse, tmp_path, awkward, update
):
    def commit_and_crash(version_log, description):
        original_commit(version_log, description)
        raise OSError("made-up crash")

    batches = append_in_three_batches(warehouse, awkward)
    original_commit = VersionLog.commit
    next(batches)
    update(warehouse)
    next(batches)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(VersionLog, "commit", commit_and_crash)
        update(warehouse)
    next(batches)
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at once")).create(
        InputTables(spark, awkward)
    )
    assert_same_rows(update(warehouse), update(full_load_warehouse))


def test_incremental_refresh_requires_existing_mart(warehouse):
    with pytest.raises(ValueError, match="rebuild"):
        MartRefresh.of(warehouse).refresh_touched_days()


@pytest.mark.parametrize(
    "update", [upserts.update_current_complaints, upserts.update_latest_readings]
)
def test_out_of_order_and_replayed_upserts_match_full_load(
    spark, warehouse, tmp_path, awkward, update
):
    for _ in append_in_three_batches(warehouse, awkward):
        update(warehouse)
    next(append_in_three_batches(warehouse, awkward))
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at once")).create(
        InputTables(spark, awkward)
    )
    assert_same_rows(update(warehouse), update(full_load_warehouse))


def test_key_sketches_merge_to_one_per_day_across_loads(spark, warehouse, awkward):
    for _ in append_in_three_batches(warehouse, awkward):
        stored_df = review.update_key_sketches(warehouse)
    expected_df = estimates.build_daily_key_sketches(
        InputTables(spark, awkward).read(RAW_COMPLAINTS)
    )
    select_exprs = ("load_date", "raw_rows", "hll_sketch_estimate(key_sketch) AS keys")
    assert_same_rows(
        stored_df.selectExpr(*select_exprs), expected_df.selectExpr(*select_exprs)
    )
