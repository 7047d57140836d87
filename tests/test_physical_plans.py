"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import random
import re

import pytest
from pyspark.sql import DataFrame

from civicsky.jobs import load, refresh
from civicsky.jobs.refresh import MartRefresh
from civicsky.queries import analysis, dashboard, quality, staging
from civicsky.queries.inputs import Inputs
from civicsky.session import overridden
from civicsky.sources import complaint_feed, weather_feed
from civicsky.warehouse import RAW_COMPLAINTS
from tests.samples import make_complaint, make_df, write_tables


def get_final_plan(df: DataFrame) -> list[str]:
    """Execute the DataFrame and return the operators of its final physical plan, root first."""
    df.collect()
    plan_text = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return [
        re.sub(r"^[\s:+-]*(\*\(\d+\) )?", "", line) for line in plan_text.splitlines()
    ]


def find_operators(plan: list[str], name: str) -> list[str]:
    return [line for line in plan if line.startswith(name)]


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "10000")


def test_staging_partially_deduplicates_before_single_shuffle(spark, typical):
    plan = get_final_plan(staging.stage_complaints(spark, typical))
    (shuffle,) = find_operators(plan, "Exchange")
    assert re.match(r"WindowGroupLimit .* Partial", plan[plan.index(shuffle) + 1])


def test_weather_is_scanned_and_shuffled_once(spark, typical):
    plan = get_final_plan(staging.stage_weather_daily(spark, typical))
    (scan,) = find_operators(plan, "FileScan")
    assert "In(station_name" in scan and "attributes" not in scan
    assert len(find_operators(plan, "Exchange")) == 1


def test_report_scan_prunes_unused_columns(spark, typical):
    (scan,) = find_operators(
        get_final_plan(dashboard.executive_summary(spark, typical)), "FileScan"
    )
    columns = re.findall(r"(\w+):", scan.split("ReadSchema:")[1])
    assert columns == ["ingest_id", "ingested_at", "unique_key", "created_date"]


def test_slicer_filters_are_pushed_down_to_mart_scan(spark, typical):
    sliced_df = dashboard.sliced_type_totals(
        spark, typical, borough="Bronx", temp_category=None
    )
    plan = sliced_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(borough,Bronx)" in plan and "EqualTo(temp_category" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.borough_spellings,
        quality.infer_unknown_borough,
        quality.mart_restatements,
        quality.review_sample,
        quality.station_agreement,
        dashboard.slicer_totals,
        dashboard.type_by_temp_category,
        analysis.monthly_type_trend,
        analysis.top_types_per_zip,
    ],
)
def test_no_raw_table_is_scanned_twice(spark, typical, query):
    plan = get_final_plan(query(spark, typical))
    scanned_tables = [
        re.search(r"\w+\.parquet", scan)[0] for scan in find_operators(plan, "FileScan")
    ]
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


def test_response_body_is_parsed_once_and_never_shuffled(spark, typical):
    inputs = Inputs(spark, typical)
    pages_df = inputs.read("complaint_pages")
    responses_df = weather_feed.with_stations(
        inputs.read("weather_responses"), inputs.read("stations")
    )
    # The weather feed's four extra from_json calls are a fallback, evaluated only for irregular response bodies.
    for feed, landing_df, expected_parser_count in [
        (complaint_feed, pages_df, 1),
        (weather_feed, responses_df, 5),
    ]:
        for plan in (
            get_final_plan(feed.audit(landing_df)),
            get_final_plan(feed.parse(landing_df)),
        ):
            assert "\n".join(plan).count("from_json(") == expected_parser_count
            assert not find_operators(plan, "Exchange")


def test_load_reads_each_response_body_once(spark, warehouse, typical):
    pages_df = Inputs(spark, typical).read("complaint_pages")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        load.load_complaints(
            warehouse, pages_df.mapInArrow(count_rows, pages_df.schema)
        ).rows_appended
        > 0
    )
    assert rows_read.value == pages_df.count()


def test_incremental_refresh_joins_bucketed_versions_without_shuffling_them(
    spark, typical, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Inputs(spark, typical).warehouse()
    plans = []
    original_materialize = refresh.materialize
    MartRefresh.of(warehouse).update()
    existing_key = warehouse.table(refresh.MART_VERSIONS).read().first().unique_key
    warehouse.table(RAW_COMPLAINTS).append(
        make_df(spark, RAW_COMPLAINTS, [make_complaint(10**12, existing_key, at=None)])
    )
    settings("spark.sql.shuffle.partitions", "20")
    monkeypatch.setattr(
        refresh,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    MartRefresh.of(warehouse).update()

    assert len(plans) == 1
    for plan in (*plans, get_final_plan(MartRefresh.of(warehouse).versions.read())):
        assert not any(
            "raw_complaints" in scan for scan in find_operators(plan, "FileScan")
        )
        operators = [
            line for line in plan if re.match(r"FileScan|Exchange|\w+Join", line)
        ]
        bucketed_scan_parents = [
            operators[i - 1]
            for i, line in enumerate(operators)
            if "Bucketed: true" in line
        ]
        assert bucketed_scan_parents and all(
            re.match(r"\w+Join", parent) for parent in bucketed_scan_parents
        )


def test_view_joins_bucketed_snapshot_without_shuffling_it(spark, warehouse, settings):
    settings(
        "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism + 1)
    )
    warehouse.register_views()
    warehouse.table(RAW_COMPLAINTS).append(
        make_df(spark, RAW_COMPLAINTS, [make_complaint(1, "a"), make_complaint(2, "b")])
    )
    warehouse.renew_snapshot(RAW_COMPLAINTS)
    warehouse.table(RAW_COMPLAINTS).append(
        make_df(spark, RAW_COMPLAINTS, [make_complaint(3, "a")])
    )

    plan = get_final_plan(spark.table("stg_complaints").select("borough"))
    join, scan = [
        line for line in plan if re.match(r"FileScan|Exchange|\w+Join", line)
    ][:2]
    assert (
        re.match(r"\w+Join", join)
        and "Bucketed: true" in scan
        and "zip_code" not in scan
    )


def test_raw_complaint_scans_use_small_splits_regardless_of_core_count(
    spark, tmp_path, settings
):
    rng = random.Random(1)  # Synthetic, incompressible descriptors: 40 MB in total
    rows = [
        make_complaint(i, str(i), descriptor=rng.randbytes(50_000).hex())
        for i in range(400)
    ]
    inputs = Inputs(spark, write_tables(tmp_path, raw_complaints=rows))
    raw_table = inputs.warehouse().table(RAW_COMPLAINTS)
    for split_size, min_partitions in [("1g", 3), ("5MB", 8)]:
        settings("spark.sql.files.maxPartitionBytes", split_size)
        with overridden(spark, "spark.sql.files.minPartitionNum", "1"):
            for df in (inputs.read(RAW_COMPLAINTS), raw_table.read()):
                assert (
                    df.sparkSession is spark
                    and df.rdd.getNumPartitions() >= min_partitions
                    and df.count() == len(rows)
                )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_scans_tolerate_startup_config_set_after_session_creation(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    inputs = Inputs(
        session, write_tables(tmp_path, raw_complaints=[make_complaint(1, "a")])
    )
    assert (inputs.staged().count(), inputs.pages().count()) == (1, 0)
