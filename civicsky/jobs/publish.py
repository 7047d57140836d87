"""Publish dashboard datasets and a paginated JSON feed for consumers outside Spark.

Each release is written to a new directory and becomes current only after the write completes.
Consumers can locate it with `Warehouse.current_release`.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from civicsky import rules, schemas
from civicsky.functions.times import timestamp_ntz_literal
from civicsky.jobs.refresh import MartRefresh
from civicsky.jobs.steps import run_concurrently
from civicsky.operators.ordering import repartition_round_robin, with_row_index
from civicsky.plans import (
    complaints,
    health,
    quality,
    resolution,
    volume,
    weather_effects,
)
from civicsky.scratch import ScratchScope, materialize
from civicsky.warehouse import RAW_COMPLAINTS, RUN_LOG, Warehouse

DASHBOARD = "dashboard"
COMPLAINT_EXPORT = "complaint_export"

_MART_DATASETS = {
    "executive_summary": volume.executive_summary,
    "borough_breakdown": volume.borough_breakdown,
    "daily_trend": volume.daily_trend,
    "weather_vs_volume": weather_effects.borough_days,
    "volume_by_temp_category": weather_effects.volume_by_temperature,
    "volume_by_precip_category": weather_effects.volume_by_precipitation,
    "resolution_by_borough": resolution.by_borough,
    "complaints_by_weekday": volume.by_weekday,
    "type_borough_matrix": volume.type_borough_matrix,
    "slowest_types": resolution.slowest_types,
    "run_quality_checks": quality.mart_checks,
}


def publish_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write all dashboard datasets from one up-to-date mart snapshot and read them back."""
    # Open the run log first so it cannot include runs whose rows are missing from the mart.
    spark = warehouse.spark
    releases = warehouse.releases(DASHBOARD)
    run_log = warehouse.table(RUN_LOG)
    release_dir = releases.new_folder()
    mart_df = MartRefresh.of(warehouse).update()
    datasets = {name: transform(mart_df) for name, transform in _MART_DATASETS.items()}
    datasets["last_runs"] = health.last_runs(
        run_log.read().select(*schemas.RUN_LOG.names)
    )

    def write_dataset(name: str) -> DataFrame:
        datasets[name].write.parquet(f"{release_dir}/{name}")
        return spark.read.schema(datasets[name].schema).parquet(f"{release_dir}/{name}")

    published_dfs = run_concurrently(
        spark, *(partial(write_dataset, name) for name in datasets)
    )
    releases.commit({"folder": release_dir})
    return dict(zip(datasets, published_dfs))


def export_complaints(
    warehouse: Warehouse,
    run_date: date,
    lookback_days: int = rules.BACKFILL_LOOKBACK,
    page_size: int = rules.FEED_PAGE_SIZE,
) -> DataFrame:
    """Export cleaned complaints created after the lookback cutoff, newest first, and read them back.

    Each page is one JSON array in a `page_no=N` partition. Pages are written line by line, with the
    brackets attached to the first and last records, so no task holds a full page in memory.
    """
    staged_df = complaints.stage(warehouse.table(RAW_COMPLAINTS).read())
    recent_df = staged_df.filter(
        F.col("created_at")
        > timestamp_ntz_literal(run_date - timedelta(days=lookback_days))
    )
    row_index = F.col("row_index")
    position = F.col("row_index") % page_size
    is_last_in_page = (position == page_size - 1) | (
        row_index == F.col("row_total") - 1
    )
    json_line = F.concat(
        F.when(position == 0, "[").otherwise(""),
        F.to_json(F.struct(*staged_df.columns), {"ignoreNullFields": "false"}),
        F.when(is_last_in_page, "]").otherwise(","),
    )
    releases = warehouse.releases(COMPLAINT_EXPORT)
    release_dir = releases.new_folder()
    with ScratchScope():
        numbered_df = with_row_index(
            materialize(recent_df), F.desc("created_at"), "unique_key"
        )
        paged_df = repartition_round_robin(
            numbered_df.withColumn(
                "page_no", F.floor(row_index / page_size).cast("int")
            ),
            "page_no",
        )
        lines_df = paged_df.sortWithinPartitions("page_no", "row_index").select(
            "page_no", json_line
        )
        lines_df.write.partitionBy("page_no").option("maxRecordsPerFile", 0).text(
            release_dir
        )
    releases.commit({"folder": release_dir})
    return _read_pages(warehouse.spark, release_dir, staged_df.schema)


def _read_pages(spark: SparkSession, release_dir: str, schema: StructType) -> DataFrame:
    pages_df = spark.read.schema("value string").text(release_dir, wholetext=True)
    page_no = F.regexp_extract("_metadata.file_path", r"/page_no=(\d+)/[^/]*$", 1).cast(
        "int"
    )
    entries = F.posexplode(F.from_json("value", ArrayType(schema))).alias(
        "position", "complaint"
    )
    return pages_df.select(page_no.alias("page_no"), entries).select(
        "complaint.*", "page_no", "position"
    )
