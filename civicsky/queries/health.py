"""Pipeline health queries over the run history."""

from pyspark.sql import DataFrame, SparkSession

from civicsky.plans import health
from civicsky.queries.inputs import Inputs


def last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent runs with their loaded row counts."""
    return health.last_runs(Inputs(spark, data_dir).read("run_log"))


def last_run_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted timestamp of the latest run, with the run count and number of rows loaded."""
    return health.build_last_run_card(Inputs(spark, data_dir).read("run_log"))


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days without a successful run. Failed runs only show up as gaps in the run log."""
    inputs = Inputs(spark, data_dir)
    return health.find_missed_run_days(
        inputs.read("run_log"), inputs.read("raw_complaints")
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts in the run log against the raw tables."""
    inputs = Inputs(spark, data_dir)
    return health.reconcile_row_counts(
        *map(inputs.read, ("run_log", "raw_complaints", "raw_weather"))
    )
