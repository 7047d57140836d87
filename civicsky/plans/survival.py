"""Kaplan-Meier estimate of the share of complaints still open at each age.

Mean resolution times exclude open complaints, which understates them for slow types. Here, open
complaints are right-censored and remain at risk for as long as they have been observed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky.plans import complaints

_MINUTES_PER_DAY = 24 * 60


def estimate_survival_curve(raw: DataFrame) -> DataFrame:
    """Compute at-risk, closed and censored counts and the share still open, per type and age in days (rounded up).

    The estimate steps at each exact time to closure. At-risk counts are accumulated across minutes of age and
    then within each minute, so window sizes are bounded by time range and precision, not by complaint volume.
    """
    durations = _count_by_duration(raw).withColumn(
        "minute", F.ceil(F.col("seconds") / 60).cast("long")
    )
    survivors_by_minute = (
        durations.groupBy("type", "minute")
        .agg(*_outcome_sums())
        .select(
            "type",
            "minute",
            (_at_risk_count("minute", "type") - _exit_count()).alias("outlasting"),
        )
    )
    at_risk = F.col("outlasting") + _at_risk_count("seconds", "type", "minute")
    daily_survival = (
        durations.join(survivors_by_minute, ["type", "minute"])
        .withColumn("surviving", 1 - F.col("closed") / at_risk)
        .groupBy(
            "type",
            F.ceil(F.col("minute") / _MINUTES_PER_DAY).cast("int").alias("age_days"),
        )
        .agg(*_outcome_sums(), F.product("surviving").alias("surviving"))
    )
    return daily_survival.select(
        "type.complaint_type",
        "age_days",
        _at_risk_count("age_days", "type").alias("at_risk"),
        "closed",
        "censored",
        F.product("surviving")
        .over(Window.partitionBy("type").orderBy("age_days"))
        .alias("share_open"),
    )


def _count_by_duration(raw: DataFrame) -> DataFrame:
    """Count closed and censored (still open at the last load) complaints per `type` and duration in `seconds`.

    The type is wrapped in a struct to make it a null-safe join key.
    """
    created_at, closed_at, censor_time = map(
        F.col, ("created_at", "closed_at", "horizon")
    )
    is_closed = F.coalesce(closed_at <= censor_time, F.lit(False))
    duration_seconds = (F.least(closed_at, censor_time) - created_at).cast(
        "decimal(18,6)"
    )
    return (
        complaints.stage(raw, ["complaint_type", "created_at", "closed_at"])
        .withColumn("horizon", raw.agg(F.max("ingested_at")).scalar())
        .filter(
            (created_at < censor_time) & F.coalesce(closed_at > created_at, F.lit(True))
        )
        .groupBy(
            F.struct("complaint_type").alias("type"), duration_seconds.alias("seconds")
        )
        .agg(
            F.count_if(is_closed).alias("closed"),
            F.count_if(~is_closed).alias("censored"),
        )
    )


def _outcome_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("closed", "censored")]


def _exit_count() -> Column:
    return F.col("closed") + F.col("censored")


def _at_risk_count(age_col: str, *partition_cols: str) -> Column:
    return F.sum(_exit_count()).over(
        Window.partitionBy(*partition_cols).orderBy(F.desc(age_col))
    )
