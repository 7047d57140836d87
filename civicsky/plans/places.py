"""Where complaints pile up: at one spot within an hour, or in one area over time."""

from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.geo import grid_index
from civicsky.functions.stats import total, sum_over_group
from civicsky.functions.times import truncate_to_hour
from civicsky.operators.grid import label_connected_cells
from civicsky.plans import complaints

# A map cell is some 200 metres across. The city's box holds 301 x 301 of them.
CELLS_PER_DEGREE = 500

_TYPE_LOCATION_KEY = ("complaint_type", "lat", "lon")


def find_repeat_submissions(versions: DataFrame) -> DataFrame:
    """Chains of complaints of one type at one point, each at most an hour after the one before.

    `versions` are rows of `complaints.current_versions`. Complaints within one clock hour always
    belong together, so they are first folded into one row. However busy a point is, its window then
    holds at most one row per hour.
    """
    located = _filter_valid_points(versions).filter(F.col("complaint_type").isNotNull())
    hours = complaints.aggregate_by_staged_columns(
        located.withColumn("hour", truncate_to_hour(F.col("created_at"))),
        (*_TYPE_LOCATION_KEY, "hour"),
        F.min(F.struct("created_at", "unique_key")).alias("first"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("complaints"),
    )
    in_order = Window.partitionBy(*_TYPE_LOCATION_KEY).orderBy("hour")
    pause = F.col("first.created_at") - F.lag("ended_at").over(in_order)
    chains = (
        hours.withColumn("breaks_chain", pause > F.expr("INTERVAL 1 HOUR"))
        .withColumn("chain", F.count_if("breaks_chain").over(in_order))
        .groupBy(*_TYPE_LOCATION_KEY, "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            total("complaints").alias("complaints"),
        )
    )
    return chains.filter(F.col("complaints") > 1).select(
        F.col("first.unique_key").alias("first_key"),
        *_TYPE_LOCATION_KEY,
        F.col("first.created_at").alias("started_at"),
        "ended_at",
        "complaints",
    )


def find_hotspots(versions: DataFrame) -> DataFrame:
    """The map cells with more complaints than the mean occupied cell, joined into connected hot spots.

    `versions` are rows of `complaints.current_versions`. After the first aggregate every frame has
    at most one row per cell of the city's box.
    """
    cells = (
        _filter_valid_points(versions)
        .groupBy(
            grid_index(F.col("latitude"), CELLS_PER_DEGREE).alias("cell_y"),
            grid_index(F.col("longitude"), CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(F.count("*").alias("complaints"))
    )
    mean = cells.agg(F.avg("complaints")).scalar()
    rows, columns = (
        range(floor(low * CELLS_PER_DEGREE), floor(high * CELLS_PER_DEGREE) + 1)
        for low, high in (rules.LATITUDE_RANGE, rules.LONGITUDE_RANGE)
    )
    spots = label_connected_cells(
        cells.filter(F.col("complaints") > mean), rows, columns
    )
    return spots.withColumns(
        {
            "spot_cells": F.count("*").over(Window.partitionBy("spot_y", "spot_x")),
            "spot_complaints": sum_over_group("complaints", "spot_y", "spot_x"),
        }
    )


def _filter_valid_points(versions: DataFrame) -> DataFrame:
    # Restating the check as a constant spares the rows that passed it a second evaluation.
    return (
        complaints.with_point_validity(versions)
        .filter("has_point")
        .withColumn("has_point", F.lit(True))
    )
