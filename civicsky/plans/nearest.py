"""Match each complaint to weather from the nearest station instead of its borough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.geo import distance_km
from civicsky.operators.skew import materialize_lookup, broadcast_if_small
from civicsky.plans import weather
from civicsky.plans.mart import BOROUGH_DAY
from civicsky.scratch import materialize_with_count

STAGED_COLUMNS = ("unique_key", *BOROUGH_DAY, "lat", "lon")

_METRIC_COLUMNS = tuple(rules.WEATHER_METRICS.values())


def with_nearest_weather(
    staged: DataFrame, raw_weather: DataFrame, stations: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join each complaint to the readings of the nearest listed station that reported a maximum temperature that day.

    Ties are broken by the smallest station id. Complaints with no coordinates or no eligible station fall back to
    borough weather; `basis` records the source. Each day's few stations are joined as one array to avoid fan-out.
    """

    def with_distance(site: Column) -> Column:
        distance = distance_km(
            F.col("lat"), F.col("lon"), site["latitude"], site["longitude"]
        )
        return F.struct(
            distance.alias("distance_km"),
            *(site[name].alias(name) for name in ("station_id", "readings")),
        )

    borough_weather = weather.stage(raw_weather).select(
        F.col("obs_date").alias("complaint_date"),
        "borough",
        F.struct(*_METRIC_COLUMNS).alias("of_borough"),
    )
    joined = (
        staged.join(
            _get_reporting_sites(raw_weather, stations, sites), "complaint_date", "left"
        )
        .join(materialize_lookup(borough_weather), list(BOROUGH_DAY), "left")
        .withColumn(
            "nearest",
            F.when(
                F.col("lat").isNotNull(),
                F.array_min(F.transform("sites", with_distance)),
            ),
        )
    )
    weather_source = F.when(F.col("nearest").isNotNull(), "station").when(
        F.col("of_borough").isNotNull(), "borough"
    )
    readings = F.coalesce("nearest.readings", "of_borough")
    return joined.select(
        "unique_key",
        *BOROUGH_DAY,
        weather_source.otherwise("none").alias("basis"),
        "nearest.station_id",
        "nearest.distance_km",
        *(readings[name].alias(name) for name in _METRIC_COLUMNS),
    )


def _get_reporting_sites(
    raw_weather: DataFrame, stations: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one row per day with an array of the eligible stations' coordinates and readings."""
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    valid_sites = sites.filter(has_valid_coordinates).join(
        stations, "station_id", "left_semi"
    )
    station_days, row_count = materialize_with_count(
        weather.aggregate_station_days(raw_weather)
        .filter(F.col("temp_max_c").isNotNull())
        .join(valid_sites, "station_id")
    )
    site = F.struct(
        "station_id",
        "latitude",
        "longitude",
        F.struct(*_METRIC_COLUMNS).alias("readings"),
    )
    daily_sites = station_days.groupBy(F.col("obs_date").alias("complaint_date")).agg(
        F.collect_list(site).alias("sites")
    )
    return broadcast_if_small(daily_sites, row_count)
