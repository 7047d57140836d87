"""Weather categories used as dashboard dimensions.

Null readings default to the last bucket (Cold or Dry) to match the dashboard's existing behaviour.
With `strict=True` they get a null category, which is usually preferable for analysis.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicsky import rules


def temp_category(high: Column, strict: bool = False) -> Column:
    """Bucket a daily high in degrees Celsius. Boundary values go to the warmer bucket."""
    cases = [
        F.when(high >= threshold, label)
        for threshold, label in rules.TEMPERATURE_BUCKETS
    ]
    return F.coalesce(*cases, _last_bucket(high, rules.COLDEST_BUCKET, strict))


def precip_category(millimetres: Column, strict: bool = False) -> Column:
    """Bucket daily precipitation. Boundary values go to the drier bucket."""
    cases = [
        F.when(millimetres > threshold, label)
        for threshold, label in rules.PRECIPITATION_BUCKETS
    ]
    return F.coalesce(*cases, _last_bucket(millimetres, rules.DRIEST_BUCKET, strict))


def _last_bucket(reading: Column, label: str, strict: bool) -> Column:
    return F.when(reading.isNotNull(), label) if strict else F.lit(label)
