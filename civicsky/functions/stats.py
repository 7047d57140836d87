"""Sums, ratios and correlations that return null or zero instead of failing on empty or constant input."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Aggregate function: sum `values`, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_if(condition: Column, col_name: str) -> Column:
    """Aggregate function: sum `col_name` over rows matching `condition`, returning 0 if none match."""
    return total(F.when(condition, F.col(col_name)))


def sum_over_group(col_name: str, *partition_cols: str) -> Column:
    """Sum `col_name` over a window partitioned by `partition_cols`. Use only for partitions of bounded size."""
    return F.sum(col_name).over(Window.partitionBy(*partition_cols))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate function: return the value with the highest count. Ties go to the smallest value, nulls last."""
    return F.min_by(
        value_col, F.struct(-F.col(count_col), F.isnull(value_col), value_col)
    )


def to_exact_decimal(count: Column) -> Column:
    """Cast an integer to decimal so that products and their sums stay exact and do not overflow."""
    return count.cast("decimal(19,0)")


def to_int_checked(count_col: str) -> Column:
    """Cast a count to a 32-bit integer, raising an error on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.format_string(f"{count_col} is %d, which does not fit 32 bits", count_col)
    )
    return (
        F.when(F.col(count_col) >= 2**31, overflow_error)
        .otherwise(F.col(count_col).cast("int"))
        .alias(count_col)
    )


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded half up to one decimal place, or null if `whole` is 0."""
    return F.try_divide(to_exact_decimal(part) * 100, to_exact_decimal(whole)).cast(
        "decimal(4,1)"
    )


def comoment(n: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Return the population covariance of x and y multiplied by n squared.

    Decimal sums avoid catastrophic cancellation, so a constant series gives exactly 0.
    """
    return (n * sum_xy - sum_x * sum_y).cast("double")


def correlation_from_sums(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Return the Pearson correlation from decimal sums over n pairs, or null if either series is constant."""
    denominator = F.sqrt(
        comoment(n, sum_x, sum_x, sum_xx) * comoment(n, sum_y, sum_y, sum_yy)
    )
    coefficient = F.try_divide(comoment(n, sum_x, sum_y, sum_xy), denominator)
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation of two decimal columns where both are non-null."""
    both_non_null = x.isNotNull() & y.isNotNull()
    x, y = F.when(both_non_null, x), F.when(both_non_null, y)
    return correlation_from_sums(
        F.count(x), *(F.sum(term) for term in (x, y, x * x, y * y, x * y))
    )
