"""Exact medians computed without collecting a group's rows in memory.

Spark's ``median`` holds all of a group's values in one task's memory. Here rows are first counted
per value, map-side, and only that histogram is sorted. Durations are whole seconds or minutes, so the
histogram's size is bounded by the data's time span regardless of row count, and it can spill to disk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deskpulse.functions.sql import aliased, exprs


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute the ``median`` of an integer column and additive aggregates per group, in one pass.

    Args:
        df: The DataFrame to aggregate.
        keys: Grouping columns; null keys form their own group.
        value_col: The column to take the median of. Nulls are ignored, and the two middle values
            are averaged when the count is even.
        aggregates: SQL aggregates by output name. They must be additive, like counts and sums.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        *exprs(f"count({value_col}) AS frequency", *aliased(aggregates))
    )
    return histogram_median(histogram_df, keys, value_col, list(aggregates))


def histogram_median(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute the ``aggregate_with_median`` result from one row per group and value with its ``frequency``."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(frequency) OVER ({window_prefix} AND CURRENT ROW) AS _seen",
        f"sum(frequency) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _size",
    )
    lower_median = f"min({value_col}) FILTER (WHERE 2 * _seen >= _size)"
    upper_median = f"min({value_col}) FILTER (WHERE 2 * _seen > _size)"
    return cumulative_df.groupBy(*keys).agg(
        *exprs(
            *(f"sum({name}) AS {name}" for name in sum_cols),
            f"({lower_median} + {upper_median}) / 2 AS median",
        )
    )
