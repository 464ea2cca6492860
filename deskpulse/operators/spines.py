"""Date spines for tables that must include days with no activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import literal


def explode_date_range(start_expr: str, end_expr: str) -> str:
    """Return a SQL expression that explodes an inclusive date range; a reversed range yields no rows."""
    return f"explode(CASE WHEN {start_expr} <= {end_expr} THEN sequence({start_expr}, {end_expr}) END)"


def with_date_spine(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Repeat each row for every ``date_day`` in an inclusive range, without a join."""
    return df.selectExpr(
        "*", f"{explode_date_range(literal(start_date), literal(end_date))} AS date_day"
    )


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``date_day`` row per day in an inclusive range."""
    return with_date_spine(spark.range(1, numPartitions=1), start_date, end_date).drop(
        "id"
    )


def build_date_spine_from_rows(
    df: DataFrame, start_expr: str, end_expr: str
) -> DataFrame:
    """Return one ``date_day`` row per day from the minimum ``start_expr`` through the maximum ``end_expr``."""
    bounds_df = df.selectExpr(
        f"min({start_expr}) AS first_day", f"max({end_expr}) AS last_day"
    )
    return bounds_df.selectExpr(
        f"{explode_date_range('first_day', 'last_day')} AS date_day"
    )
