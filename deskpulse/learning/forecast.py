"""Weekly volume forecasts for any number of time series, computed with SQL aggregates."""

from datetime import date

from pyspark.sql import DataFrame

from deskpulse.functions.measures import distinct_tags
from deskpulse.functions.sql import exprs, literal
from deskpulse.models.marts import IS_SUPPORT
from deskpulse.sources.scratch import materialize

# Weekly exponential decay factor used to estimate a series' current level.
_LEVEL_DECAY = 0.75
# Damping factor applied to the trend for each week of the forecast horizon.
_TREND_DAMPING = 0.85
# Trend weights decay more slowly than level weights so that one holiday cannot dominate the slope.
_TREND_DECAY = 0.95
_MIN_WEEKS_FOR_TREND = 8


def volume_forecast(fact: DataFrame, origin: date, n_weeks: int = 13) -> DataFrame:
    """Forecast weekly support conversation volume from ``origin`` (a Monday), overall and per tag.

    Each series' level is the exponentially weighted mean of its history. All series share the
    damped overall trend, because a single tag's slope mostly reflects its latest incident.
    Data from ``origin`` onward is only used to populate ``actual``.
    """
    if origin.weekday() != 0:
        raise ValueError(f"a forecast starts on a Monday, not on {origin}")
    series = f"explode(array('all') || transform({distinct_tags()}, tag -> 'tag:' || tag)) AS series"
    weekly_volume = materialize(
        fact.where(f"{IS_SUPPORT} AND conversation_created_week IS NOT NULL")
        .selectExpr(
            series,
            f"datediff(conversation_created_week, {literal(origin)}) div 7 AS week_no",
        )
        .groupBy("series", "week_no")
        .agg(*exprs("count(*) AS volume"))
    )
    history = weekly_volume.where("week_no < 0")
    n_history_weeks, growth_rate = _estimate_overall_trend(history)

    # Missing weeks have zero volume, so they still count towards the total weight.
    total_weight = sum(
        _LEVEL_DECAY**lag for lag in range(1, max(n_history_weeks, 1) + 1)
    )
    weight = f"pow({literal(_LEVEL_DECAY)}, -week_no) / {literal(total_weight)}"
    levels = history.groupBy("series").agg(*exprs(f"sum(volume * {weight}) AS level"))
    trend_factors = (
        max(
            0.0,
            1
            + growth_rate * sum(_TREND_DAMPING**step for step in range(1, week_no + 2)),
        )
        for week_no in range(n_weeks)
    )
    return (
        levels.selectExpr(
            "*",
            f"posexplode(array({', '.join(map(literal, trend_factors))})) AS (week_no, factor)",
        )
        .join(weekly_volume, ["series", "week_no"], "left")
        .selectExpr(
            "series",
            f"date_add({literal(origin)}, 7 * week_no) AS week_start_date",
            "level * factor AS forecast",
            "zeroifnull(volume) AS actual",
        )
    )


def _estimate_overall_trend(history: DataFrame) -> tuple[int, float]:
    """Return the number of weeks of history and the weekly growth rate of total volume.

    The growth rate is the exponentially weighted least-squares slope divided by the mean under the same weights.
    """
    totals = history.where("series = 'all'")
    week_spine = totals.selectExpr("explode(sequence(min(week_no), -1)) AS week_no")
    weighted = week_spine.join(totals, "week_no", "left").selectExpr(
        "week_no AS x",
        "zeroifnull(volume) AS y",
        f"pow({literal(_TREND_DECAY)}, -week_no) AS w",
    )
    mean_x, mean_y, mean_xx, mean_xy = (
        f"(sum(w * {term}) / sum(w))" for term in ("x", "y", "x * x", "x * y")
    )
    growth_rate = f"try_divide({mean_xy} - {mean_x} * {mean_y}, ({mean_xx} - {mean_x} * {mean_x}) * {mean_y})"
    return weighted.selectExpr(
        "count(*)",
        f"IF(count(*) < {_MIN_WEEKS_FOR_TREND}, 0D, coalesce({growth_rate}, 0D))",
    ).first()
