"""The panels of the weekly support dashboard.

Periods are relative to the latest data, not the current time. ``pct_csat_positive`` deliberately uses
different denominators across panels; see each panel's docstring.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, expr

from deskpulse.functions import times
from deskpulse.functions.measures import mean, percent, percent_true, ratio
from deskpulse.functions.sql import aliased, bucketize, exprs, literal, map_codes
from deskpulse.models.marts import IS_INBOUND_SUPPORT, IS_SUPPORT
from deskpulse.operators.medians import histogram_median, aggregate_with_median

WEEK = "conversation_created_week"

# Display labels of the first-response buckets, in display order.
BUCKET_LABELS = {
    "under_1_min": "<1min",
    "under_5_min": "1-5min",
    "under_30_min": "5-30min",
    "under_2_hours": "30min-2h",
    "under_1_day": "2-24h",
    "over_1_day": ">24h",
    "no_admin_reply": "sans rép.",
    "outbound": "outbound",
}
BUCKET_LABEL = map_codes("frt_bucket", BUCKET_LABELS)
BUCKET_ORDER = map_codes(
    "frt_bucket", {bucket: rank for rank, bucket in enumerate(BUCKET_LABELS, 1)}
)

_COUNTS = {
    "volume": "count(*)",
    "fast": "count_if(is_replied_under_5min)",
    "rated": "count_if(has_csat)",
    "positive": "count_if(is_csat_positive)",
}


def filter_since_previous_week(fact: DataFrame) -> DataFrame:
    """Filter to the dates the KPI banners need. Runs an extra query so that table scans can prune older data."""
    start_date = (
        fact.where(IS_SUPPORT).selectExpr(f"date_sub(max({WEEK}), 7)").first()[0]
    )
    return fact.where(f"conversation_created_date >= {literal(start_date)}")


def _last_two_weeks(weekly: DataFrame) -> DataFrame:
    """Label the latest week and the preceding calendar week, and drop all other weeks."""
    days_back_expr = f"datediff(max({WEEK}) OVER (), {WEEK})"
    with_days_back = weekly.selectExpr("*", f"{days_back_expr} AS days_back")
    labelled = with_days_back.selectExpr(
        "*", f"{map_codes('days_back', {0: 'S-1', 7: 'S-2'})} AS label"
    )
    return labelled.where("label IS NOT NULL")


def _select_banner_metrics(weekly: DataFrame, *extra_metrics: str) -> DataFrame:
    return weekly.selectExpr(
        WEEK,
        "label",
        "volume",
        f"{percent('fast', 'volume', 1)} AS pct_under_5min",
        f"{percent('positive', 'volume', 1)} AS pct_csat_positive",
        *extra_metrics,
    ).orderBy(desc(WEEK))


def kpi_banner(fact: DataFrame) -> DataFrame:
    """Return support KPIs for the latest (S-1) and previous (S-2) weeks. Rates include unrated conversations."""
    weekly = aggregate_with_median(
        fact.where(IS_SUPPORT), [WEEK], "resolution_minutes", _COUNTS
    )
    return _select_banner_metrics(
        _last_two_weeks(weekly),
        f"{percent('rated', 'volume', 1)} AS pct_csat_response",
        "median AS median_resolution_min",
    )


def kpi_banner_inbound(fact: DataFrame) -> DataFrame:
    """Return KPIs for the same two weeks as ``kpi_banner``, for inbound conversations only."""
    weekly = aggregate_with_median(
        fact.where(IS_SUPPORT), [WEEK, "is_outbound"], "resolution_minutes", _COUNTS
    )
    return _select_banner_metrics(
        _last_two_weeks(weekly).where("NOT is_outbound"),
        "round(median) AS median_resolution_min",
    )


def agent_scorecard(fact: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each roster member's response times as first responder and CSAT as rated teammate.

    Each role is aggregated before the join to the roster. The positive rate's denominator is all
    conversations with the agent as rated teammate, including those where the customer gave no rating.
    """
    response_stats = aggregate_with_median(
        fact.withColumnRenamed("first_responder_admin_id", "admin_id"),
        ["admin_id"],
        "frt_seconds",
        {"replied": "count(*)", "fast": "count_if(is_replied_under_5min)"},
    )
    rating_stats = fact.groupBy(*exprs("csat_rated_teammate_id AS admin_id")).agg(
        *exprs(
            "count(csat_rating) AS rated",
            f"{mean('csat_rating', 2)} AS avg_csat",
            f"{percent_true('is_csat_positive', digits=1)} AS pct_csat_positive",
        )
    )
    agent_stats = roster.join(response_stats, "admin_id", "left").join(
        rating_stats, "admin_id", "left"
    )
    return agent_stats.selectExpr(
        "admin_id",
        "first_name AS agent",
        "zeroifnull(replied) AS nb_first_replied",
        f"{ratio('median', '60', 1)} AS median_frt_min",
        f"{percent('fast', 'replied', 1)} AS pct_under_5min",
        "zeroifnull(rated) AS nb_csat",
        "avg_csat",
        "pct_csat_positive",
    ).orderBy(desc_nulls_last("pct_csat_positive"), "admin_id")


def with_bands(
    report: DataFrame,
    columns: Sequence[str] = ("pct_under_5min", "pct_csat_positive"),
    good_threshold: float = 70,
    mid_threshold: float = 50,
) -> DataFrame:
    """Add a ``<column>_band`` of good, mid or low for each percentage column; thresholds are inclusive."""
    band_exprs = (
        f"{bucketize(name, {'low': mid_threshold, 'mid': good_threshold}, 'good')} AS {name}_band"
        for name in columns
    )
    return report.selectExpr("*", *band_exprs)


def recent_heatmap(fact: DataFrame, days: int = 28) -> DataFrame:
    """Count support conversations by weekday and hour, looking back ``days`` days from the latest one."""
    creation_times = fact.where(IS_SUPPORT).selectExpr(
        "conversation_created_at AS created_at"
    )
    cutoff = creation_times.selectExpr(
        f"max(created_at) - INTERVAL {days:d} DAYS"
    ).scalar()
    group_keys = exprs(
        f"{times.iso_weekday('created_at')} AS day_iso",
        f"{times.day_name('created_at')} AS day_name",
        f"{times.hour_of('created_at')} AS hour",
    )
    recent = creation_times.where(col("created_at") >= cutoff)
    return (
        recent.groupBy(*group_keys)
        .agg(*exprs("count(*) AS nb_conversations"))
        .orderBy("day_iso", "hour")
    )


def weekly_trend(fact: DataFrame) -> DataFrame:
    """Return weekly support volume, response times and CSAT. The positive rate excludes unrated conversations."""
    weekly = aggregate_with_median(
        fact.where(IS_SUPPORT), [WEEK], "frt_seconds", _COUNTS
    )
    return _select_trend_metrics(
        weekly, f"{ratio('median', '60', 1)} AS median_frt_min"
    )


def weekly_trend_inbound(fact: DataFrame) -> DataFrame:
    """Return the weekly trend for inbound conversations, without the median."""
    return _select_trend_metrics(
        fact.where(IS_INBOUND_SUPPORT).groupBy(WEEK).agg(*exprs(*aliased(_COUNTS)))
    )


def _select_trend_metrics(weekly: DataFrame, *extra_metrics: str) -> DataFrame:
    return weekly.selectExpr(
        WEEK,
        "volume",
        f"{percent('fast', 'volume', 1)} AS pct_under_5min",
        f"{percent('positive', 'rated', 1)} AS pct_csat_positive",
        *extra_metrics,
    ).orderBy(asc_nulls_last(WEEK))


def frt_distribution(fact: DataFrame) -> DataFrame:
    """Return the distribution of support conversations by first-response bucket, fastest first."""
    counts = (
        fact.where(IS_SUPPORT)
        .groupBy("frt_bucket")
        .agg(*exprs("count(*) AS nb_conversations"))
    )
    pct_expr = percent("nb_conversations", "sum(nb_conversations) OVER ()", 1)
    return counts.selectExpr(
        "*", f"{pct_expr} AS pct", f"{BUCKET_LABEL} AS label"
    ).orderBy(expr(BUCKET_ORDER))


def top_tags(fact: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` support tags by count, including duplicates. Null tag names form one group."""
    # Exploding a bare column makes Spark add a size filter, which would parse non-materialized tags twice more.
    exploded_tags = fact.where(IS_SUPPORT).selectExpr(
        "explode(coalesce(tag_names, array())) AS tag_name"
    )
    counts = exploded_tags.groupBy("tag_name").agg(
        *exprs("count(*) AS nb_conversations")
    )
    return counts.orderBy(desc("nb_conversations"), asc_nulls_last("tag_name")).limit(k)


def kpi_cube(fact: DataFrame) -> DataFrame:
    """Aggregate support KPIs for every combination of the week, responder and priority dimensions.

    ``rolled_up`` is a bitmask that distinguishes a rolled-up dimension from an actual null: 4 for week,
    2 for responder and 1 for priority.
    """
    dimensions = [WEEK, "first_responder_admin_id", "is_priority"]
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    count_exprs = {**_COUNTS, "one_touch": "count_if(is_one_touch)"}
    histogram = (
        fact.where(IS_SUPPORT)
        .groupingSets(
            [["frt_seconds", *subset] for subset in subsets], "frt_seconds", *dimensions
        )
        .agg(
            *exprs(
                "grouping_id() AS rolled_up",
                "count(frt_minutes) AS frequency",
                *aliased(count_exprs),
            )
        )
    )
    return histogram_median(
        histogram, ["rolled_up", *dimensions], "frt_seconds", list(count_exprs)
    ).selectExpr(
        "rolled_up",
        *dimensions,
        "volume",
        f"{percent('fast', 'volume')} AS pct_under_5min",
        f"{percent('one_touch', 'volume')} AS pct_one_touch",
        f"{percent('positive', 'rated')} AS pct_csat_positive",
        "median / 60 AS median_frt_min",
    )
