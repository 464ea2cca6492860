"""Reports on customer satisfaction (CSAT) and its relationship to first-response time (FRT)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from deskpulse.functions.measures import (
    correlation,
    distinct_tags,
    mean,
    percent,
    percent_true,
    ratio,
)
from deskpulse.functions.sql import exprs
from deskpulse.models.marts import IS_INBOUND_SUPPORT, IS_SUPPORT
from deskpulse.operators.ranking import top_per_group
from deskpulse.reports.dashboard import BUCKET_LABEL, BUCKET_ORDER
from deskpulse.sources.tables import union_all

RATED_INBOUND_SUPPORT = f"{IS_INBOUND_SUPPORT} AND has_csat"


def csat_response_rate(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of inbound support conversations that were rated, optionally grouped on ``by``."""
    metrics = exprs("count(*) AS total", "sum(CAST(has_csat AS INT)) AS avec_csat")
    totals = fact.where(IS_INBOUND_SUPPORT).groupBy(*by).agg(*metrics)
    return totals.selectExpr(
        "*", f"{percent('avec_csat', 'total', 1)} AS pct_avec_csat"
    )


def csat_by_frt_bucket(fact: DataFrame) -> DataFrame:
    """Return the rating distribution per first-response bucket. The three rounded percentages sum to 100."""
    metrics = exprs(
        "count(*) AS n_csat",
        f"{mean('csat_rating', 2)} AS avg_csat",
        f"{percent_true('is_csat_positive', digits=1)} AS pct_positive",
        f"{percent_true('is_csat_negative', digits=1)} AS pct_negative",
    )
    bucket_stats = fact.where(RATED_INBOUND_SUPPORT).groupBy("frt_bucket").agg(*metrics)
    return bucket_stats.selectExpr(
        "*",
        f"{BUCKET_LABEL} AS label",
        "round(100 - pct_positive - pct_negative, 1) AS pct_neutral",
    ).orderBy(expr(BUCKET_ORDER))


def frt_csat_correlation(fact: DataFrame) -> DataFrame:
    """Return the Pearson correlation between FRT and rating; ``n`` also counts rated, unanswered conversations."""
    return fact.where(RATED_INBOUND_SUPPORT).selectExpr(
        f"{correlation('frt_minutes', 'csat_rating', 3)} AS pearson_corr",
        "count(*) AS n",
    )


def worst_rated(fact: DataFrame, rating: int = 1, k: int = 5) -> DataFrame:
    """Return the ``k`` latest conversations with the given rating, including non-support conversations."""
    return (
        fact.where(f"csat_rating = {rating:d}")
        .select(
            "conversation_id",
            "conversation_created_at",
            "csat_rating",
            "csat_remark",
            "nb_admin_messages",
            "frt_minutes",
            "tag_names",
        )
        .orderBy(desc_nulls_last("conversation_created_at"), "conversation_id")
        .limit(k)
    )


def low_csat_by_tag(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest negatively rated support conversations for each tag."""
    detail_columns = (
        "conversation_id",
        "conversation_created_at",
        "csat_rating",
        "csat_remark",
    )
    exploded_tags = fact.where(f"{IS_SUPPORT} AND is_csat_negative").selectExpr(
        f"explode({distinct_tags()}) AS tag_name", *detail_columns
    )
    newest_first = ["conversation_created_at DESC NULLS LAST", "conversation_id"]
    ranked = top_per_group(exploded_tags, ["tag_name"], newest_first, k, "recency_rank")
    return ranked.select("tag_name", "recency_rank", *detail_columns)


def csat_response_bias(fact: DataFrame) -> DataFrame:
    """Return the survey response rate and CSAT per first-response bucket, plus an ``all`` row.

    Customers with long waits rate less often, which biases the unweighted average upward. The ``all``
    row therefore also includes metrics that weight each bucket by conversation count, not rating count.
    """
    metrics = exprs(
        "count(*) AS volume",
        "count_if(has_csat) AS n_csat",
        f"{percent_true('has_csat')} AS pct_response",
        f"{mean('csat_rating')} AS avg_csat",
        f"{percent_true('is_csat_positive', among='has_csat')} AS pct_positive",
    )
    bucket_stats = fact.where(IS_INBOUND_SUPPORT).rollup("frt_bucket").agg(*metrics)

    def build_weighted_metric(metric: str) -> str:
        weight = "IF(frt_bucket IS NOT NULL AND n_csat > 0, volume, NULL)"
        weighted_mean = ratio(
            f"sum({weight} * {metric}) OVER ()", f"sum({weight}) OVER ()"
        )
        return f"IF(frt_bucket IS NULL, {weighted_mean}, NULL) AS weighted_{metric}"

    return bucket_stats.selectExpr(
        "coalesce(frt_bucket, 'all') AS frt_bucket",
        "* EXCEPT (frt_bucket)",
        build_weighted_metric("avg_csat"),
        build_weighted_metric("pct_positive"),
    )


def sla_threshold_curve(fact: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Compare CSAT within and beyond each candidate first-response SLA threshold, in one-minute steps.

    Each conversation is counted once, at the lowest threshold it meets. Cumulative sums over the
    ``max_minutes + 1`` histogram bins then give the totals on both sides of every threshold.
    """
    min_threshold_expr = (
        f"least(frt_seconds div 60, {max_minutes:d}) + 1 AS threshold_minutes"
    )
    answered = fact.where(f"{IS_SUPPORT} AND frt_seconds IS NOT NULL").selectExpr(
        min_threshold_expr, "has_csat", "is_csat_positive"
    )
    thresholds = fact.sparkSession.range(1, max_minutes + 1, numPartitions=1).toDF(
        "threshold_minutes"
    )
    count_exprs = {
        "n": "count(has_csat)",
        "n_rated": "count_if(has_csat)",
        "pleased": "count_if(is_csat_positive)",
    }
    histogram = (
        union_all([answered, thresholds])
        .groupBy("threshold_minutes")
        .agg(
            *exprs(
                *(f"{count_expr} AS {name}" for name, count_expr in count_exprs.items())
            )
        )
    )
    cumulative_window = "OVER (ORDER BY threshold_minutes)"
    threshold_counts = histogram.selectExpr(
        "threshold_minutes",
        *(f"sum({name}) {cumulative_window} AS {name}_within" for name in count_exprs),
        *(
            f"sum({name}) OVER () - sum({name}) {cumulative_window} AS {name}_beyond"
            for name in count_exprs
        ),
    )
    return threshold_counts.where(f"threshold_minutes <= {max_minutes:d}").selectExpr(
        "threshold_minutes",
        "n_within",
        "n_beyond",
        "n_rated_within",
        "n_rated_beyond",
        f"{percent('pleased_within', 'n_rated_within')} AS pct_positive_within",
        f"{percent('pleased_beyond', 'n_rated_beyond')} AS pct_positive_beyond",
    )
