"""Approximate metrics with known error bounds: mergeable sketches and bootstrap confidence intervals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from deskpulse.functions import payloads
from deskpulse.functions.measures import mean
from deskpulse.functions.sql import exprs, literal
from deskpulse.functions.times import day_of
from deskpulse.models.intermediate import IS_CUSTOMER_MESSAGE
from deskpulse.models.marts import IS_ON_SCALE, IS_SUPPORT

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_LOG_REGISTERS = 14
# Tracking this many items keeps the count error below 0.1% of the total row count.
_TRACKED_ITEMS = 4_096


def approx_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 of support first-response and resolution times."""
    week_col = "conversation_created_week"
    durations = (
        fact.where(f"{IS_SUPPORT} AND {week_col} IS NOT NULL")
        .unpivot(week_col, ["frt_seconds", "resolution_minutes"], "metric", "duration")
        .where("duration IS NOT NULL")
    )
    quantiles = f"percentile_approx(CAST(duration AS DOUBLE), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        durations.groupBy(week_col, "metric")
        .agg(*exprs("count(*) AS n", f"{quantiles} AS quantiles"))
        .selectExpr(
            week_col,
            "metric",
            "n",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_active_customers(parts: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers who sent a message per day and trailing 28-day window.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for the trailing count.
    """
    daily_sketches = (
        parts.where(
            f"{IS_CUSTOMER_MESSAGE} AND author_id IS NOT NULL AND created_at IS NOT NULL"
        )
        .groupBy(*exprs(f"{day_of('created_at')} AS sent_on"))
        .agg(
            *exprs(
                "count(*) AS messages",
                f"hll_sketch_agg(author_id, {_HLL_LOG_REGISTERS}) AS sketch",
            )
        )
    )
    same_day_filter = "FILTER (WHERE sent_on = date_day)"
    return (
        daily_sketches.selectExpr(
            "*", "explode(sequence(sent_on, date_add(sent_on, 27))) AS date_day"
        )
        .groupBy("date_day")
        .agg(
            *exprs(
                f"max(messages) {same_day_filter} AS nb_messages",
                f"max(hll_sketch_estimate(sketch)) {same_day_filter} AS customers_day",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS customers_28d",
            )
        )
        .where("nb_messages IS NOT NULL")
    )


def approx_heavy_hitters(raw_events: DataFrame) -> DataFrame:
    """Find conversations and authors that account for at least 1% of raw event rows.

    A single scan builds one frequent-items sketch per dimension. The threshold is 0.75%, so that
    sketch error can neither exclude a true heavy hitter nor include an item below 0.5%.
    """
    threshold = 0.0075
    items = raw_events.selectExpr(
        "CAST(conversation_id AS STRING) AS conversation",
        f"({payloads.person('author')}).id AS author",
    )
    sketches = (
        items.unpivot([], items.columns, "dimension", "item")
        .where("item IS NOT NULL")
        .groupBy("dimension")
        .agg(
            *exprs(
                "count(*) AS n_total",
                f"approx_top_k(item, {int(2 / threshold)}, {_TRACKED_ITEMS}) AS top",
            )
        )
    )
    candidates = sketches.selectExpr(
        "dimension", "inline(top) AS (item, approx_rows)", "n_total"
    )
    return candidates.where(f"approx_rows >= {literal(threshold)} * n_total")


def csat_bootstrap_intervals(
    conversations: DataFrame,
    roster: DataFrame,
    n_resamples: int = 10_000,
    min_ratings: int = 10,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each roster member's mean CSAT.

    Resampling ratings is equivalent to drawing the five rating counts from a multinomial distribution, so
    Spark aggregates each agent to five counts and the resampling cost is independent of the number of ratings.
    """
    rating_values = np.arange(1, 6)

    @pandas_udf("array<double>")
    def bootstrap_ci_udf(counts_batch: pd.Series) -> pd.Series:
        def compute_interval(counts: np.ndarray) -> np.ndarray:
            total = counts.sum()
            resampled_counts = np.random.default_rng(seed=counts).multinomial(
                total, counts / total, n_resamples
            )
            return np.quantile(resampled_counts @ rating_values / total, [0.025, 0.975])

        return counts_batch.map(compute_interval)

    counts_sql = ", ".join(
        f"count_if(csat_rating = {rating})" for rating in rating_values
    )
    agent_ratings = (
        conversations.where(IS_ON_SCALE)
        .groupBy(*exprs("csat_rated_teammate_id AS admin_id"))
        .agg(
            *exprs(
                "count(*) AS n_csat",
                f"{mean('csat_rating')} AS avg_csat",
                f"array({counts_sql}) AS counts",
            )
        )
        .join(roster.select("admin_id"), "admin_id")
    )
    return agent_ratings.withColumn("bounds", bootstrap_ci_udf("counts")).selectExpr(
        "admin_id",
        "n_csat",
        "avg_csat",
        f"IF(n_csat >= {min_ratings:d}, bounds[0], NULL) AS ci_low",
        f"IF(n_csat >= {min_ratings:d}, bounds[1], NULL) AS ci_high",
    )
