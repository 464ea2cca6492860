"""Agent analytics: weekly comparisons, staffing coverage, peak load, handoffs and review samples."""

from datetime import date

from pyspark.sql import DataFrame

from deskpulse.functions import times
from deskpulse.functions.measures import percent_true, ratio
from deskpulse.functions.sql import exprs, literal
from deskpulse.models.marts import (
    IS_INBOUND_SUPPORT,
    IS_ON_SCALE,
    IS_SUPPORT,
    agent_activity,
    build_agent_day_spine,
)
from deskpulse.operators.graphs import page_rank
from deskpulse.operators.lookup import lookup
from deskpulse.operators.medians import aggregate_with_median
from deskpulse.operators.ranking import top_per_group
from deskpulse.operators.spines import with_date_spine
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import union_all


def agent_weekly_comparison(
    roster: DataFrame,
    messages: DataFrame,
    fact: DataFrame,
    first_day: date,
    as_of: date,
) -> DataFrame:
    """Return weekly metrics for active agents, with workload rank and week-over-week change.

    Metrics are computed from the underlying rows because daily distinct counts and medians are not additive.
    """
    is_week_start = f"day_of_week_iso = 1 OR date_day = {literal(first_day)}"
    spine = (
        build_agent_day_spine(roster, first_day, as_of)
        .where(is_week_start)
        .select("admin_id", "week_start_date")
    )
    rank_expr = (
        "rank() OVER (PARTITION BY week_start_date ORDER BY nb_messages_sent DESC)"
    )
    prev_week_messages = (
        "lag(nb_messages_sent) OVER (PARTITION BY admin_id ORDER BY week_start_date)"
    )
    return agent_activity(
        spine, "week_start_date", messages, fact, first_day, as_of
    ).selectExpr(
        "* EXCEPT (avg_frt_minutes, pct_csat_positive)",
        f"CAST({rank_expr} AS BIGINT) AS workload_rank",
        f"nb_messages_sent - {prev_week_messages} AS messages_change",
    )


def agent_adjusted_csat(
    fact: DataFrame, roster: DataFrame, prior_ratings: int = 20
) -> DataFrame:
    """Compare each rated agent's mean CSAT with the team average for similar conversations.

    Agents who handle urgent or long-waiting conversations get lower ratings regardless of performance.
    ``adjusted_gap`` is the difference after controlling for priority and first-response bucket, shrunk
    towards zero as if ``prior_ratings`` additional ratings had matched the expected value.
    """
    rating_totals = (
        fact.where(IS_ON_SCALE)
        .groupBy(
            *exprs("csat_rated_teammate_id AS admin_id", "frt_bucket", "is_priority")
        )
        .agg(*exprs("count(*) AS rated", "sum(csat_rating) AS stars"))
        .join(roster.select("admin_id"), "admin_id")
    )
    stratum_window = "OVER (PARTITION BY frt_bucket, is_priority)"
    measures = exprs(
        "sum(rated) AS n_csat",
        "sum(stars) / sum(rated) AS avg_csat",
        "sum(expected) / sum(rated) AS expected_csat",
        f"sum(stars - expected) / (sum(rated) + {prior_ratings:d}) AS adjusted_gap",
    )
    expected = rating_totals.selectExpr(
        "*",
        f"rated * (sum(stars) {stratum_window} / sum(rated) {stratum_window}) AS expected",
    )
    return expected.groupBy("admin_id").agg(*measures)


def staffing_coverage(
    fact: DataFrame, messages: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compare inbound demand with agent presence for each of the 168 hours of the week.

    An agent counts as present for a given date and hour if they sent a message during that hour.
    """

    def weekday_hour_exprs(timestamp_col: str) -> list[str]:
        return [
            f"{times.iso_weekday(timestamp_col)} AS day_iso",
            f"{times.hour_of(timestamp_col)} AS hour",
        ]

    demand = fact.where(
        f"{IS_INBOUND_SUPPORT} AND conversation_created_at IS NOT NULL"
    ).selectExpr(
        *weekday_hour_exprs("conversation_created_at"),
        "conversation_id",
        "is_replied_under_5min",
    )
    presence = (
        messages.where("sent_at IS NOT NULL")
        .groupBy(*exprs(*weekday_hour_exprs("sent_at"), "admin_id", "sent_date"))
        .agg(*exprs("count(*) AS messages"))
        .join(roster.select("admin_id"), "admin_id")
    )
    spine = fact.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "id div 24 + 1 AS day_iso", "id % 24 AS hour"
    )
    measures = exprs(
        "count(conversation_id) AS nb_conversations",
        f"{percent_true('is_replied_under_5min', among='conversation_id IS NOT NULL')} AS pct_under_5min",
        "zeroifnull(sum(messages)) AS nb_agent_messages",
        "count(messages) AS agent_hours",
        f"{ratio('count(conversation_id)', 'count(messages)')} AS conversations_per_agent_hour",
    )
    return (
        union_all([demand, presence, spine]).groupBy("day_iso", "hour").agg(*measures)
    )


def agent_peak_load(
    assignments: DataFrame, roster: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the peak number of concurrently assigned conversations per roster member and day.

    Starts and ends are netted per timestamp, accumulated within each hour, then carried across hours. This
    bounds each window partition to one row per millisecond of an hour or one row per calendar hour.
    """
    deltas = assignments.selectExpr(
        "assignee_id AS admin_id",
        "stack(2, started_at, 1, ended_at, -1) AS (instant, step)",
    ).where("instant IS NOT NULL")
    midnight_markers = with_date_spine(roster, first_day, last_day).selectExpr(
        "admin_id", "CAST(date_day AS TIMESTAMP_NTZ) AS instant", "0 AS step"
    )
    net_deltas = (
        deltas.union(midnight_markers)
        .groupBy("admin_id", "instant")
        .agg(
            *exprs(
                "sum(step) AS net",
                "count_if(step > 0) AS started",
                "any(step = 0) AS is_reported",
            )
        )
        .selectExpr("*", f"{times.hour_start('instant')} AS hour")
    )
    hourly_deltas = (
        net_deltas.selectExpr(
            "*", "sum(net) OVER (PARTITION BY admin_id, hour ORDER BY instant) AS rise"
        )
        .groupBy("admin_id", "hour")
        .agg(
            *exprs(
                "sum(net) AS net",
                "sum(started) AS started",
                "max(rise) AS highest_rise",
                "max(rise) FILTER (WHERE is_reported) AS rise_at_midnight",
            )
        )
    )
    daily_load = (
        hourly_deltas.selectExpr(
            "*", "sum(net) OVER (PARTITION BY admin_id ORDER BY hour) - net AS carried"
        )
        .groupBy(*exprs("admin_id", f"{times.day_of('hour')} AS date_day"))
        .agg(
            *exprs(
                "max(carried + rise_at_midnight) AS held_at_start",
                "max(carried + highest_rise) AS peak_held",
                "sum(started) AS nb_started",
            )
        )
    )
    # Midnight markers exist only for roster members on the requested dates, so this drops all other rows.
    return daily_load.where("held_at_start IS NOT NULL")


def _handoffs(assignments: DataFrame) -> DataFrame:
    return assignments.where("end_reason = 'reassigned'").selectExpr(
        "assignee_id AS from_id",
        "next_assignee_id AS to_id",
        "conversation_id",
        "held_seconds",
    )


def handoff_matrix(assignments: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return handoff counts, median time to handoff and mean CSAT for each (from, to) assignee pair."""
    pair_keys = ["from_id", "to_id"]
    handoffs = materialize(_handoffs(assignments))
    ratings = conversations.select("conversation_id", "csat_rating")
    handoff_ratings = lookup(
        handoffs.drop("held_seconds").distinct(), ratings, "conversation_id", pair_keys
    )
    aggregations = {
        "nb_handoffs": "count(held_seconds)",
        "nb_conversations": "count(conversation_id)",
        "rated": "count(csat_rating)",
        "stars": "sum(csat_rating)",
    }
    combined = union_all([handoffs.drop("conversation_id"), handoff_ratings])
    return aggregate_with_median(
        combined, pair_keys, "held_seconds", aggregations
    ).selectExpr(
        *pair_keys,
        "nb_handoffs",
        "nb_conversations",
        "median AS median_held_seconds",
        f"{ratio('stars', 'rated')} AS avg_csat",
    )


def handoff_rank(assignments: DataFrame) -> DataFrame:
    """Run PageRank on the handoff graph. A high score means that handoff chains converge on that assignee."""
    grouped_edges = _handoffs(assignments).groupBy(
        *exprs("from_id AS source", "to_id AS target")
    )
    return page_rank(grouped_edges.agg(*exprs("count(*) AS weight"))).selectExpr(
        "node AS assignee_id",
        "incoming AS nb_received",
        "outgoing AS nb_given",
        "score",
    )


def review_sample(fact: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``sample_size`` support conversations per last assignee and week.

    Selects the lowest conversation id hashes, so the sample depends only on the ids and the seed.
    """
    stratum_keys = ["admin_id", "conversation_created_week"]
    support_conversations = fact.where(IS_SUPPORT).withColumnRenamed(
        "last_support_assignee_id", "admin_id"
    )
    population = materialize(
        support_conversations.select(*stratum_keys, "conversation_id")
    ).dropna()
    hash_expr = f"xxhash64({seed:d}, conversation_id)"
    sampled = top_per_group(
        population, stratum_keys, [hash_expr, "conversation_id"], sample_size, "draw_no"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        *exprs("count(*) AS stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", "conversation_id", "stratum_size"
    )
