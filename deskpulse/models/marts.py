"""Marts: two dimensions and two denormalized fact tables that reports query without further joins."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions import times
from deskpulse.functions.measures import MergeableAggregate, percent, ratio
from deskpulse.functions.sql import Scalar, aliased, exprs, literal
from deskpulse.models import intermediate
from deskpulse.models.intermediate import IS_ADMIN_MESSAGE, IS_CUSTOMER_MESSAGE
from deskpulse.operators.medians import aggregate_with_median
from deskpulse.operators.spines import build_date_spine, with_date_spine
from deskpulse.sources.schemas import TABLE_SCHEMAS
from deskpulse.sources.tables import literal_table, union_all

Roster = DataFrame | Iterable[Sequence[Scalar]]

# Customer satisfaction (CSAT) is rated from 1 to 5; 3 is neutral.
IS_POSITIVE = "csat_rating >= 4"
IS_NEGATIVE = "csat_rating <= 2"
IS_ON_SCALE = "csat_rating BETWEEN 1 AND 5"

# Filters for the two subsets of the conversation fact used in reports.
IS_SUPPORT = "is_handled_by_support"
IS_INBOUND_SUPPORT = "is_handled_by_support AND NOT is_outbound"

# Use the latest close event, even if the conversation was reopened afterwards.
LAST_CLOSE_AGGREGATES = {
    "closed_at": MergeableAggregate.of("max", "created_at", among="is_close")
}

EVENT_SUMMARY_AGGREGATES = {
    **intermediate.FIRST_REPLY_AGGREGATES,
    **intermediate.ASSIGNMENT_AGGREGATES,
    **LAST_CLOSE_AGGREGATES,
    "nb_admin_messages": MergeableAggregate.of("count", "1", among=IS_ADMIN_MESSAGE),
    "nb_customer_messages": MergeableAggregate.of(
        "count", "1", among=IS_CUSTOMER_MESSAGE
    ),
    "nb_messages_total": MergeableAggregate.of("count", "1", among="is_message"),
}


def with_calendar_fields(df: DataFrame) -> DataFrame:
    """Add the date dimension's attributes to any DataFrame with a ``date_day`` column."""
    return df.selectExpr(
        "*",
        "CAST(year(date_day) AS BIGINT) AS year_num",
        "CAST(month(date_day) AS BIGINT) AS month_num",
        "CAST(day(date_day) AS BIGINT) AS day_of_month",
        f"{times.iso_weekday('date_day')} AS day_of_week_iso",
        f"{times.day_name('date_day')} AS day_name",
        f"{times.iso_year('date_day')} AS year_iso",
        f"{times.iso_week('date_day')} AS week_iso",
        f"{times.week_start('date_day')} AS week_start_date",
        f"{times.month_start('date_day')} AS month_start_date",
        f"{times.iso_weekday('date_day')} > 5 AS is_weekend",
    )


def dim_date(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Build the date dimension for an inclusive date range."""
    return with_calendar_fields(build_date_spine(spark, first, last))


def dim_agents(spark: SparkSession, roster: Roster) -> DataFrame:
    """Build the agent dimension from a DataFrame or ``(admin_id, first_name, team, is_active)`` rows."""
    schema = TABLE_SCHEMAS["support_agents"]
    if isinstance(roster, DataFrame):
        return roster.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )
    return literal_table(spark, roster, schema)


def fct_conversations(
    conversations: DataFrame,
    parts: DataFrame,
    roster: DataFrame,
    extra: Mapping[str, MergeableAggregate | str] | None = None,
) -> DataFrame:
    """Build the conversation fact with timing, assignment, response, message, rating and tag columns.

    Events are aggregated once and joined once, on the key used to deduplicate conversations.
    ``extra`` maps additional output columns to event aggregates computed in the same pass.
    """
    extra = extra or {}
    summary = (
        intermediate.flag_support_assignments(parts, roster)
        .groupBy("conversation_id")
        .agg(*exprs(*aliased({**EVENT_SUMMARY_AGGREGATES, **extra})))
    )
    return fact_from_summary(conversations, summary, *extra)


def fact_from_summary(
    conversations: DataFrame, summary: DataFrame, *extra: str
) -> DataFrame:
    """Build ``fct_conversations`` from ``EVENT_SUMMARY_AGGREGATES`` precomputed per conversation."""
    joined_df = conversations.join(summary, "conversation_id", "left")
    return intermediate.with_response_measures(joined_df).selectExpr(
        "conversation_id",
        "conversation_created_at",
        f"{times.day_of('created_at')} AS conversation_created_date",
        f"{times.week_start('created_at')} AS conversation_created_week",
        "closed_at",
        f"{times.minutes_between('created_at', 'closed_at')} AS resolution_minutes",
        "state",
        "is_open",
        "is_priority",
        "final_assignee_id",
        "final_assignee_type",
        "first_support_assignee_id",
        "last_support_assignee_id",
        "is_handled_by_support IS TRUE AS is_handled_by_support",
        "zeroifnull(nb_assignments) AS nb_assignments",
        "first_admin_reply_at",
        "first_responder_admin_id",
        "frt_seconds",
        "frt_minutes",
        "frt_bucket",
        "is_replied_under_5min",
        "is_outbound",
        "zeroifnull(nb_admin_messages) AS nb_admin_messages",
        "zeroifnull(nb_customer_messages) AS nb_customer_messages",
        "zeroifnull(nb_messages_total) AS nb_messages_total",
        "nb_admin_messages <=> 1 AS is_one_touch",
        "csat_rating",
        "csat_remark",
        "csat_created_at",
        "csat_rated_teammate_id",
        "csat_rating IS NOT NULL AS has_csat",
        f"{IS_POSITIVE} AS is_csat_positive",
        f"{IS_NEGATIVE} AS is_csat_negative",
        "tag_names",
        *extra,
    )


def agent_activity(
    spine_df: DataFrame,
    period_col: str,
    messages: DataFrame,
    fact: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Add workload, response and rating measures to a spine of agents and periods.

    Messages and first responses are attributed to the day they were sent, and ratings to the day they
    were received. The three sources are unioned, aggregated together and joined to the spine once.

    Args:
        spine_df: One row per ``admin_id`` and period to include in the result.
        period_col: The spine's period column, ``date_day`` or ``week_start_date``.
        messages: The ``admin_messages`` model.
        fact: The conversation fact.
        first: Start date, inclusive.
        last: End date, inclusive.
    """
    truncate_to_period = {
        "date_day": times.day_of,
        "week_start_date": times.week_start,
    }[period_col]
    keys = ["admin_id", period_col]

    def select_activity(
        df: DataFrame, agent_col: str, timestamp_col: str, *columns: str
    ) -> DataFrame:
        in_range = f"{times.day_of(timestamp_col)} BETWEEN {literal(first)} AND {literal(last)}"
        return df.where(in_range).selectExpr(
            f"{agent_col} AS admin_id",
            f"{truncate_to_period(timestamp_col)} AS {period_col}",
            *columns,
        )

    message_counts_df = (
        select_activity(messages, "admin_id", "sent_at", "conversation_id")
        .groupBy(*keys, "conversation_id")
        .agg(*exprs("count(*) AS messages"))
    )
    responses_df = select_activity(
        fact,
        "first_responder_admin_id",
        "first_admin_reply_at",
        "frt_seconds",
        "is_replied_under_5min",
    )
    ratings_df = select_activity(
        fact, "csat_rated_teammate_id", "csat_created_at", "csat_rating"
    )
    totals_df = aggregate_with_median(
        union_all([message_counts_df, responses_df, ratings_df]),
        keys,
        "frt_seconds",
        {
            "messages": "sum(messages)",
            "touched": "count(conversation_id)",
            "replied": "count(is_replied_under_5min)",
            "fast": "count_if(is_replied_under_5min)",
            "timed": "count(frt_seconds)",
            "waited": "sum(frt_seconds)",
            "rated": "count(csat_rating)",
            "stars": "sum(csat_rating)",
            "positive": f"count_if({IS_POSITIVE})",
        },
    )
    return spine_df.join(totals_df, keys, "left").selectExpr(
        *spine_df.columns,
        "zeroifnull(messages) AS nb_messages_sent",
        "zeroifnull(touched) AS nb_conversations_touched",
        "zeroifnull(replied) AS nb_conversations_first_replied",
        f"{ratio('waited', '60 * timed')} AS avg_frt_minutes",
        "median / 60 AS median_frt_minutes",
        f"{percent('fast', 'replied')} AS pct_under_5min",
        "zeroifnull(rated) AS nb_csat_received",
        f"{ratio('stars', 'rated')} AS avg_csat",
        f"{percent('positive', 'rated')} AS pct_csat_positive",
    )


def build_agent_day_spine(roster: DataFrame, first: date, last: date) -> DataFrame:
    """Return one row per active agent and day in an inclusive date range."""
    spine_df = with_calendar_fields(
        with_date_spine(roster.where("is_active"), first, last)
    )
    return spine_df.select(
        "admin_id",
        "first_name",
        "date_day",
        "week_start_date",
        "day_of_week_iso",
        "day_name",
    )


def fct_agent_daily(
    roster: DataFrame,
    messages: DataFrame,
    fact: DataFrame,
    first_day: date,
    as_of: date,
) -> DataFrame:
    """Build the daily agent fact from ``first_day`` through ``as_of``, including days with no activity."""
    return agent_activity(
        build_agent_day_spine(roster, first_day, as_of),
        "date_day",
        messages,
        fact,
        first_day,
        as_of,
    )
