"""Aggregation examples."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions import measures
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import day_of, week_start
from deskpulse.helpdesk import Helpdesk
from deskpulse.models.marts import IS_POSITIVE
from deskpulse.operators.medians import aggregate_with_median

_WEEK = f"{week_start('created_at')} AS week_start_date"


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by event type and author type."""
    return (
        Helpdesk(spark, data_dir)
        .parts.groupBy("part_group", "author_type")
        .agg(*exprs("count(*) AS nb_events"))
    )


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of conversation, rating and tag totals, even for empty input."""
    return Helpdesk(spark, data_dir).conversations.selectExpr(
        "count(*) AS volume",
        "count(csat_rating) AS nb_rated",
        "sum(array_size(tag_names)) AS nb_tags",
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct authors and conversations per author type."""
    counts = exprs(
        "count(DISTINCT author_id) AS nb_authors",
        "count(DISTINCT conversation_id) AS nb_conversations",
    )
    return Helpdesk(spark, data_dir).parts.groupBy("author_type").agg(*counts)


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer, agent and bot messages per day."""
    by_day = (
        Helpdesk(spark, data_dir)
        .parts.where("is_message")
        .groupBy(*exprs(f"{day_of('created_at')} AS date_day"))
    )
    return by_day.agg(
        *exprs(
            *(
                f"count_if(is_{author}) AS nb_{author}"
                for author in ("customer", "admin", "bot")
            )
        )
    )


def filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count priority conversations and unassigned conversations per state."""
    counts = exprs(
        "count(*) FILTER (WHERE is_priority) AS nb_priority",
        "count(*) FILTER (WHERE final_assignee_id IS NULL) AS nb_unassigned",
    )
    return Helpdesk(spark, data_dir).conversations.groupBy("state").agg(*counts)


def conditional_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active agents and customers per week."""
    counts = exprs(
        "count(DISTINCT author_id) FILTER (WHERE is_admin) AS nb_agents",
        "count(DISTINCT author_id) FILTER (WHERE is_customer) AS nb_customers",
    )
    return Helpdesk(spark, data_dir).parts.groupBy(*exprs(_WEEK)).agg(*counts)


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event timestamps of each conversation."""
    bounds = exprs(
        "min(created_at) AS first_event_at", "max(created_at) AS last_event_at"
    )
    return Helpdesk(spark, data_dir).parts.groupBy("conversation_id").agg(*bounds)


def arg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author type of each conversation's first message."""
    opened_by = measures.at_first_event("author_type", among="is_message")
    return (
        Helpdesk(spark, data_dir)
        .parts.groupBy("conversation_id")
        .agg(*exprs(f"{opened_by} AS opened_by"))
    )


def arg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author of each conversation's last close event."""
    closed_by = measures.at_last_event("author_id", among="is_close")
    return (
        Helpdesk(spark, data_dir)
        .parts.groupBy("conversation_id")
        .agg(*exprs(f"{closed_by} AS closed_by_id"))
    )


def bool_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each conversation was ever snoozed and whether it involved the bot."""
    flags = exprs("bool_or(is_snooze) AS was_snoozed", "bool_or(is_bot) AS had_bot")
    return Helpdesk(spark, data_dir).parts.groupBy("conversation_id").agg(*flags)


def mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean rating for all conversations and for priority conversations."""
    means = exprs(
        f"{measures.mean('csat_rating')} AS avg_csat",
        f"{measures.mean('IF(is_priority, csat_rating, NULL)')} AS avg_priority_csat",
    )
    return Helpdesk(spark, data_dir).conversations.groupBy(*exprs(_WEEK)).agg(*means)


def conditional_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly percentage of positive ratings for each of the three denominators used in reports."""
    populations = {
        "all": "true",
        "rated": "csat_rating IS NOT NULL",
        "asked": "csat_rated_teammate_id IS NOT NULL",
    }
    rates = (
        f"{measures.percent_true(IS_POSITIVE, predicate)} AS pct_of_{name}"
        for name, predicate in populations.items()
    )
    return (
        Helpdesk(spark, data_dir)
        .conversations.groupBy(*exprs(_WEEK))
        .agg(*exprs(*rates))
    )


def median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median first-response time and conversation count by priority."""
    medians = aggregate_with_median(
        Helpdesk(spark, data_dir).fact,
        ["is_priority"],
        "frt_seconds",
        {"volume": "count(*)"},
    )
    return medians.withColumnRenamed("median", "median_frt_seconds")


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between reply count and resolution time per first-response bucket."""
    corr_expr = measures.correlation("nb_admin_messages", "resolution_minutes")
    return (
        Helpdesk(spark, data_dir)
        .fact.groupBy("frt_bucket")
        .agg(*exprs(f"{corr_expr} AS pearson_corr"))
    )


def pivot_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weekly rating counts to one column per rating. Explicit pivot values avoid a job to infer them."""
    ratings = Helpdesk(spark, data_dir).conversations.selectExpr(
        _WEEK, "'stars_' || csat_rating AS stars"
    )
    return (
        ratings.groupBy("week_start_date")
        .pivot("stars", [f"stars_{n}" for n in range(1, 6)])
        .count()
        .fillna(0)
    )
