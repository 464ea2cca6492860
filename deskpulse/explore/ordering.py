"""Windows, sorts, limits and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from deskpulse.functions.measures import mean, percent
from deskpulse.functions.sql import exprs, map_codes
from deskpulse.helpdesk import Helpdesk
from deskpulse.models.staging import CONVERSATIONS


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested version of each conversation."""
    latest = CONVERSATIONS.current_versions(Helpdesk(spark, data_dir).raw_conversations)
    return latest.select("id", "updated_at", "_sdc_sequence", "state")


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's percentage of all events. The window runs over the aggregated counts."""
    event_counts = (
        Helpdesk(spark, data_dir)
        .parts.groupBy("part_group")
        .agg(*exprs("count(*) AS nb_events"))
    )
    return event_counts.selectExpr(
        "*", f"{percent('nb_events', 'sum(nb_events) OVER ()')} AS pct"
    )


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort open conversations by priority, then oldest first, with nulls last."""
    open_conversations = Helpdesk(spark, data_dir).conversations.where("is_open")
    return open_conversations.select(
        "conversation_id", "is_priority", "created_at"
    ).orderBy(
        desc_nulls_last("is_priority"), asc_nulls_last("created_at"), "conversation_id"
    )


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort final assignees by descending average CSAT, with unrated assignees last."""
    assignees = Helpdesk(spark, data_dir).conversations.groupBy("final_assignee_id")
    avg_ratings = assignees.agg(*exprs(f"{mean('csat_rating')} AS avg_csat"))
    return avg_ratings.orderBy(
        desc_nulls_last("avg_csat"), asc_nulls_last("final_assignee_id")
    )


def categorical_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations per state in lifecycle order, with unexpected states last."""
    state_counts = (
        Helpdesk(spark, data_dir)
        .conversations.groupBy("state")
        .agg(*exprs("count(*) AS volume"))
    )
    sort_key = expr(map_codes("state", {"open": 1, "snoozed": 2, "closed": 3}))
    return state_counts.orderBy(asc_nulls_last(sort_key), asc_nulls_last("state"))


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` conversations with the most events, breaking ties by id for a deterministic result."""
    event_counts = (
        Helpdesk(spark, data_dir)
        .parts.groupBy("conversation_id")
        .agg(*exprs("count(*) AS nb_events"))
    )
    return (
        event_counts.where("conversation_id IS NOT NULL")
        .orderBy(desc("nb_events"), "conversation_id")
        .limit(k)
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union open and close events into one log without deduplicating."""
    helpdesk = Helpdesk(spark, data_dir)
    open_events = helpdesk.conversations.selectExpr(
        "conversation_id", "created_at", "'opened' AS milestone"
    )
    close_events = helpdesk.parts.where("is_close").selectExpr(
        "conversation_id", "created_at", "'closed' AS milestone"
    )
    return open_events.unionByName(close_events)
