"""Join queries. Events are aggregated to one row per join key first to avoid fan-out and skew."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import exprs
from deskpulse.functions.times import day_of
from deskpulse.helpdesk import Helpdesk
from deskpulse.operators.spines import with_date_spine
from deskpulse.settings import STUDY_SETTINGS


def _first_event_time(parts: DataFrame, condition: str, name: str) -> DataFrame:
    return (
        parts.where(condition)
        .groupBy("conversation_id")
        .agg(*exprs(f"min(created_at) AS {name}"))
    )


def _daily_closes(parts: DataFrame) -> DataFrame:
    closes = parts.where("is_close").groupBy(
        *exprs("author_id AS admin_id", f"{day_of('created_at')} AS date_day")
    )
    return closes.agg(*exprs("count(*) AS nb_closes"))


def left_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation with its first snooze time, or null if it was never snoozed."""
    helpdesk = Helpdesk(spark, data_dir)
    snoozes = _first_event_time(helpdesk.parts, "is_snooze", "first_snooze_at")
    return helpdesk.conversations.select("conversation_id", "state").join(
        snoozes, "conversation_id", "left"
    )


def left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four milestone timestamps per conversation. The joins share a key, so rows are shuffled once."""
    helpdesk = Helpdesk(spark, data_dir)
    milestones = helpdesk.conversations.select("conversation_id", "created_at")
    for event_type in ("message", "assignment", "snooze", "close"):
        first_events = _first_event_time(
            helpdesk.parts, f"is_{event_type}", f"first_{event_type}_at"
        )
        milestones = milestones.join(first_events, "conversation_id", "left")
    return milestones


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and closes per agent for each day on which the agent sent a message."""
    helpdesk = Helpdesk(spark, data_dir)
    daily_messages = helpdesk.messages.groupBy(
        *exprs("admin_id", "sent_date AS date_day")
    ).agg(*exprs("count(*) AS nb_messages"))
    return daily_messages.join(
        _daily_closes(helpdesk.parts), ["admin_id", "date_day"], "left"
    )


def agent_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closes for every roster member and day, generating the date spine without a cross join."""
    helpdesk = Helpdesk(spark, data_dir)
    agent_days = with_date_spine(
        helpdesk.roster.select("admin_id"),
        STUDY_SETTINGS.first_day,
        STUDY_SETTINGS.as_of,
    )
    return agent_days.join(
        _daily_closes(helpdesk.parts), ["admin_id", "date_day"], "left"
    ).fillna(0)


def roster_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each roster member's conversations as first and last assignee, including members with none."""
    helpdesk = Helpdesk(spark, data_dir)
    roles = helpdesk.fact.selectExpr(
        "stack(2, 'first', first_support_assignee_id, 'last', last_support_assignee_id) AS (role, admin_id)"
    )
    counts = roles.groupBy("admin_id").agg(
        *exprs(
            "count_if(role = 'first') AS nb_picked_up",
            "count_if(role = 'last') AS nb_held_last",
        )
    )
    return (
        helpdesk.roster.select("admin_id", "first_name")
        .join(counts, "admin_id", "left")
        .fillna(0)
    )
