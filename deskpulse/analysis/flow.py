"""Event-level conversation analysis: customer turns, assignment intervals and closure outcomes."""

from pyspark.sql import DataFrame

from deskpulse.functions.measures import percent
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import seconds_between
from deskpulse.models.intermediate import IS_CUSTOMER_MESSAGE
from deskpulse.operators.timelines import Timelines, following, previous, running_count


def _build_event_timelines(
    parts: DataFrame, condition: str, *columns: str
) -> Timelines:
    """Build per-conversation timelines of events matching ``condition``, excluding null partition or sort keys."""
    has_required_keys = (
        "part_id IS NOT NULL AND conversation_id IS NOT NULL AND created_at IS NOT NULL"
    )
    events = parts.where(f"({condition}) AND {has_required_keys}")
    projected = events.selectExpr("conversation_id", "created_at", "part_id", *columns)
    return Timelines.of(projected, "conversation_id", ["created_at", "part_id"])


def reply_waits(parts: DataFrame) -> DataFrame:
    """Return one row per turn (consecutive customer messages) with the wait time until the next human reply."""
    messages = _build_event_timelines(
        parts,
        "is_message AND author_type IN ('user', 'admin')",
        "is_customer",
        "IF(is_admin, author_id, NULL) AS admin_id",
    )
    is_turn_start = "after_customer IS NOT TRUE"
    is_turn_end = "before_customer IS NOT TRUE"
    turn_boundaries = messages.scan(
        message_no=running_count(),
        after_customer=previous("is_customer"),
        before_customer=following("is_customer"),
        reply=following("IF(is_customer, NULL, struct(created_at, admin_id))"),
    ).where(f"is_customer AND ({is_turn_start} OR {is_turn_end})")
    turns = turn_boundaries.scan(
        turn_no=running_count(is_turn_start), next_edge_no=following("message_no")
    )
    return turns.rows.where(is_turn_start).selectExpr(
        "conversation_id",
        "turn_no",
        "created_at AS asked_at",
        f"IF({is_turn_end}, 1, next_edge_no - message_no + 1) AS nb_customer_messages",
        "reply.created_at AS replied_at",
        "reply.admin_id AS responder_admin_id",
        f"{seconds_between('created_at', 'reply.created_at')} AS wait_seconds",
    )


def assignment_spells(parts: DataFrame) -> DataFrame:
    """Return each conversation's assignment intervals (spells) with assignee, start, end and end reason.

    Close and unassignment events set the assignee to null, so each interval runs from one
    assignee change to the next.
    """
    events = _build_event_timelines(
        parts,
        "is_assignment OR is_close",
        "is_close",
        "IF(is_assignment, assigned_to_id, NULL) AS holder",
        "assigned_to_type",
    )
    assignee_changes = events.scan(earlier=previous("struct(holder)")).where(
        "holder IS DISTINCT FROM earlier.holder"
    )
    assignments = assignee_changes.scan(
        spell_no=running_count("holder IS NOT NULL"),
        ending=following("struct(created_at, is_close, holder)"),
    )
    end_reason = """
        CASE
            WHEN ending IS NULL THEN 'open'
            WHEN ending.is_close THEN 'closed'
            WHEN ending.holder IS NULL THEN 'unassigned'
            ELSE 'reassigned'
        END"""
    return assignments.rows.where("holder IS NOT NULL").selectExpr(
        "conversation_id",
        "spell_no",
        "holder AS assignee_id",
        "assigned_to_type AS assignee_type",
        "created_at AS started_at",
        "ending.created_at AS ended_at",
        f"{end_reason} AS end_reason",
        f"{seconds_between('created_at', 'ending.created_at')} AS held_seconds",
        "ending.holder AS next_assignee_id",
    )


def closure_outcomes(parts: DataFrame) -> DataFrame:
    """Count total closes, final closes and closes followed by a customer message (reopens) per ``closer_id``."""
    events = _build_event_timelines(
        parts,
        f"is_close OR ({IS_CUSTOMER_MESSAGE})",
        "is_close",
        "IF(is_close, author_id, NULL) AS closer_id",
    )
    close_events = events.scan(
        next_is_close=following("is_close"),
        later_close=following("IF(is_close, part_id, NULL)"),
    ).where("is_close")
    totals = close_events.rows.groupBy("closer_id").agg(
        *exprs(
            "count(*) AS nb_closes",
            "count_if(later_close IS NULL) AS nb_final",
            "count_if(NOT next_is_close) AS nb_reopened",
        )
    )
    return totals.selectExpr(
        "*", f"{percent('nb_reopened', 'nb_closes')} AS pct_reopened"
    )
