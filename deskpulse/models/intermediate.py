"""Intermediate models: shared definitions of replies, first responses and support assignments.

Each is a conditional aggregate over the staged events. Map-side aggregation reduces even a very large
conversation to one row per task, and the conversation fact computes all of them in a single pass.
"""

from pyspark.sql import DataFrame

from deskpulse.functions import times
from deskpulse.functions.measures import (
    MergeableAggregate,
    at_first_event,
    at_last_event,
)
from deskpulse.functions.sql import aliased, bucketize, exprs
from deskpulse.operators.lookup import flag_members

IS_ADMIN_MESSAGE = "is_message AND is_admin"
IS_CUSTOMER_MESSAGE = "is_message AND is_customer"
IS_TARGETED_ASSIGNMENT = "is_assignment AND assigned_to_id IS NOT NULL"

RESPONSE_TARGET_SECONDS = 300

# First-response time buckets and their exclusive upper bounds in seconds.
RESPONSE_BUCKETS = {
    "under_1_min": 60,
    "under_5_min": 300,
    "under_30_min": 1_800,
    "under_2_hours": 7_200,
    "under_1_day": 86_400,
}

FIRST_REPLY_AGGREGATES = {
    "first_admin_reply_at": MergeableAggregate.of(
        "min", "created_at", among=IS_ADMIN_MESSAGE
    ),
    "first_responder_admin_id": at_first_event("author_id", among=IS_ADMIN_MESSAGE),
}

# Applied to the output of ``flag_support_assignments``. Staged part ids are unique, so DISTINCT is not needed.
ASSIGNMENT_AGGREGATES = {
    "nb_assignments": MergeableAggregate.of(
        "count", "part_id", among=IS_TARGETED_ASSIGNMENT
    ),
    "is_handled_by_support": MergeableAggregate.of("bool_or", "to_support"),
    "first_support_assignee_id": at_first_event("assigned_to_id", among="to_support"),
    "last_support_assignee_id": at_last_event("assigned_to_id", among="to_support"),
}

FIRST_RESPONSE_COLUMNS = (
    "conversation_id",
    "conversation_created_at",
    "first_admin_reply_at",
    "first_responder_admin_id",
    "is_outbound",
    "frt_seconds",
    "frt_minutes",
    "frt_bucket",
    "is_replied_under_5min",
)


def with_response_measures(conversations: DataFrame) -> DataFrame:
    """Add first-response time (FRT) measures derived from ``created_at`` and ``first_admin_reply_at``.

    A reply that predates the conversation marks it as outbound (started by the team). Outbound and
    unanswered conversations have a null response time and count as missing the target.
    """
    frt_seconds_expr = times.seconds_between("created_at", "first_admin_reply_at")
    frt_bucket_expr = bucketize("frt_seconds", RESPONSE_BUCKETS, otherwise="over_1_day")
    frt_df = conversations.selectExpr(
        "*",
        "created_at AS conversation_created_at",
        "(first_admin_reply_at < created_at) IS TRUE AS is_outbound",
        f"IF(first_admin_reply_at >= created_at, {frt_seconds_expr}, NULL) AS frt_seconds",
    )
    return frt_df.selectExpr(
        "*",
        "frt_seconds / 60 AS frt_minutes",
        f"coalesce({frt_bucket_expr}, IF(is_outbound, 'outbound', 'no_admin_reply')) AS frt_bucket",
        f"(frt_seconds < {RESPONSE_TARGET_SECONDS}) IS TRUE AS is_replied_under_5min",
    )


def first_response(conversations: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the timestamp, author and response time of each conversation's first human reply."""
    replies = (
        parts.where(IS_ADMIN_MESSAGE)
        .groupBy("conversation_id")
        .agg(*exprs(*aliased(FIRST_REPLY_AGGREGATES)))
    )
    return first_response_from_summary(conversations, replies)


def first_response_from_summary(
    conversations: DataFrame, replies: DataFrame
) -> DataFrame:
    """Build ``first_response`` from ``FIRST_REPLY_AGGREGATES`` precomputed per conversation."""
    joined_df = conversations.join(replies, "conversation_id", "left")
    return with_response_measures(joined_df).selectExpr(*FIRST_RESPONSE_COLUMNS)


def flag_support_assignments(parts: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``to_support``, which flags assignments to any roster member, active or inactive."""
    events_df = parts.selectExpr(
        "*", "IF(is_assignment, assigned_to_id, NULL) AS target_id"
    )
    return flag_members(
        events_df, "target_id", roster.select("admin_id"), "to_support", ["part_id"]
    )


def assignment_history(parts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return assignment counts and the first and last support assignee of each assigned conversation."""
    assignments_df = flag_support_assignments(
        parts.where(IS_TARGETED_ASSIGNMENT), roster
    )
    history_df = assignments_df.groupBy("conversation_id").agg(
        *exprs(
            *aliased(ASSIGNMENT_AGGREGATES),
            "count(DISTINCT assigned_to_id) AS nb_distinct_assignees",
            "count_if(to_support) AS nb_support_assignments",
            "min(created_at) FILTER (WHERE to_support) AS first_support_assigned_at",
            "max(created_at) FILTER (WHERE to_support) AS last_support_assigned_at",
        )
    )
    # Events with a null conversation_id are counted as one group, whose first/last values are meaningless.
    sequence_columns = (
        "first_support_assignee_id",
        "first_support_assigned_at",
        "last_support_assignee_id",
        "last_support_assigned_at",
    )
    return history_df.selectExpr(
        "conversation_id",
        "nb_assignments",
        "nb_distinct_assignees",
        "nb_support_assignments",
        "is_handled_by_support",
        *(
            f"IF(conversation_id IS NULL, NULL, {name}) AS {name}"
            for name in sequence_columns
        ),
    )


def admin_messages(parts: DataFrame) -> DataFrame:
    """Return all messages from human agents, on the roster or not, with calendar fields."""
    calendar_fields = {
        "sent_date": times.day_of,
        "sent_hour": times.hour_of,
        "sent_day_of_week_iso": times.iso_weekday,
        "sent_day_name": times.day_name,
        "sent_year_iso": times.iso_year,
        "sent_week_iso": times.iso_week,
        "sent_week_start": times.week_start,
    }
    return parts.where(IS_ADMIN_MESSAGE).selectExpr(
        "part_id",
        "conversation_id",
        "author_id AS admin_id",
        "created_at AS sent_at",
        *(
            f"{build_expr('created_at')} AS {name}"
            for name, build_expr in calendar_fields.items()
        ),
    )
