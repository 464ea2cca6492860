"""Audits of the exports and their loader. Audits are informational and never fail a build."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from deskpulse.functions import payloads, times
from deskpulse.functions.sql import exprs, literal
from deskpulse.models.intermediate import IS_ADMIN_MESSAGE
from deskpulse.operators.skew import ROWS_PER_TASK, task_count
from deskpulse.quality.checks import Check, accepted, expect_no_rows_where, run_checks
from deskpulse.sources.tables import union_all

# Accepted values for the helpdesk's categorical columns.
STATES = ("open", "closed", "snoozed")
PART_GROUPS = ("Message", "Assignment", "Close", "Snooze", "Note", "Open")
AUTHOR_TYPES = ("admin", "user", "bot", "lead")

_FIRST_CHARACTER_PATTERN = literal(r"^\s*(.)")
_DICT_PREFIX = literal("{'")


def schema_tests(conversations: DataFrame, parts: DataFrame) -> DataFrame:
    """Run nine not-null, accepted-value and referential integrity tests on the staging tables."""
    # Pre-aggregate events per conversation so that a hot key does not skew the join.
    parts_with_key = parts.where("conversation_id IS NOT NULL")
    event_counts = parts_with_key.groupBy(
        "conversation_id", "conversation_created_at"
    ).agg(*exprs("count(*) AS events"))
    known_conversations = conversations.selectExpr(
        "conversation_id", "created_at", "true AS is_known"
    )
    joined = known_conversations.join(event_counts, "conversation_id", "full")

    def expect_no_events_where(name: str, condition: str) -> Check:
        return Check(
            name, "links", f"zeroifnull(sum(events) FILTER (WHERE {condition}))"
        )

    return run_checks(
        {"conversations": conversations, "parts": parts, "links": joined},
        [
            expect_no_rows_where(
                "conversation_created_not_null", "conversations", "created_at IS NULL"
            ),
            accepted("state_accepted", "conversations", "state", STATES),
            expect_no_rows_where(
                "event_conversation_not_null", "parts", "conversation_id IS NULL"
            ),
            expect_no_rows_where(
                "event_created_not_null", "parts", "created_at IS NULL"
            ),
            accepted("group_accepted", "parts", "part_group", PART_GROUPS),
            accepted("author_type_accepted", "parts", "author_type", AUTHOR_TYPES),
            expect_no_rows_where("conversation_has_events", "links", "events IS NULL"),
            expect_no_events_where("event_conversation_exists", "is_known IS NULL"),
            expect_no_events_where(
                "creation_copy_matches", "conversation_created_at <> created_at"
            ),
        ],
    )


def payload_shape_audit(
    raw_conversations: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Count the embedded payloads of all raw rows by shape and keys to detect schema drift."""
    payload_values = union_all(
        [
            raw_conversations.unpivot(
                [], ["assignee", "conversation_rating", "tags"], "column_name", "cell"
            ),
            raw_events.unpivot([], ["author", "assigned_to"], "column_name", "cell"),
        ]
    )
    first_char_expr = f"regexp_extract(cell, {_FIRST_CHARACTER_PATTERN})"
    shape_expr = f"""
        CASE
            WHEN cell IS NULL THEN 'missing'
            WHEN startswith(cell, {_DICT_PREFIX}) THEN 'dict_text'
            WHEN {payloads.is_malformed_json("cell")} THEN 'malformed'
            WHEN {first_char_expr} = '{{' THEN 'object'
            WHEN {first_char_expr} = '[' THEN 'array'
            WHEN {payloads.is_json_null("cell")} THEN 'json_null'
            ELSE 'scalar'
        END"""
    keys_expr = "array_join(array_sort(array_distinct(json_object_keys(cell))), ',')"
    return (
        payload_values.selectExpr("*", f"{shape_expr} AS shape")
        .groupBy(
            *exprs(
                "column_name",
                "shape",
                f"IF(shape = 'object', {keys_expr}, '') AS key_names",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "CAST(max(octet_length(cell)) AS BIGINT) AS max_bytes",
            )
        )
    )


def load_freshness(
    raw_tables: Mapping[str, DataFrame],
    late_after_hours: int = 24,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return row counts, duplicates, new ids and ingestion lag per raw table and load date.

    The partition count scales with table size, so each task holds at most about ``rows_per_task`` distinct rows or ids.
    """
    return union_all(
        _daily_loads(raw, late_after_hours, rows_per_task).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, raw in raw_tables.items()
    )


def _daily_loads(
    raw: DataFrame, late_after_hours: int, rows_per_task: int
) -> DataFrame:
    load_date_expr = times.day_of("_sdc_batched_at")
    lag_expr = times.exact_seconds_between(
        times.parse_export_time("updated_at"), "_sdc_batched_at"
    )
    num_partitions = task_count(raw.sparkSession, raw.count(), rows_per_task)
    # Nearly all rows and ids are distinct, so map-side aggregation would hold a whole input split in memory.
    distinct_rows = (
        raw.repartition(num_partitions, *raw.columns)
        .groupBy(*raw.columns)
        .agg(*exprs("count(*) AS copies"))
        .selectExpr(
            f"{load_date_expr} AS load_date",
            "id",
            "copies",
            f"CAST(floor(1000 * {lag_expr}) AS BIGINT) AS lag_ms",
        )
    )
    first_load_dates = (
        raw.where("id IS NOT NULL AND _sdc_batched_at IS NOT NULL")
        .selectExpr("id", f"{load_date_expr} AS load_date")
        .repartition(num_partitions, "id")
        .groupBy("id")
        .agg(*exprs("min(load_date) AS load_date", "true AS is_debut"))
    )
    metrics = exprs(
        "sum(copies) AS n_rows",
        "sum(copies - 1) AS n_repeats",
        "sum(IF(id IS NULL, copies, 0)) AS n_null_ids",
        "count(is_debut) AS n_new_ids",
        f"sum(IF(lag_ms > {late_after_hours * 3_600_000:d}, copies, 0)) AS n_late",
        "max(lag_ms) AS max_lag_ms",
    )
    return (
        union_all([distinct_rows, first_load_dates]).groupBy("load_date").agg(*metrics)
    )


def roster_reconciliation(parts: DataFrame, roster: DataFrame) -> DataFrame:
    """Reconcile the roster with messages and assignments, marking admins ``seen``, ``idle`` or ``unlisted``."""
    admin_id_expr = (
        f"CASE WHEN {IS_ADMIN_MESSAGE} THEN author_id "
        "WHEN is_assignment AND assigned_to_type = 'admin' THEN assigned_to_id END"
    )
    activity = parts.groupBy(*exprs(f"{admin_id_expr} AS admin_id")).agg(
        *exprs(
            "count_if(is_message) AS messages",
            "count_if(is_assignment) AS assignments",
            "min(created_at) AS first_seen_at",
            "max(created_at) AS last_seen_at",
        )
    )
    all_admins = roster.join(activity, "admin_id", "full").where("admin_id IS NOT NULL")
    return all_admins.selectExpr(
        "admin_id",
        "first_name AS agent",
        "CASE WHEN first_name IS NULL THEN 'unlisted' WHEN messages IS NULL THEN 'idle' ELSE 'seen' END AS status",
        "zeroifnull(messages) AS nb_messages",
        "zeroifnull(assignments) AS nb_assignments",
        "first_seen_at",
        "last_seen_at",
    )
