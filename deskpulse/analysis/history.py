"""State history and point-in-time metrics reconstructed from superseded record versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskpulse.functions.measures import percent_true
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import parse_export_time, seconds_between, week_start
from deskpulse.models import intermediate
from deskpulse.models.marts import IS_POSITIVE
from deskpulse.models.staging import CONVERSATIONS, EVENTS, Export
from deskpulse.operators.medians import aggregate_with_median
from deskpulse.operators.ranking import get_latest_records
from deskpulse.operators.timelines import Timelines, following, previous, running_count
from deskpulse.sources.tables import union_all

_MIN_DATE = "DATE '0001-01-01'"
_MAX_DATE = "DATE '9999-12-31'"


def _deduplicate_snapshots(raw_conversations: DataFrame) -> DataFrame:
    """Select and parse the highest-precedence version of each conversation for each valid ``updated_at``."""
    valid_rows = raw_conversations.where(
        f"id IS NOT NULL AND {parse_export_time('updated_at')} IS NOT NULL"
    )
    return CONVERSATIONS.parse(
        get_latest_records(valid_rows, ["id", "updated_at"], CONVERSATIONS.precedence)
    )


def conversation_state_history(raw_conversations: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each conversation's state, assignee and priority."""
    snapshots = _deduplicate_snapshots(raw_conversations).selectExpr(
        "conversation_id",
        "updated_at",
        "struct(state, final_assignee_id AS assignee_id, is_priority) AS status",
    )
    periods = (
        Timelines.of(snapshots, "conversation_id", ["updated_at"])
        .scan(earlier_status=previous("status"))
        .where("status IS DISTINCT FROM earlier_status")
        .scan(period_no=running_count(), valid_to=following("updated_at"))
    )
    return periods.rows.selectExpr(
        "conversation_id",
        "period_no",
        "status.*",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def export_reconciliation(raw_conversations: DataFrame, parts: DataFrame) -> DataFrame:
    """Reconcile each conversation snapshot with the state and assignee replayed from its events up to that time.

    A ``verdict`` other than ``ok`` indicates a missing event or an incorrect snapshot. Snapshots and events share
    one timeline, so each event is read once regardless of how many snapshots follow it.
    """
    new_state_expr = f"""CASE WHEN is_close THEN 'closed' WHEN is_snooze THEN 'snoozed'
        WHEN ({intermediate.IS_CUSTOMER_MESSAGE}) OR part_group = 'Open' THEN 'open' END"""
    events = parts.dropna(
        subset=["conversation_id", "part_id", "created_at"]
    ).selectExpr(
        "conversation_id",
        "created_at AS moment",
        "false AS is_snapshot",
        "part_id",
        f"{new_state_expr} AS new_state",
        # Wrap in a struct to distinguish an unassignment (null id) from a non-assignment event (null struct).
        "IF(is_assignment, struct(assigned_to_id AS id), NULL) AS new_assignee",
    )
    snapshots = _deduplicate_snapshots(raw_conversations).selectExpr(
        "conversation_id",
        "updated_at AS moment",
        "true AS is_snapshot",
        "state",
        "final_assignee_id AS assignee_id",
    )
    timelines = Timelines.of(
        union_all([events, snapshots]),
        "conversation_id",
        ["moment", "is_snapshot", "part_id"],
    )
    replayed = timelines.scan(
        nb_events=running_count("NOT is_snapshot"),
        last_state=previous("new_state"),
        holder=previous("new_assignee"),
    )
    comparison = replayed.rows.where("is_snapshot").selectExpr(
        "conversation_id",
        "moment AS updated_at",
        "state",
        "assignee_id",
        "nb_events",
        "coalesce(last_state, 'open') AS replayed_state",
        "holder.id AS replayed_assignee_id",
    )
    match_status_expr = """CASE WHEN nb_events = 0 THEN 'no_events'
        WHEN state <=> replayed_state THEN IF(assignee_id <=> replayed_assignee_id, 'ok', 'assignee_differs')
        ELSE IF(assignee_id <=> replayed_assignee_id, 'state_differs', 'both_differ') END"""
    return comparison.selectExpr("*", f"{match_status_expr} AS verdict")


def time_in_state(periods: DataFrame) -> DataFrame:
    """Aggregate the durations of completed ``conversation_state_history`` periods by state and start week."""
    keys = ["week_start_date", "state"]
    durations = periods.where("NOT is_current").selectExpr(
        f"{week_start('valid_from')} AS week_start_date",
        "state",
        f"{seconds_between('valid_from', 'valid_to')} AS seconds",
    )
    totals = aggregate_with_median(
        durations, keys, "seconds", {"nb_periods": "count(*)", "spent": "sum(seconds)"}
    )
    return totals.selectExpr(
        *keys,
        "nb_periods",
        "spent / 3600 AS total_hours",
        "median / 3600 AS median_hours",
    )


def _stage_weekly_versions(raw: DataFrame, export: Export) -> DataFrame:
    """Return staged rows for every version that was current at the end of a load week.

    A version is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive), the first week in
    which a higher-precedence version was loaded. Rows are first deduplicated by id and week, so each
    window partition has at most one row per week.
    """
    versions = export.identified(raw).selectExpr(
        "*", f"coalesce({week_start('_sdc_batched_at')}, {_MIN_DATE}) AS known_from"
    )
    latest_per_week = get_latest_records(
        versions, ["id", "known_from"], export.precedence
    )
    precedence_order = ", ".join(f"{name} DESC" for name in export.precedence)
    superseding_window = f"PARTITION BY id ORDER BY {precedence_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    validity_periods = latest_per_week.selectExpr(
        "*", f"min(known_from) OVER ({superseding_window}) AS known_until"
    )
    return export.parse(
        validity_periods.where("(known_from < known_until) IS NOT FALSE"),
        "known_from",
        "known_until",
    )


def weekly_kpi_restatement(
    raw_conversations: DataFrame, raw_events: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compare each week's support KPIs as of the following Monday with their final values.

    To avoid a rebuild per week, each version is labelled with the weeks in which it was current. Each
    conversation is then evaluated twice: as of the end of its creation week, and using the latest data.
    """
    was_current = "known_from <= viewed_in AND (viewed_in < known_until) IS NOT FALSE"
    events = (
        intermediate.flag_support_assignments(
            _stage_weekly_versions(raw_events, EVENTS), roster
        )
        .groupBy("conversation_id", "known_from", "known_until")
        .agg(
            *exprs(
                f"{intermediate.FIRST_REPLY_AGGREGATES['first_admin_reply_at']} AS replied_at",
                "any(to_support) AS to_support",
            )
        )
    )
    snapshots = (
        _stage_weekly_versions(raw_conversations, CONVERSATIONS)
        .where("created_at IS NOT NULL")
        .selectExpr(
            "*", f"explode(array({week_start('created_at')}, {_MAX_DATE})) AS viewed_in"
        )
        .where(was_current)
        .select("conversation_id", "viewed_in", "created_at", "csat_rating")
    )
    support_snapshots = (
        snapshots.join(events, "conversation_id")
        .where(was_current)
        .groupBy(*snapshots.columns)
        .agg(
            *exprs(
                "min(replied_at) AS first_admin_reply_at",
                "any(to_support) AS to_support",
            )
        )
        .where("to_support")
    )
    snapshot_filters = {
        "_then": f"viewed_in < {_MAX_DATE}",
        "": f"viewed_in = {_MAX_DATE}",
    }
    measures = {
        "volume": "count_if({side})",
        "pct_under_5min": percent_true("is_replied_under_5min", "{side}", digits=1),
        "pct_csat_positive": percent_true(
            IS_POSITIVE, "{side} AND csat_rating IS NOT NULL", digits=1
        ),
    }
    columns = [
        f"{measure.format(side=condition)} AS {name}{suffix}"
        for name, measure in measures.items()
        for suffix, condition in snapshot_filters.items()
    ]
    week = expr(f"{week_start('created_at')} AS conversation_created_week")
    return (
        intermediate.with_response_measures(support_snapshots)
        .groupBy(week)
        .agg(*exprs(*columns))
        .where("volume > 0")
    )
