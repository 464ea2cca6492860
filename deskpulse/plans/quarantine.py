"""A build that quarantines invalid rows first, so that they do not fail the quality gate."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from deskpulse.functions.sql import aliased, exprs
from deskpulse.models.intermediate import (
    ASSIGNMENT_AGGREGATES,
    flag_support_assignments,
)
from deskpulse.models.marts import LAST_CLOSE_AGGREGATES, Roster, dim_agents
from deskpulse.models.staging import CONVERSATIONS, EVENTS, Export
from deskpulse.operators.lookup import lookup
from deskpulse.plans.build import BuildResult, finish_build
from deskpulse.plans.concurrency import run_concurrently
from deskpulse.quality.checks import (
    CLOSED_BEFORE_CREATION,
    RATING_OFF_SCALE,
    SUPPORT_WITHOUT_ASSIGNEE,
)
from deskpulse.settings import Settings
from deskpulse.sources.releases import Releases
from deskpulse.sources.scratch import materialize
from deskpulse.sources.warehouse import Warehouse


def build_with_quarantine(
    releases: Releases,
    raw_tables: Mapping[str, DataFrame],
    roster: Roster,
    settings: Settings,
) -> BuildResult:
    """Build a new warehouse from the valid rows, and publish it only if every check passes.

    If an id's current version is invalid, all of its rows are quarantined, so an older version never
    becomes current instead. Those rows are written unchanged to the ``quarantine`` layer, with a ``reason``.
    """
    warehouse = releases.new_candidate()
    agents = dim_agents(warehouse.spark, roster)

    raw_events = raw_tables[EVENTS.table]
    valid_events, invalid_events = _write_valid_and_quarantined(
        warehouse, EVENTS, raw_events, _find_invalid_events(raw_events)
    )
    parts = warehouse.write(EVENTS.model, EVENTS.stage(valid_events))

    raw_conversations = raw_tables[CONVERSATIONS.table]
    reasons = _find_invalid_conversations(raw_conversations, parts, agents)
    valid_versions, invalid_versions = _write_valid_and_quarantined(
        warehouse, CONVERSATIONS, raw_conversations, reasons
    )
    conversations = warehouse.write(
        CONVERSATIONS.model, CONVERSATIONS.stage(valid_versions)
    )

    valid_tables = {EVENTS.table: valid_events, EVENTS.model: parts}
    valid_tables |= {
        CONVERSATIONS.table: valid_versions,
        CONVERSATIONS.model: conversations,
    }
    result = finish_build(warehouse, valid_tables, agents, settings)
    if result.exit_status == 0:
        releases.publish(warehouse)
    return replace(
        result,
        quarantined={
            CONVERSATIONS.table: invalid_versions,
            EVENTS.table: invalid_events,
        },
    )


def _find_invalid_events(raw_events: DataFrame) -> DataFrame:
    """Return ``id`` and ``reason`` for malformed events. Only ids with a malformed version need ranking."""
    candidate_ids = materialize(
        raw_events.where(f"{EVENTS.defect} IS NOT NULL").select("id").distinct()
    )
    current_df = EVENTS.current_versions(
        raw_events.join(candidate_ids, "id", "left_semi")
    )
    return current_df.selectExpr("id", f"{EVENTS.defect} AS reason")


def _find_invalid_conversations(
    raw_conversations: DataFrame, parts: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return each conversation's ``id``, with a ``reason`` if it is malformed or violates a business rule."""
    current_df = CONVERSATIONS.current_versions(raw_conversations).selectExpr(
        "*", f"{CONVERSATIONS.defect} AS defect"
    )
    conversations = CONVERSATIONS.parse(current_df, "defect").withColumnRenamed(
        "created_at", "conversation_created_at"
    )
    violation_expr = (
        f"CASE WHEN {RATING_OFF_SCALE} THEN 'rating_off_scale' "
        f"WHEN {CLOSED_BEFORE_CREATION} THEN 'closed_before_creation' "
        f"WHEN {SUPPORT_WITHOUT_ASSIGNEE} THEN 'undated_support_assignment' END"
    )
    measures = exprs(*aliased({**LAST_CLOSE_AGGREGATES, **ASSIGNMENT_AGGREGATES}))
    summary = (
        flag_support_assignments(parts, agents)
        .groupBy("conversation_id")
        .agg(*measures)
    )
    return conversations.join(summary, "conversation_id", "left").selectExpr(
        "conversation_id AS id", f"coalesce(defect, {violation_expr}) AS reason"
    )


def _write_valid_and_quarantined(
    warehouse: Warehouse, export: Export, raw_df: DataFrame, reasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into valid and quarantined rows, write both, and return the stored tables."""
    invalid_ids = materialize(reasons.where("reason IS NOT NULL"))
    flagged = lookup(raw_df, invalid_ids, "id", export.precedence).selectExpr(
        *raw_df.columns, "IF(id IS NULL, 'null_id', reason) AS reason"
    )
    valid_df = flagged.where("reason IS NULL").drop("reason")
    quarantined_df = flagged.where("reason IS NOT NULL")
    results = run_concurrently(
        warehouse.spark,
        {
            "kept": lambda: warehouse.write(export.table, valid_df),
            "set_aside": lambda: warehouse.write(
                export.table, quarantined_df, "quarantine"
            ),
        },
    )
    return results["kept"], results["set_aside"]
