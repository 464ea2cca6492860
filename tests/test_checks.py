"""Test that each data quality check passes on valid models and fails on the violation it targets."""

import pytest
from pyspark.sql.functions import expr

from deskpulse.helpdesk import Helpdesk
from deskpulse.quality.audits import schema_tests
from deskpulse.quality.checks import (
    QualityError,
    assert_quality,
    failed_checks,
    run_checks,
    standard_checks,
)
from deskpulse.settings import Settings
from deskpulse.sources.scratch import materialize
from tests.rows import (
    ADA,
    at,
    collect_columns,
    conversation,
    event,
    make_rating_payload,
    write_tables,
)

CHECKS = standard_checks(Settings(min_conversations=1))
FACT_TABLE = "fct_conversations"


def doubled(table):
    return table.union(table)


def make_column_transform(column: str, expression: str):
    return lambda table: table.withColumn(column, expr(expression))


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("desk"),
        raw_conversations=[conversation(1, conversation_rating=make_rating_payload(5))],
        raw_conversation_events=[event(1, 1, at(5), "Assignment", to=ADA)],
    )
    helpdesk = Helpdesk(spark, data_dir)
    return {
        table: materialize(helpdesk.model(table))
        for table in {check.table for check in CHECKS}
    }


def test_valid_models_pass_all_checks(models):
    report = run_checks(models, CHECKS)
    assert_quality(report)
    assert collect_columns(report, "test_name") == sorted(
        check.name for check in CHECKS
    )


@pytest.mark.parametrize(
    ("check", "table", "damage"),
    [
        ("check_fact_key", FACT_TABLE, doubled),
        ("check_conversation_key", "stg_conversations", doubled),
        (
            "check_part_key",
            "stg_parts",
            make_column_transform("part_id", "CAST(NULL AS BIGINT)"),
        ),
        ("check_rating_range", FACT_TABLE, make_column_transform("csat_rating", "6")),
        ("check_frt_sign", FACT_TABLE, make_column_transform("frt_seconds", "-1")),
        (
            "check_resolution_sign",
            FACT_TABLE,
            make_column_transform("resolution_minutes", "-1"),
        ),
        (
            "check_close_order",
            FACT_TABLE,
            make_column_transform(
                "closed_at", "conversation_created_at - INTERVAL 1 MILLISECOND"
            ),
        ),
        ("check_response_key", "first_response", doubled),
        (
            "check_support_assignee",
            FACT_TABLE,
            make_column_transform("first_support_assignee_id", "NULL"),
        ),
        ("check_min_volume", FACT_TABLE, lambda fact_df: fact_df.where("false")),
        (
            "check_roster_complete",
            "dim_agents",
            lambda roster_df: roster_df.where("is_active"),
        ),
    ],
)
def test_violation_fails_only_the_matching_check(models, check, table, damage):
    report = run_checks({**models, table: damage(models[table])}, CHECKS)
    assert failed_checks(report) == {check: 1}


def test_negative_count_does_not_offset_other_failures(models):
    roster_df = models["dim_agents"]
    invalid_models = {
        **models,
        FACT_TABLE: doubled(models[FACT_TABLE]),
        "dim_agents": roster_df.union(roster_df.where("NOT is_active")),
    }
    with pytest.raises(QualityError) as exc_info:
        assert_quality(run_checks(invalid_models, CHECKS))
    assert list(exc_info.value.failed.items()) == [
        ("check_fact_key", 1),
        ("check_roster_complete", -1),
    ]


def test_events_with_null_join_key_are_filtered_before_join(desk_of):
    helpdesk = desk_of(
        raw_conversations=[conversation(1)],
        raw_conversation_events=[
            event(n, n if n < 3 else None, at(n)) for n in range(1, 500)
        ],
    )
    # Only the relationship tests read this column, so a null join key that reached the join would raise.
    raise_on_null_key = (
        "IF(conversation_id IS NULL, raise_error('null key'), conversation_created_at)"
    )
    parts_df = helpdesk.parts.withColumn(
        "conversation_created_at", expr(raise_on_null_key)
    )
    failures = dict(schema_tests(helpdesk.conversations, parts_df).collect())
    assert (
        failures["event_conversation_not_null"],
        failures["event_conversation_exists"],
    ) == (497, 1)
