"""Tests for the data models' business rules on handwritten rows. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from deskpulse.helpdesk import Helpdesk
from deskpulse.models import intermediate, marts, staging
from tests.comparison import assert_same_rows
from tests.messy import generate_messy_tables
from tests.rows import (
    ADA,
    LEAVER,
    MONDAY,
    ROSTER,
    at,
    collect_columns,
    conversation,
    event,
    format_export_time,
    make_rating_payload,
)


def test_deduplication_orders_by_updated_at_then_sequence_then_content(desk_of):
    desk = desk_of(
        raw_conversations=[
            conversation(1, state="late but old", _sdc_sequence=99),
            conversation(1, state="newer", updated_at=format_export_time(at(1))),
            conversation(2, state="nine", _sdc_sequence=9),
            conversation(2, state="a ten", _sdc_sequence=10),
            conversation(3, state=None),
            conversation(3, state="filled"),
            conversation(None),
        ]
    )
    assert collect_columns(desk.conversations.orderBy("conversation_id"), "state") == [
        "newer",
        "a ten",
        "filled",
    ]


def test_loaded_before_returns_point_in_time_snapshot(spark, desk_of):
    versions = [
        conversation(1, state="open"),
        conversation(1, state="closed", _sdc_sequence=2, _sdc_batched_at=MONDAY),
    ]
    snapshot = Helpdesk(
        spark, desk_of(raw_conversations=versions).data_dir, loaded_before=MONDAY.date()
    )
    assert collect_columns(snapshot.conversations, "state") == ["open"]


def test_events_with_null_id_deduplicate_to_one_row(desk_of):
    desk = desk_of(
        raw_conversation_events=[event(None, 1, at(1)), event(None, 2, at(2))]
    )
    assert collect_columns(desk.parts, "part_id", "conversation_id") == [(None, 2)]


@pytest.mark.parametrize(
    ("garbled", "defect"),
    [
        ({"created_at": "soon"}, "unreadable_created_at"),
        ({"updated_at": ""}, "unreadable_updated_at"),
        ({"assignee": "{'id': '1'}"}, "malformed_assignee"),
        ({"conversation_rating": '{"rating": 5'}, "malformed_conversation_rating"),
        ({"tags": '{"name": "a"}'}, "malformed_tags"),
    ],
)
def test_strict_staging_raises_on_malformed_latest_conversation(
    desk_of, garbled, defect
):
    raw_df = desk_of(raw_conversations=[conversation(7, **garbled)]).raw_conversations
    with pytest.raises(SparkRuntimeException, match=f"{defect} in id 7"):
        staging.stg_conversations(raw_df).collect()


@pytest.mark.parametrize(
    "column", ["created_at", "updated_at", "conversation_created_at", "author"]
)
def test_strict_staging_raises_on_malformed_latest_event(desk_of, column):
    raw_df = desk_of(
        raw_conversation_events=[event(None, 1, MONDAY, **{column: "?"})]
    ).raw_events
    with pytest.raises(SparkRuntimeException, match=f"{column} in id null"):
        staging.stg_parts(raw_df).collect()


def test_strict_staging_tolerates_nulls_invalid_optional_fields_and_superseded_rows(
    desk_of,
):
    rows = [
        conversation(1, created_at="soon", assignee="{", _sdc_sequence=0),
        conversation(
            1,
            created_at=None,
            waiting_since="n/a",
            assignee="7",
            conversation_rating="null",
            tags=" null",
        ),
        conversation(None, created_at="soon"),
    ]
    staged_df = staging.stg_conversations(
        desk_of(raw_conversations=rows).raw_conversations
    )
    assert collect_columns(
        staged_df, "created_at", "waiting_since", "final_assignee_id", "tag_names"
    ) == [(None,) * 4]


def test_frt_bucket_boundaries(desk_of):
    bucket_by_delay = {
        0: "under_1_min",
        59: "under_1_min",
        60: "under_5_min",
        299: "under_5_min",
        299.2: "under_30_min",
        1_800: "under_2_hours",
        7_200: "under_1_day",
        86_400: "over_1_day",
        -0.8: "outbound",
    }
    desk = desk_of(
        raw_conversations=[
            conversation(n, at(0.9)) for n in range(len(bucket_by_delay) + 1)
        ],
        raw_conversation_events=[
            *(event(n, n, at(0.9 + delay)) for n, delay in enumerate(bucket_by_delay)),
            event(99, len(bucket_by_delay), at(5), by=("bot", "1")),
        ],
    )
    responses_df = desk.responses.orderBy("conversation_id")
    assert collect_columns(responses_df, "frt_bucket") == [
        *bucket_by_delay.values(),
        "no_admin_reply",
    ]
    assert (
        collect_columns(responses_df, "is_replied_under_5min")
        == [True] * 4 + [False] * 6
    )


def test_reply_with_null_admin_id_sets_frt_but_not_first_responder(desk_of):
    replies = [
        event(1, 1, at(10), by=("admin", None)),
        event(3, 1, at(20)),
        event(2, 1, at(20), by=("admin", "z")),
    ]
    desk = desk_of(raw_conversations=[conversation(1)], raw_conversation_events=replies)
    assert collect_columns(
        desk.responses, "frt_seconds", "first_responder_admin_id"
    ) == [(10, "z")]


def test_conversation_stays_in_support_scope_after_reassignment(desk_of):
    assignees = [ADA, LEAVER, "a team"]
    desk = desk_of(
        raw_conversation_events=[
            event(n, 1, at(n), "Assignment", to=to) for n, to in enumerate(assignees)
        ]
    )
    history_df = intermediate.assignment_history(
        desk.parts, desk.roster.union(desk.roster)
    )
    assert collect_columns(history_df) == [
        (1, 3, 3, 2, True, ADA, at(0), LEAVER, at(1))
    ]


def test_fact_table_includes_conversations_without_events(desk_of):
    fact_df = desk_of(raw_conversations=[conversation(1)]).fact
    columns = (
        "is_handled_by_support",
        "nb_assignments",
        "nb_messages_total",
        "is_one_touch",
        "is_csat_positive",
    )
    assert collect_columns(fact_df, *columns) == [(False, 0, 0, False, None)]


def test_fact_table_is_unaffected_by_input_order_and_duplicates(desk_of):
    tables = generate_messy_tables(seed=2, n_conversations=30)
    redelivered_tables = {name: rows[::-1] * 2 for name, rows in tables.items()}
    assert_same_rows(
        desk_of(**redelivered_tables).fact.collect(), desk_of(**tables).fact.collect()
    )


def test_ratings_are_aggregated_by_utc_date(desk_of):
    desk = desk_of(
        raw_conversations=[
            conversation(
                1,
                conversation_rating=make_rating_payload(
                    5, when="2022-01-01T01:00:00+0200"
                ),
            )
        ]
    )
    daily_df = marts.fct_agent_daily(
        desk.roster, desk.messages, desk.fact, date(2021, 12, 31), date(2022, 1, 1)
    )
    assert daily_df.count() == 3 * 2
    assert collect_columns(
        daily_df.where("nb_csat_received > 0"), "admin_id", "date_day"
    ) == [(ADA, date(2021, 12, 31))]


def test_dim_date_range_is_inclusive(spark):
    assert marts.dim_date(spark, date(2021, 1, 1), date(2027, 12, 31)).count() == 2_556
    assert marts.dim_date(spark, date(2021, 1, 2), date(2021, 1, 1)).count() == 0


def test_dim_agents_accepts_roster_rows(spark):
    rows = [tuple(member.values()) for member in ROSTER]
    assert collect_columns(marts.dim_agents(spark, rows)) == rows
    assert marts.dim_agents(spark, []).dtypes == marts.dim_agents(spark, rows).dtypes
