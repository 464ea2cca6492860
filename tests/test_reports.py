"""Tests for report denominators, reference weeks and row order, using hand-calculated expected values."""

import pytest

from deskpulse.helpdesk import Helpdesk
from deskpulse.reports import dashboard, insights, satisfaction
from deskpulse.sources.scratch import materialize
from tests.rows import (
    ADA,
    IDLER,
    LEAVER,
    NAMESAKE,
    at,
    collect_columns,
    conversation,
    event,
    make_rating_payload,
    format_tags,
    write_tables,
)


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    """Build four support conversations in one week (fast, slow, outbound, unanswered) and one two weeks earlier."""
    conversations = [
        conversation(
            1,
            conversation_rating=make_rating_payload(5),
            tags=format_tags("billing", "billing", None),
        ),
        conversation(
            2,
            conversation_rating=make_rating_payload(1, NAMESAKE),
            tags=format_tags("Billing"),
        ),
        conversation(3, conversation_rating=make_rating_payload(None)),
        conversation(4),
        conversation(5, at(days=-13)),
    ]
    replies = [event(1, 1, at(9)), event(2, 2, at(600)), event(3, 3, at(-5))]
    assignments = [event(10 + n, n, at(1), "Assignment", to=ADA) for n in range(1, 6)]
    tables = {
        "raw_conversations": conversations,
        "raw_conversation_events": replies + assignments,
    }
    return Helpdesk(spark, write_tables(tmp_path_factory.mktemp("desk"), **tables))


@pytest.fixture(scope="module")
def fact(desk):
    return materialize(desk.fact)


def test_kpi_banner_does_not_replace_empty_previous_week_with_older_week(fact):
    assert collect_columns(dashboard.kpi_banner(fact), "label", "volume") == [
        ("S-1", 4)
    ]


def test_positive_csat_rate_denominator_differs_by_report(desk, fact):
    assert collect_columns(dashboard.kpi_banner(fact), "pct_csat_positive") == [25.0]
    assert collect_columns(dashboard.weekly_trend(fact), "pct_csat_positive") == [
        None,
        50.0,
    ]
    assert collect_columns(
        dashboard.agent_scorecard(fact, desk.roster), "nb_csat", "pct_csat_positive"
    )[0] == (1, 50.0)


def test_outbound_conversations_count_as_sla_misses_unless_excluded(fact):
    assert collect_columns(dashboard.weekly_trend(fact), "pct_under_5min") == [
        0.0,
        25.0,
    ]
    assert collect_columns(dashboard.weekly_trend_inbound(fact), "pct_under_5min") == [
        0.0,
        33.3,
    ]


def test_inbound_kpi_banner_uses_latest_week_even_if_outbound_only(fact):
    assert (
        collect_columns(
            dashboard.kpi_banner_inbound(fact.where("conversation_id IN (3, 5)"))
        )
        == []
    )


def test_scorecard_separates_agents_with_same_name_and_sorts_idle_agents_last(
    desk, fact
):
    scorecard_df = dashboard.with_bands(dashboard.agent_scorecard(fact, desk.roster))
    assert collect_columns(
        scorecard_df,
        "admin_id",
        "nb_first_replied",
        "median_frt_min",
        "pct_csat_positive_band",
    ) == [
        (ADA, 3, 5.1, "mid"),
        (NAMESAKE, 0, None, "low"),
        (LEAVER, 0, None, None),
        (IDLER, 0, None, None),
    ]


def test_frt_buckets_are_sorted_fastest_first(fact):
    expected = [
        ("<1min", 20.0),
        ("5-30min", 20.0),
        ("sans rép.", 40.0),
        ("outbound", 20.0),
    ]
    assert collect_columns(dashboard.frt_distribution(fact), "label", "pct") == expected


def test_tag_reports_count_every_occurrence_and_match_exactly(fact):
    assert collect_columns(dashboard.top_tags(fact)) == [
        ("billing", 2),
        ("Billing", 1),
        (None, 1),
    ]
    assert collect_columns(insights.tag_share(fact, "billing")) == [
        ("billing", 2, 5, 40.0)
    ]
    assert collect_columns(insights.tag_share(fact, "' OR '1")) == [
        ("' OR '1", 0, 5, 0.0)
    ]


def test_csat_response_rate_supports_grouping(fact):
    by_bucket_df = satisfaction.csat_response_rate(fact, by=["frt_bucket"]).orderBy(
        "frt_bucket"
    )
    assert collect_columns(by_bucket_df, "pct_avec_csat") == [0.0, 100.0, 100.0]


def test_reports_handle_empty_input(desk, fact):
    empty_df = fact.where("conversation_id < 0")
    assert collect_columns(satisfaction.csat_response_rate(empty_df)) == [
        (0, None, None)
    ]
    assert collect_columns(satisfaction.frt_csat_correlation(empty_df)) == [(None, 0)]
    assert collect_columns(insights.tag_share(empty_df, "billing")) == [
        ("billing", 0, 0, None)
    ]
    assert collect_columns(insights.heatmap_matrix(empty_df)) == [
        (day, *[0] * 24) for day in range(1, 8)
    ]
    assert dashboard.agent_scorecard(empty_df, desk.roster).count() == 4
    assert satisfaction.sla_threshold_curve(empty_df).count() == 1_440
    assert (
        collect_columns(dashboard.kpi_cube(empty_df))
        == collect_columns(satisfaction.csat_response_bias(empty_df))
        == []
    )
