"""End-to-end tests for the batch jobs. The malformed values are synthetic."""

from datetime import date

import pytest

from deskpulse.cli import main
from deskpulse.helpdesk import Helpdesk
from deskpulse.plans.build import build_warehouse
from deskpulse.plans.quarantine import build_with_quarantine
from deskpulse.settings import Settings
from deskpulse.sources.releases import Releases
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from deskpulse.sources.warehouse import LAYER_BY_TABLE, Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    ADA,
    ROSTER,
    at,
    collect_columns,
    conversation,
    event,
    make_rating_payload,
    format_tags,
    write_csv_export,
    write_parquet,
)

SETTINGS = Settings(as_of=date(2021, 10, 10), min_conversations=1)
ROSTER_ROWS = [tuple(member.values()) for member in ROSTER]

CONVERSATIONS = [
    conversation(1, tags=format_tags("billing")),
    conversation(1, _sdc_sequence=0),
    conversation(2),
]
EVENTS = [event(1, 1, at(5)), event(2, 1, at(1), "Assignment", to=ADA)]


@pytest.fixture
def exports(tmp_path):
    def write_exports(conversations=CONVERSATIONS, events=EVENTS) -> tuple[str, str]:
        return (
            write_csv_export(
                tmp_path / "conversations.csv", RAW_CONVERSATIONS, conversations
            ),
            write_csv_export(tmp_path / "events.csv", RAW_EVENTS, events),
        )

    return write_exports


def collect_summary_amounts(build) -> dict:
    return {(stage, item): amount for stage, item, amount in build.summary().collect()}


def test_missing_export_fails_build_before_writing_output(spark, tmp_path, exports):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        build_warehouse(
            spark,
            exports()[0],
            str(tmp_path / "nowhere.csv"),
            ROSTER_ROWS,
            tmp_path / "out",
            SETTINGS,
        )
    assert not (tmp_path / "out").exists()


def test_build_overwrites_previous_and_interrupted_builds(spark, tmp_path, exports):
    def run_build(conversations):
        return build_warehouse(
            spark, *exports(conversations), ROSTER_ROWS, tmp_path / "out", SETTINGS
        )

    initial_summary = collect_summary_amounts(run_build(CONVERSATIONS))
    assert {key: amount for key, amount in initial_summary.items() if amount} == {
        ("raw", "raw_conversations"): 3,
        ("raw", "raw_conversation_events"): 2,
        ("staging", "stg_conversations"): 2,
        ("staging", "stg_parts"): 2,
        ("intermediate", "first_response"): 2,
        ("intermediate", "assignment_history"): 1,
        ("intermediate", "admin_messages"): 1,
        ("marts", "dim_date"): 2_556,
        ("marts", "dim_agents"): 4,
        ("marts", "fct_conversations"): 2,
        ("marts", "fct_agent_daily"): 30,
        ("report", "agent_scorecard"): 4,
        ("report", "frt_distribution"): 1,
        ("report", "top_tags"): 1,
    }

    failed_build = run_build(
        [conversation(9, conversation_rating=make_rating_payload(6))]
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    assert (failed_build.exit_status, failed_build.reports) == (1, {})
    assert collect_columns(warehouse.read("fct_conversations"), "conversation_id") == [
        9
    ]
    assert not warehouse.has("top_tags", "reports")
    assert spark.read.parquet(warehouse.path("top_tags", "reports")).isEmpty()
    assert warehouse.sql("FROM fct_conversations").count() == 1

    with pytest.raises(Exception, match="unreadable_created_at"):
        run_build([conversation(8, created_at="soon")])
    missing_tables = {
        "stg_conversations",
        "first_response",
        "fct_conversations",
        "fct_agent_daily",
    }
    assert LAYER_BY_TABLE.keys() - warehouse.register_views() == missing_tables
    with pytest.raises(FileNotFoundError):
        warehouse.read("fct_conversations")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.sql("FROM fct_conversations")
    assert collect_summary_amounts(run_build(CONVERSATIONS)) == initial_summary


def test_quarantines_all_versions_of_invalid_ids_and_publishes_only_passing_builds(
    spark, tmp_path, desk_of
):
    helpdesk = desk_of(
        raw_conversations=[
            *CONVERSATIONS,
            conversation(2, tags="{", _sdc_sequence=0),
            conversation(None),
            conversation(3, tags="7"),
            conversation(3, _sdc_sequence=0),
            conversation(4, conversation_rating=make_rating_payload(0)),
            conversation(5),
            conversation(6),
        ],
        raw_conversation_events=[
            *EVENTS,
            event(None, 1, at(1)),
            event(3, 2, at(-1), "Close", author="{"),
            event(3, 2, at(-1), "Close", _sdc_sequence=0),
            event(4, 5, at(-1), "Close"),
            event(5, 6, at(1), "Assignment", to=ADA, created_at=None),
        ],
    )
    releases = Releases(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        releases.current()

    build = build_with_quarantine(
        releases, helpdesk.raw_tables, helpdesk.roster, SETTINGS
    )
    assert_same_rows(
        collect_columns(build.quarantined[RAW_CONVERSATIONS], "id", "reason"),
        [
            (None, "null_id"),
            *[(3, "malformed_tags")] * 2,
            (4, "rating_off_scale"),
            (5, "closed_before_creation"),
            (6, "undated_support_assignment"),
        ],
    )
    assert_same_rows(
        collect_columns(build.quarantined[RAW_EVENTS], "id", "reason"),
        [(None, "null_id"), *[(3, "malformed_author")] * 2],
    )
    for name, raw_df in helpdesk.raw_tables.items():
        assert_same_rows(
            build.tables[name].union(build.quarantined[name].drop("reason")).collect(),
            raw_df.collect(),
        )
    assert (
        build.exit_status,
        collect_summary_amounts(build)["quarantine", RAW_EVENTS],
    ) == (0, 3)

    empty_roster_build = build_with_quarantine(
        releases, helpdesk.raw_tables, [], SETTINGS
    )
    assert empty_roster_build.exit_status == 1
    assert releases.current().read("dim_agents").count() == 4
    assert sorted(
        collect_columns(releases.current().read("fct_conversations"), "conversation_id")
    ) == [1, 2]


def test_build_with_quarantine_succeeds_despite_invalid_values(spark, tmp_path, messy):
    def build_parse_failure_predicate(*columns: str) -> str:
        return " OR ".join(
            f"(raw.{name} IS NOT NULL AND staged.{name} IS NULL)" for name in columns
        )

    invalid_events_sql = f"""
        SELECT id FROM current_event_versions raw JOIN stg_parts staged ON part_id = id
        WHERE {build_parse_failure_predicate("created_at", "updated_at", "conversation_created_at")} OR NOT json_valid(author)"""
    valid_events_sql = f"FROM main.{RAW_EVENTS} WHERE id NOT IN {[event_id for (event_id,) in run_sql(messy, invalid_events_sql)]}"
    invalid_conversations_sql = f"""
        SELECT id FROM current_conversation_versions raw
        JOIN stg_conversations staged ON staged.conversation_id = id
        JOIN fct_conversations fact ON fact.conversation_id = id
        WHERE {build_parse_failure_predicate("created_at", "updated_at")} OR NOT json_valid(assignee) OR NOT json_valid(conversation_rating)
            OR (trim(tags) <> 'null' AND staged.tag_names IS NULL)
            OR fact.csat_rating NOT BETWEEN 1 AND 5 OR closed_at < conversation_created_at
            OR (is_handled_by_support AND first_support_assignee_id IS NULL)"""
    valid_conversations_sql = (
        f"FROM {RAW_CONVERSATIONS} WHERE id NOT IN ({invalid_conversations_sql})"
    )

    helpdesk = Helpdesk(spark, messy)
    build = build_with_quarantine(
        Releases(spark, tmp_path), helpdesk.raw_tables, helpdesk.roster, SETTINGS
    )
    assert build.exit_status == 0
    assert_same_rows(
        build.tables[RAW_EVENTS].collect(), run_sql(messy, valid_events_sql)
    )
    assert_same_rows(
        build.tables[RAW_CONVERSATIONS].collect(),
        run_sql(messy, valid_conversations_sql, **{RAW_EVENTS: valid_events_sql}),
    )


def test_command_line(spark, tmp_path, exports, capsys):
    write_parquet(tmp_path / "roster.parquet", "support_agents", ROSTER)
    conversations_path, events_path = exports()
    warehouse_args = ["--warehouse", str(tmp_path / "out")]
    input_args = [
        "--conversations",
        conversations_path,
        "--roster",
        str(tmp_path / "roster.parquet"),
        "--as-of",
        "2021-10-10",
    ]

    assert main(["build", *warehouse_args, *input_args, "--events", "nowhere.csv"]) == 2
    assert main(["build", *warehouse_args, *input_args, "--events", events_path]) == 1
    assert (
        main(["dashboard", *warehouse_args])
        == main(["dashboard", *warehouse_args])
        == 0
    )
    assert collect_columns(
        Warehouse(spark, tmp_path / "out").read("top_tags", "dashboard")
    ) == [("billing", 1)]
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "SELECT frt_bucket FROM fct_conversations WHERE conversation_id = 1",
            ]
        )
        == 0
    )
    assert "under_1_min" in capsys.readouterr().out
