"""Test that incrementally maintained tables match a full build."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from deskpulse.analysis.history import weekly_kpi_restatement
from deskpulse.definitions import get_query_sql
from deskpulse.helpdesk import Helpdesk
from deskpulse.models.staging import CONVERSATIONS
from deskpulse.plans.incremental import (
    AgentDailyTable,
    StagedTable,
    incremental_fact,
    refresh_fact,
)
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.limits import override_broadcast_threshold, recorded_stages
from tests.rows import ADA, at, collect_columns, conversation, event


def test_merge_ignores_stale_versions_and_replayed_loads(spark, tmp_path, desk_of):
    loads = {
        1: [conversation(1, state="old", _sdc_sequence=1), conversation(None)],
        2: [
            conversation(1, state="new", _sdc_sequence=3),
            conversation(2, state="only"),
        ],
        3: [
            conversation(1, state="late", _sdc_sequence=2),
            conversation(2, state="only"),
        ],
        4: [],
    }
    staged = StagedTable(spark, tmp_path, CONVERSATIONS)
    for load_id in (4, 2, 1, 3, 2):
        staged.merge(
            desk_of(raw_conversations=loads[load_id]).raw_conversations, load_id
        )
    stored_rows = collect_columns(
        staged.read_with_loads(),
        "conversation_id",
        "state",
        "first_load",
        "current_load",
    )
    assert_same_rows(stored_rows, [(1, "new", 1, 2), (2, "only", 2, 2)])
    assert staged.table.changes(after=3).isEmpty()


def test_merge_shuffles_load_only_once(spark, tmp_path, desk_of):
    raw_df = desk_of(
        raw_conversations=map(conversation, range(2_000))
    ).raw_conversations
    staged = StagedTable(spark, tmp_path, CONVERSATIONS, ids_per_range=512)
    with recorded_stages(spark) as stages:
        staged.merge(raw_df, load=1)
    assert sum(stage.rows_shuffled for stage in stages) < 2_100
    assert staged.read().count() == 2_000


def test_merge_deduplicates_hot_key_before_shuffle(spark, tmp_path, desk_of):
    helpdesk = desk_of(
        raw_conversations=[
            conversation(1, state=str(n), _sdc_sequence=n) for n in range(2_000)
        ]
    )
    staged = StagedTable(spark, tmp_path, CONVERSATIONS, ids_per_range=512)
    with recorded_stages(spark) as stages:
        staged.merge(helpdesk.raw_conversations, load=1)
    assert max(stage.rows_received for stage in stages) < 100
    assert collect_columns(staged.read(), "state") == ["1999"]


def test_columns_parsed_on_read_match_full_build(spark, tmp_path, messy):
    helpdesk = Helpdesk(spark, messy)
    fact = incremental_fact(spark, tmp_path, helpdesk.roster)
    fact.apply(*helpdesk.raw_tables.values())
    for staged, expected_df in (
        (fact.conversations, helpdesk.conversations),
        (fact.summaries.parts, helpdesk.parts),
    ):
        assert "updated_at" not in staged.table.read().columns
        assert staged.read().dtypes == expected_df.dtypes
        assert_same_rows(staged.read().collect(), expected_df.collect())


def test_moved_event_updates_only_its_old_and_new_conversations(
    spark, tmp_path, desk_of
):
    initial_load = desk_of(
        raw_conversations=map(conversation, (1, 2, 3)),
        raw_conversation_events=[event(1, 1, at(5))],
    )
    increment = desk_of(
        raw_conversations=[conversation(3, _sdc_sequence=2), conversation(4)],
        raw_conversation_events=[event(1, 2, at(5), _sdc_sequence=2)],
    )
    fact = incremental_fact(spark, tmp_path, initial_load.roster)
    fact.apply(initial_load.raw_conversations, initial_load.raw_events)
    changes_df = refresh_fact(fact, increment.raw_conversations, increment.raw_events)
    assert_same_rows(
        collect_columns(
            changes_df, "conversation_id", "change_type", "old_frt_bucket", "frt_bucket"
        ),
        [
            (1, "update", "under_1_min", "no_admin_reply"),
            (2, "update", "no_admin_reply", "under_1_min"),
            (4, "insert", None, "no_admin_reply"),
        ],
    )
    assert refresh_fact(
        fact, increment.raw_conversations, increment.raw_events
    ).isEmpty()


@pytest.mark.parametrize(("stopped_table", "n_bytes"), [(-1, 10_000_000), (-2, -1)])
def test_fact_table_recovers_from_failure_between_table_commits(
    spark, tmp_path, messy, monkeypatch, stopped_table, n_bytes
):
    def simulate_commit_failure(*_):
        raise InterruptedError

    helpdesk = Helpdesk(spark, messy)
    increments = [
        [
            raw_df.where(f"pmod(hash(*), 3) = {n}")
            for raw_df in helpdesk.raw_tables.values()
        ]
        for n in range(3)
    ]
    with override_broadcast_threshold(spark, n_bytes):
        fact = incremental_fact(spark, tmp_path, helpdesk.roster, ids_per_range=512)
        fact.apply(*increments[0])
        monkeypatch.setattr(
            fact.tables[stopped_table], "commit", simulate_commit_failure
        )
        with pytest.raises(InterruptedError):
            fact.apply(*increments[1])

        restarted_fact = incremental_fact(
            spark, tmp_path, helpdesk.roster, ids_per_range=512
        )
        restarted_fact.apply(*increments[2])
    assert_matches_sql(
        restarted_fact.table.read(), messy, get_query_sql("fct_conversations")
    )


def test_rows_read_for_small_increment_do_not_scale_with_history(
    spark, tmp_path, desk_of, monkeypatch
):
    def count_rows_read(n_events: int) -> int:
        # Conversation 0 is a hot key with a third of the events.
        events = [event(n, n // 4 if n % 3 else 0, at(n)) for n in range(n_events)]
        conversations = [conversation(n) for n in range(n_events // 4)]
        increment = [
            event(10, 2, at(-5), _sdc_sequence=2, updated_at=events[10]["updated_at"])
        ]
        increment += [event(n_events, 0, at(n_events), "Close")]
        history = desk_of(
            raw_conversations=conversations, raw_conversation_events=events
        )
        fact = incremental_fact(
            spark, tmp_path / str(n_events), history.roster, ids_per_range=128
        )
        fact.apply(*history.raw_tables.values())

        read_paths = []
        read_parquet = DataFrameReader.parquet
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameReader,
                "parquet",
                lambda *args: read_paths.extend(args[1:]) or read_parquet(*args),
            )
            fact.apply(*desk_of(raw_conversation_events=increment).raw_tables.values())
        full_dataset = desk_of(
            raw_conversations=conversations, raw_conversation_events=events + increment
        )
        assert_matches_sql(
            fact.table.read(), full_dataset.data_dir, get_query_sql("fct_conversations")
        )
        directories = (Path(path.removeprefix("file:")) for path in read_paths)
        return sum(
            pq.read_metadata(file).num_rows
            for directory in directories
            for file in directory.glob("*.parquet")
        )

    assert count_rows_read(10_240) < 1.25 * count_rows_read(1_024)


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path, desk_of):
    def backfill(helpdesk, first_day: int, last_day: int) -> None:
        daily_table.backfill(
            helpdesk.roster,
            helpdesk.messages,
            helpdesk.fact,
            date(2021, 10, first_day),
            date(2021, 10, last_day),
        )

    daily_table = AgentDailyTable(spark, tmp_path)
    backfill(desk_of(), 4, 5)
    late_data = desk_of(
        raw_conversation_events=[event(day, 1, at(days=day)) for day in range(3)]
    )
    backfill(late_data, 5, 6)
    backfill(late_data, 5, 6)
    assert collect_columns(
        daily_table.read().where(f"admin_id = '{ADA}'").orderBy("date_day"),
        "nb_messages_sent",
    ) == [0, 1, 1]
    assert daily_table.read().count() == 3 * 3


def test_restatement_matches_weekly_point_in_time_rebuilds(spark, messy):
    trend_sql = "SELECT conversation_created_week AS week, volume, pct_under_5min, pct_csat_positive FROM weekly_trend"
    expected = []
    for week, *final_kpis in run_sql(messy, f"{trend_sql} WHERE week IS NOT NULL"):
        as_of_filter = f"(_sdc_batched_at < DATE '{week}' + 7) IS NOT FALSE"
        table_overrides = {
            table: f"FROM main.{table} WHERE {as_of_filter}"
            for table in (RAW_CONVERSATIONS, RAW_EVENTS)
        }
        [(_, *as_of_kpis)] = run_sql(
            messy, f"{trend_sql} WHERE week = '{week}'", **table_overrides
        ) or [(week, 0, None, None)]
        expected.append(
            (week, *(value for pair in zip(as_of_kpis, final_kpis) for value in pair))
        )
    helpdesk = Helpdesk(spark, messy)
    assert_same_rows(
        weekly_kpi_restatement(
            helpdesk.raw_conversations, helpdesk.raw_events, helpdesk.roster
        ).collect(),
        expected,
    )
