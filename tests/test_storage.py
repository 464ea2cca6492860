"""Tests for keyed tables, the warehouse and scratch storage."""

from pathlib import Path

import pytest

from deskpulse.sources import scratch
from deskpulse.sources.keyed_table import KeyedTable, ChangeScope
from deskpulse.sources.tables import literal_table
from deskpulse.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.limits import override_broadcast_threshold
from tests.rows import collect_columns


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, {"key": "bigint", "n": "bigint"})


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "table", ["key"], ids_per_range=16_384)


def test_replace_writes_only_changed_rows(table, pairs):
    table.insert_new(pairs((1, 1), (2, 2), (3, 3), (4, 4), (None, 5)))
    scope = ChangeScope(pairs((1, 0), (2, 0), (3, 0), (6, 0), (None, 0)), "key")
    table.replace(scope, pairs((1, 1), (2, 20), (6, 6), (None, 50)))
    assert_same_rows(
        table.read().collect(), [(1, 1), (2, 20), (4, 4), (6, 6), (None, 50)]
    )
    expected_changes = [
        (2, 2, -1),
        (2, 20, 1),
        (3, 3, -1),
        (6, 6, 1),
        (None, 5, -1),
        (None, 50, 1),
    ]
    assert_same_rows(table.changes(after=1).collect(), expected_changes)


def test_read_merges_small_changes_without_shuffling_large_table(
    spark, table, pairs, capsys
):
    table.insert_new(
        spark.range(50_000).selectExpr("nullif(id, 0) AS key", "xxhash64(id) AS n")
    )
    table.replace(
        ChangeScope(pairs((7, 0), (8, 0), (None, 0)), "key"), pairs((7, 70), (None, 1))
    )
    with override_broadcast_threshold(spark, 50_000):
        current_df = table.read()
        scoped_df = table.read(ChangeScope(pairs((7, 0), (8, 0), (None, 0)), "key"))
    current_df.explain()
    assert "LeftAnti" in capsys.readouterr().out
    assert current_df.count() == 49_999
    assert_same_rows(scoped_df.collect(), [(7, 70), (None, 1)])


def test_large_change_set_is_not_broadcast_despite_small_file_size(
    spark, table, capsys
):
    table.insert_new(spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS n"))
    table.commit(spark.range(5_000).selectExpr("id AS key", "0L AS n", "1 AS _sign"))
    with override_broadcast_threshold(spark, 50_000):
        current_df = table.read()
    current_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_columns(current_df.selectExpr("count(*)", "count_if(n = 0)")) == [
        (50_000, 5_000)
    ]


def test_filter_on_updated_column_does_not_return_stale_rows(table, pairs):
    table.insert_new(pairs((1, 10)))
    table.replace(ChangeScope(pairs((1, 0)), "key"), pairs((1, 11)))
    assert (
        collect_columns(table.read(ChangeScope(pairs((0, 10)), "n")))
        == collect_columns(table.read(where="n < 11"))
        == []
    )


def test_totals_accumulate_across_snapshots(table, pairs):
    for deltas in ([(1, 1), (1, 1), (2, 1)], [(2, -1)], [(3, 5)], [(1, -1)]):
        table.accumulate(pairs(*deltas), count="n")
        table.compact(max_folders=2)
    assert_same_rows(table.read().collect(), [(1, 1), (3, 5)])
    assert len(table.obsolete_folders()) == 3


def test_read_prunes_partitions_and_compact_rewrites_only_changed_partitions(
    spark, table, pairs
):
    def extract_partitions(paths):
        return sorted(path.partition("part=")[2].partition("/")[0] for path in paths)

    table.insert_new(pairs((1, 1), (20_000, 1), (40_000, 1), (None, 1), (2**62 + 1, 1)))
    table.accumulate(pairs((20_000, 1), (40_000, -1)), count="n")
    scoped_df = table.read(ChangeScope(pairs((1, 0), (20_001, 0)), "key"))
    assert (collect_columns(scoped_df), extract_partitions(scoped_df.inputFiles())) == (
        [(1, 1)],
        ["0", "1", "1"],
    )

    table.compact(max_folders=1)
    assert extract_partitions(table.obsolete_folders()) == ["1", "1", "2", "2"]
    assert extract_partitions(table.read().inputFiles()) == ["-1", "0", "1"]
    assert_same_rows(
        table.read().collect(), [(1, 1), (20_000, 2), (None, 1), (2**62 + 1, 1)]
    )
    with pytest.raises(ValueError, match="16384 ids per range"):
        KeyedTable(spark, table.path, ["key"]).read()


def test_failed_commit_leaves_table_unchanged(table, pairs):
    table.insert_new(pairs((1, 1)))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            table.read().selectExpr(
                "key", "CAST(raise_error('stopped') AS BIGINT) AS n", "1 AS _sign"
            )
        )
    assert (table.last_commit, collect_columns(table.read())) == (1, [(1, 1)])
    table.insert_new(pairs((1, 9), (2, 2)))
    assert_same_rows(table.read().collect(), [(1, 1), (2, 2)])
    with pytest.raises(ValueError, match="already at commit 2"):
        table.insert_new(pairs((3, 3)), number=2)


def test_warehouse_tables_are_queryable_from_new_session(spark, tmp_path, pairs):
    Warehouse(spark, tmp_path).write("dim_agents", pairs((9, 9)))
    Warehouse(spark, tmp_path).write("dim_agents", pairs((1, 1), (2, 2)))
    reopened_warehouse = Warehouse(spark.newSession(), tmp_path)
    assert collect_columns(
        reopened_warehouse.sql(
            "SELECT n FROM dim_agents WHERE key > :lowest", lowest=1
        ),
        "n",
    ) == [2]
    with pytest.raises(FileNotFoundError):
        reopened_warehouse.read("dim_date")


def test_only_short_lived_scratch_tables_are_removed(spark, pairs):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    retained_paths = get_input_paths(scratch.materialize(pairs((1, 1))))
    with scratch.short_lived(spark):
        temporary_paths = get_input_paths(scratch.materialize(pairs((2, 2))))
    assert retained_paths[0].is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (retained_paths[0].exists(), temporary_paths[0].exists()) == (True, False)


def test_iterate_retains_only_final_iteration_files(pairs):
    iteration_paths = []

    def has_reached_three(df) -> bool:
        iteration_paths.append(Path(df.inputFiles()[0].removeprefix("file://")))
        return df.first().n == 3

    result_df = scratch.iterate(
        pairs((1, 0)), lambda df: df.selectExpr("key", "n + 1 AS n"), has_reached_three
    )
    assert (
        collect_columns(result_df),
        [path.exists() for path in iteration_paths],
    ) == ([(1, 3)], [False, False, True])
