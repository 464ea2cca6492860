"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from deskpulse.operators import skew
from deskpulse.operators.graphs import connected_components, find_roots, page_rank
from deskpulse.operators.lookup import flag_members, lookup
from deskpulse.operators.medians import aggregate_with_median
from deskpulse.operators.ranking import get_latest_records
from deskpulse.operators.timelines import (
    Timelines,
    following,
    previous,
    running_count,
    running_total,
)
from tests.comparison import assert_same_rows
from tests.limits import override_broadcast_threshold

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many small keys and two hot keys, one of which has the same timestamp on every row."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "IF(id % 5 < 4, id % 2, 2 + id % 997) AS key",
        "IF(key = 0, 0, hash(id) % 5000) AS instant",
        "IF(id % 4999 < 2, id, NULL) AS rare",
        "hash(id) % 7 AS amount",
    )


def test_sliced_scans_match_native_window_functions(skewed):
    timelines = Timelines.of(skewed, "key", ["instant", "id"])
    scanned = (
        timelines.scan(
            before=previous("rare"),
            after=following("rare"),
            total=running_total("amount"),
        )
        .where("total % 3 = 0")
        .scan(number=running_count())
    )
    window = "OVER (PARTITION BY key ORDER BY instant, id)"
    expected_df = skewed.selectExpr(
        "*",
        f"lag(rare) IGNORE NULLS {window} AS before",
        f"lead(rare) IGNORE NULLS {window} AS after",
        f"sum(amount) {window} AS total",
    )
    expected_df = expected_df.where("total % 3 = 0").selectExpr(
        "*", f"count(*) {window} AS number"
    )
    assert_same_rows(
        scanned.rows.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_hot_keys_are_split_even_with_identical_timestamps(skewed):
    slice_sizes_df = (
        Timelines.of(skewed, "key", ["instant", "id"])
        .rows.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < N_ROWS / 6


def test_query_plan_stays_small_with_thousands_of_slice_boundaries(
    skewed, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "_PROBES_PER_PARTITION", 1_000)
    monkeypatch.setattr(skew, "_MIN_ROWS_PER_PROBE", 1)
    numbered_df = (
        Timelines.of(skewed, "key", ["instant", "id"]).scan(number=running_count()).rows
    )
    numbered_df.explain()
    assert len(capsys.readouterr().out) < 20_000
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY instant, id)"
    assert (
        numbered_df.selectExpr(f"number = {row_number_expr} AS agrees")
        .selectExpr("every(agrees)")
        .first()[0]
    )


def test_salted_lookup_matches_left_join(spark, skewed, capsys):
    df = skewed.selectExpr("nullif(key, 1) AS key", "id")
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    with override_broadcast_threshold(spark, -1):
        joined_df = lookup(df, lookup_df, "key", ["id"])
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


@pytest.mark.parametrize("n_members", [0, 3, 6_000])
def test_flag_members_handles_small_and_large_lists_with_duplicates(spark, n_members):
    members_df = spark.range(n_members).selectExpr("nullif(id div 2, 1) AS member")
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id long, key long")
    flagged_df = flag_members(df, "key", members_df, "is_member", ["id"]).select(
        "id", "is_member"
    )
    assert_same_rows(flagged_df.collect(), [(1, n_members > 0), (2, False), (3, False)])


def test_get_latest_records_partially_deduplicates_before_shuffle(skewed, capsys):
    get_latest_records(skewed, ["key"], ["instant", "id"]).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_median_is_exact(spark):
    rng = random.Random(3)
    groups = {size: [rng.randint(-5, 9) for _ in range(size)] for size in range(12)}
    rows = [
        (size or None, value)
        for size, values in groups.items()
        for value in [*values, None]
    ]
    result_df = aggregate_with_median(
        spark.createDataFrame(rows, "key int, value long"),
        ["key"],
        "value",
        {"n": "count(*)"},
    )
    expected = [
        (size or None, size + 1, float(statistics.median(v)) if v else None)
        for size, v in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def walk_to_root(parents: dict, node: int) -> tuple:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    has_cycle = parents[path[-1]] in path
    root = min(path[path.index(parents[path[-1]]) :]) if has_cycle else path[-1]
    return node, root, path.index(root), has_cycle


def test_find_roots_handles_deep_chains_cycles_and_orphans(spark):
    rng = random.Random(5)
    node_ids = rng.sample(range(1000), 300)
    chain = node_ids[:70]
    cycle_with_tail = node_ids[70:140]
    cycle = node_ids[140:156]
    random_nodes = node_ids[156:]
    parents = {
        **dict(zip(chain, [*chain[1:], None])),
        **dict(zip(cycle_with_tail, [*cycle_with_tail[1:], cycle_with_tail[45]])),
        **dict(zip(cycle, [*cycle[1:], cycle[0]])),
        **{
            node: rng.choice([*node_ids, node, node, -1, None]) for node in random_nodes
        },
    }
    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )
    assert_same_rows(
        roots_df.collect(), [walk_to_root(parents, node) for node in parents]
    )


def test_connected_components_handles_long_chain_and_sparse_random_graph(spark):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 2000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(110)),
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect(),
        expected,
    )


def test_page_rank_converges_to_stationary_distribution(spark):
    rng = random.Random(9)
    weights = np.array(
        [[rng.choice([0, 0, 1, 5]) * (row > 1) for _ in range(12)] for row in range(12)]
    )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, 0.85 * weights / np.maximum(out_weights, 1) + 0.15 / 12, 1 / 12
    )
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    nodes = sorted(
        page_rank(
            spark.createDataFrame(edges, "source long, target long, weight long")
        ).collect()
    )
    assert [node.score for node in nodes] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], abs=1e-8
    )
    assert [(node.incoming, node.outgoing) for node in nodes] == list(
        zip(weights.sum(axis=0), weights.sum(axis=1))
    )
