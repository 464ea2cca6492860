"""Graph algorithms implemented as iterative joins.

Each iteration is materialized, so losing an executor requires recomputing at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskpulse.functions.sql import exprs, literal
from deskpulse.operators.lookup import lookup
from deskpulse.sources.scratch import iterate, materialize
from deskpulse.sources.tables import literal_table, union_all

_WALK_STEPS_PER_PASS = 8


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Follow ``parent`` from every unique ``node`` to its ``root`` in O(log depth) iterations.

    A node whose parent is null or unknown is a root. A path that leads into a cycle has the cycle's
    smallest node as its root, and ``reaches_loop`` set. ``depth`` is the number of edges to the root.
    """
    nodes_df = edges_df.selectExpr("node AS parent", "true AS has_parent")
    ancestors_df = _run_pointer_doubling(
        lookup(edges_df, nodes_df, "parent", ["node"]), is_root="has_parent IS NULL"
    )
    columns = ("node", "top AS root", "steps AS depth")
    rooted_df = ancestors_df.where("at_root").selectExpr(
        *columns, "false AS reaches_loop"
    )
    cyclic_df = ancestors_df.where("NOT at_root")
    if cyclic_df.isEmpty():
        return rooted_df
    # Only a cycle's smallest node is its own smallest ancestor. Breaking each cycle there yields a forest.
    resolved_df = _run_pointer_doubling(cyclic_df, is_root="lowest = node")
    return rooted_df.union(resolved_df.selectExpr(*columns, "true AS reaches_loop"))


def _run_pointer_doubling(edges_df: DataFrame, is_root: str) -> DataFrame:
    """Repeatedly advance each node's ``top`` ancestor pointer to that ancestor's own ``top``.

    The algorithm has converged once no node reaches a root or finds a smaller ancestor in an iteration.
    Nodes that are still not ``at_root`` lead into cycles, and ``lowest`` is their smallest ancestor.
    """
    initial_ancestor = f"IF({is_root}, node, parent)"
    initial_df = edges_df.selectExpr(
        "node",
        "parent",
        f"{initial_ancestor} AS top",
        f"IF({is_root}, 0L, 1L) AS steps",
        f"{initial_ancestor} AS lowest",
        f"{is_root} AS at_root",
    )

    def advance_pointers(state_df: DataFrame) -> DataFrame:
        ancestors_df = state_df.selectExpr(
            "node AS top", "struct(top, steps, lowest, at_root) AS above"
        )
        advanced_df = lookup(
            state_df.where("NOT at_root"), ancestors_df, "top", ["node"]
        ).selectExpr(
            "node",
            "parent",
            "above.top",
            "steps + above.steps AS steps",
            "least(lowest, above.lowest) AS lowest",
            "above.at_root",
            "above.at_root OR above.lowest < lowest AS progressed",
        )
        return union_all([advanced_df, state_df.where("at_root").drop("progressed")])

    def has_converged(state_df: DataFrame) -> bool:
        return not state_df.selectExpr(
            "any(progressed) AND NOT every(at_root)"
        ).first()[0]

    return iterate(materialize(initial_df), advance_pointers, has_converged)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component, given undirected ``(a, b)`` edges.

    Returns ``node`` and ``component``, omitting each component's smallest node. Uses the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and long paths halve in length with every iteration.
    """
    edges_df = edges_df.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    stars_df = iterate(
        materialize(edges_df.distinct()),
        _star_contraction_step,
        lambda df: df.where("moved").isEmpty(),
    )
    return stars_df.selectExpr("high AS node", "low AS component")


def _star_contraction_step(edges_df: DataFrame) -> DataFrame:
    # Large-star: replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any.
    large_star_df = _with_smallest_neighbour(edges_df, of="low").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )
    # Small-star: connect each node and its lower neighbours to the smallest of them.
    small_star_df = _with_smallest_neighbour(
        materialize(large_star_df), of="high"
    ).selectExpr(
        "IF(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low <> smallest AS moved",
    )
    return small_star_df.groupBy("high", "low").agg(*exprs("any(moved) AS moved"))


def _with_smallest_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
    min_neighbours_df = (
        edges_df.groupBy("high")
        .agg(*exprs("min(low) AS smallest"))
        .toDF(of, "smallest")
    )
    # Materialize first: Spark cannot split the skewed partition of a high-degree node in a join
    # that shares its shuffle with an aggregate.
    return lookup(edges_df, materialize(min_neighbours_df), of, ["high", "low"])


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` by power iteration.

    With probability ``damping`` the random walk follows a ``(source, target, weight)`` edge; otherwise,
    and at dangling nodes, it teleports to a random node. Teleports go through one virtual hub, so each
    step is just a join and a sum. The L1 error of the scores is at most ``tolerance``. The result also
    includes each node's total ``incoming`` and ``outgoing`` weight.
    """
    edges_df = materialize(edges_df)
    endpoints_df = edges_df.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, incoming, outgoing)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *exprs("sum(incoming) AS incoming", "sum(outgoing) AS outgoing")
    )
    n_nodes = nodes_df.count()
    if n_nodes == 0:
        return nodes_df.selectExpr("*", "0D AS score")

    transitions_df = materialize(
        _build_transitions(edges_df, nodes_df, n_nodes, damping)
    )
    initial_df = transitions_df.where("source IS NULL").selectExpr(
        "target AS node", "chance AS share"
    )
    # Each iteration multiplies the error by at most this factor, which bounds the remaining error.
    contraction_factor = damping**_WALK_STEPS_PER_PASS

    def update_ranks(ranks_df: DataFrame) -> DataFrame:
        updated_df = ranks_df
        for _ in range(_WALK_STEPS_PER_PASS):
            contributions = updated_df.join(
                transitions_df, expr("node <=> source")
            ).groupBy(*exprs("target AS node"))
            updated_df = contributions.agg(*exprs("sum(share * chance) AS share"))
        ranks_by_node = union_all(
            [updated_df, ranks_df.selectExpr("node", "share AS before")]
        ).groupBy("node")
        return ranks_by_node.agg(*exprs("sum(share) AS share", "sum(before) AS before"))

    def has_converged(ranks_df: DataFrame) -> bool:
        l1_delta, total_rank = ranks_df.selectExpr(
            "sum(abs(share - before))", "sum(IF(node IS NULL, 0, share))"
        ).first()
        return (
            2 * l1_delta / total_rank * contraction_factor / (1 - contraction_factor)
            <= tolerance
        )

    ranks_df = iterate(initial_df, update_ranks, has_converged).where(
        "node IS NOT NULL"
    )
    total_rank = ranks_df.selectExpr("sum(share)").first()[0]
    return nodes_df.join(
        ranks_df.selectExpr("node", f"share / {literal(total_rank)} AS score"), "node"
    )


def _build_transitions(
    edges_df: DataFrame, nodes_df: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Return transition probabilities (``chance``) from ``source`` to ``target``; null is the virtual hub."""
    damping_literal = literal(damping)
    nodes_df = nodes_df.withColumnRenamed("node", "source")
    node_to_node_df = lookup(edges_df, nodes_df, "source", ["target"]).selectExpr(
        "source", "target", f"{damping_literal} * weight / outgoing AS chance"
    )
    node_to_hub_df = nodes_df.selectExpr(
        "source", f"IF(outgoing > 0, 1 - {damping_literal}, 1) AS chance"
    )
    hub_to_node_df = nodes_df.selectExpr(
        "source AS target", f"{damping_literal} / {n_nodes} AS chance"
    )
    hub_to_hub_df = literal_table(
        edges_df.sparkSession, [[1 - damping]], {"chance": "double"}
    )
    return union_all([node_to_node_df, node_to_hub_df, hub_to_node_df, hub_to_hub_df])
