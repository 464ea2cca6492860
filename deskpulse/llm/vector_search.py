"""Exact top-k inner product search, with one ball tree per shard.

Blocks of queries are searched against batches of shards, growing the searched range 8x per iteration. After
each batch, every query's kth best score becomes a pruning threshold for the remaining shards, which return only
better matches. A batch therefore yields a small multiple of ``k`` rows per query regardless of its shard count,
and nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskpulse.functions.sql import exprs
from deskpulse.llm.ball_tree import HIGHEST_ID, LOWEST_SCORE, BallTree, TopKSearch
from deskpulse.llm.cluster import ship_library, workspace
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import literal_table

_CHUNK_GROWTH_FACTOR = 8
_RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "bigint",
}


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, so that scores and ties are exact.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    valid = embeddings.select("vec_id", "embedding").where(is_finite)
    return valid.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale:d} * double(x))) AS vector"
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find up to ``k`` vectors with the highest inner product for each query, breaking ties by ascending id.

    Both inputs have a ``vec_id`` and an integer ``vector``. Rows with a null in either are dropped, and
    duplicate ids keep the lexicographically greatest vector. Shorter vectors are zero-padded, and scores
    that overflow 64 bits saturate. Other columns are ignored, and empty input returns no rows.

    Args:
        queries: The query vectors.
        vectors: The candidate vectors to search.
        k: Number of results per query.
        exclude_self: Whether to exclude the vector with the same id as the query.
        shard_rows: Approximate number of vectors per shard (one ball tree).
        block_rows: Approximate number of queries searched against a tree at once.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(query_block, shard, k, exclude_self)

    with workspace(spark) as persist_result:
        queries, n_blocks = _assign_partitions(queries, "block", block_rows)
        vectors, n_shards = _assign_partitions(vectors, "shard", shard_rows)
        queries = queries.withColumnRenamed("vec_id", "query_id")
        results, first_shard = literal_table(spark, [], _RESULT_SCHEMA), 0
        while first_shard < n_shards:
            last_shard = min(n_shards, max(1, first_shard * _CHUNK_GROWTH_FACTOR)) - 1
            thresholds = results.where(f"rank = {k:d}").selectExpr(
                "query_id", "score AS floor_score", "vec_id AS floor_id"
            )
            with_thresholds = queries.join(thresholds, "query_id", "left")
            replicated_queries = with_thresholds.selectExpr(
                "*", f"explode(sequence({first_shard}, {last_shard})) AS shard"
            )
            batch_vectors = vectors.where(
                f"shard BETWEEN {first_shard} AND {last_shard}"
            )
            replicated_vectors = batch_vectors.selectExpr(
                "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
            )
            tiles = replicated_queries.groupBy("shard", "block").cogroup(
                replicated_vectors.groupBy("shard", "block")
            )
            candidates = tiles.applyInArrow(
                search_tile, "query_id long, vec_id long, score long"
            )
            ranked = candidates.unionByName(results.drop("rank")).selectExpr(
                "*",
                "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
            )
            persist = persist_result if last_shard == n_shards - 1 else materialize
            results, first_shard = (
                persist(ranked.where(f"rank <= {k:d}").select(*_RESULT_SCHEMA)),
                last_shard + 1,
            )
        return results


def _assign_partitions(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, deduplicated by id and hash-bucketed into ``partition_col``, and the partition count."""
    valid = df.select("vec_id", "vector").where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    by_id = valid.groupBy(*exprs("bigint(vec_id) AS vec_id"))
    deduplicated = materialize(
        by_id.agg(*exprs("max(CAST(vector AS array<bigint>)) AS vector"))
    )
    n_partitions = max(1, math.ceil(deduplicated.count() / rows_per_partition))
    return (
        deduplicated.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}"
        ),
        n_partitions,
    )


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_ids = queries["query_id"].to_numpy()
    threshold_scores = queries["floor_score"].fill_null(LOWEST_SCORE).to_numpy()
    threshold_ids = queries["floor_id"].fill_null(HIGHEST_ID).to_numpy()
    matrix = _to_padded_matrix([queries["vector"], shard["vector"]])
    search = TopKSearch(matrix[: len(queries)], threshold_scores, threshold_ids, k)
    if len(queries) and len(shard):
        search.run(
            BallTree(shard["vec_id"].to_numpy(), matrix[len(queries) :]),
            query_ids if exclude_self else None,
        )
    is_new = (search.scores != threshold_scores[:, None]) | (
        search.ids != threshold_ids[:, None]
    )
    candidates = {"vec_id": search.ids[is_new], "score": search.scores[is_new]}
    return pa.table(
        {"query_id": np.repeat(query_ids, is_new.sum(axis=1)), **candidates}
    )


def _to_padded_matrix(columns: list[pa.ChunkedArray]) -> np.ndarray:
    lengths = np.concatenate(
        [pc.list_value_length(column).to_numpy() for column in columns]
    )
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    components = np.concatenate(
        [pc.list_flatten(column).to_numpy() for column in columns]
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
