"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

1. Shingles are ordered by corpus frequency. Most documents have too many unique shingles to reach the
   similarity threshold, and are pruned.
2. Identical shingle sets are deduplicated, so exact duplicates are never expanded into pairs.
3. Each prefix token's posting list has a *leader*, its smallest set id. A set is replicated once to the
   *candidate group* of each of its distinct leaders. Similar sets mostly share leaders, so each is shuffled
   a few times rather than once per token. A pair is emitted exactly once, in the candidate group of its
   first common token.
4. Large candidate groups are partitioned into blocks, and each pair of blocks, a *tile*, is joined
   independently (``set_relations``). The join returns a spanning forest and link counts instead of pairs.

Counting all links requires joining every tile. If only components are needed, already connected sets need
not be compared, so a large cluster of near-duplicates takes linear rather than quadratic work.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from deskpulse.functions.sql import exprs
from deskpulse.llm import tally
from deskpulse.llm.arrays import (
    changes,
    from_binary_array,
    lengths_to_offsets,
    pair_hash,
    concat_ranges,
    rolling_hash,
)
from deskpulse.llm.cluster import workspace
from deskpulse.llm.set_relations import (
    OrderedSet,
    find_similar_sets,
    shared_prefix_length,
    size_class,
)
from deskpulse.llm.shards import Documents, DocumentShards, Shards
from deskpulse.llm.words import WHITE_SPACE, TokenizedTexts
from deskpulse.operators.graphs import connected_components
from deskpulse.operators.lookup import lookup
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import union_all

# When sizing blocks, each set is weighted by its token bytes divided by this value, with a minimum of 1.
_TYPICAL_SET_BYTES = 8192
_MIN_BLOCK_SETS = 64
_TILES_PER_PARTITION = 2
# Blocks from a second round of hash partitioning overlap those from the first, which merges their components.
_REPARTITION_ROUNDS = 2


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = 6 << 20,
    block_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by 64-bit hash.
    Text shorter than ``shingle_words`` yields one shingle. Null, empty or blank text is never linked.
    Rows with a null id are dropped, and rows with the same id are deduplicated by taking ``max(text)``.
    Other columns are ignored, text is never truncated, and empty input produces no rows.

    Returns:
        One row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
        connected component (possibly its own). With ``count_links``, also ``n_links``, the number of
        other documents similar to it. The components do not depend on ``count_links``.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    with workspace(docs.sparkSession) as store_result:
        documents = materialize(
            _build_ordered_sets(
                DocumentShards(docs, shard_bytes), shingle_words, min_jaccard
            )
        )
        candidates = documents.where("set_key IS NOT NULL")
        aggs = (
            "min(doc_id) AS set_id",
            "count(*) AS copies",
            "max(n_shingles) AS size",
            "first(shared) AS shared",
        )
        sets = materialize(candidates.groupBy("set_key").agg(*exprs(*aggs)))
        groups = materialize(
            _build_candidate_groups(
                Shards(sets.drop("set_key"), "set_id", "shared", shard_bytes),
                min_jaccard,
            )
        )
        sized_groups = lookup(
            groups, _compute_block_counts(groups, block_sets), "leader", ["set_id"]
        ).fillna(1, "n_blocks")
        join_results = (
            _find_components_and_link_counts(sized_groups, min_jaccard)
            if count_links
            else _assign_components(sized_groups, min_jaccard)
        )
        set_results = materialize(_build_document_results(sets, join_results))

        candidate_results = lookup(
            candidates.drop("shared"), set_results, "set_key", ["doc_id"]
        ).drop("set_key")
        singleton_exprs = (
            "doc_id",
            "n_shingles",
            "doc_id AS component_id",
            "0L AS n_links",
        )
        result = (
            documents.where("set_key IS NULL")
            .selectExpr(*singleton_exprs)
            .unionByName(candidate_results)
        )
        return store_result(result if count_links else result.drop("n_links"))


def _build_ordered_sets(
    shards: DocumentShards, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's shingle count, plus its set digest and shared tokens if it is a join candidate."""
    builder = _OrderedSetBuilder(
        shingle_words, threshold, shards.tally(short_keys=True)
    )
    frequencies = builder.frequencies.answer(shards.visit(builder.count, tally.SCHEMA))
    return shards.visit(
        builder.order,
        "doc_id long, n_shingles long, set_key binary, shared binary",
        frequencies,
    )


@dataclass(frozen=True)
class _OrderedSetBuilder:
    shingle_words: int
    threshold: Fraction
    frequencies: tally.DistributedCounter

    def count(self, shard: int, docs: Documents) -> pa.Table:
        return self.frequencies.ask(shard, np.concatenate(self._shingle_sets(docs)))

    def order(self, shard: int, docs: Documents, responses: pa.Table) -> pa.Table:
        sets = self._shingle_sets(docs)
        sizes = np.array([len(shingles) for shingles in sets])
        tokens = np.concatenate(sets)
        shared_idx, totals = self.frequencies.read(responses, tokens)
        bounds = np.searchsorted(shared_idx, lengths_to_offsets(sizes)).tolist()
        keys = [None] * len(sets)
        shared = [None] * len(sets)
        for index, (shingles, start, end) in enumerate(zip(sets, bounds, bounds[1:])):
            if end > start and shared_prefix_length(
                len(shingles), end - start, self.threshold
            ):
                frequency_order = np.argsort(totals.counts[start:end], kind="stable")
                keys[index] = blake2b(shingles, digest_size=16).digest()
                shared[index] = tokens[shared_idx[start:end][frequency_order]].tobytes()
        binary_columns = {
            "set_key": pa.array(keys, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
        }
        return pa.table({"doc_id": docs.ids, "n_shingles": sizes, **binary_columns})

    def _shingle_sets(self, docs: Documents) -> list[np.ndarray]:
        words = TokenizedTexts(docs.texts, WHITE_SPACE, fold_case=True)
        shingles = rolling_hash(words.hashes, self.shingle_words)
        sets = []
        for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
            if n_words >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : start + n_words - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[changes(sorted_shingles)])
            else:
                sets.append(
                    rolling_hash(words.hashes[start : start + n_words], max(1, n_words))
                )
        return sets


def _build_candidate_groups(sets: Shards, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``leader``, with an ``in_charge`` mask of the prefix tokens assigned to that group."""
    grouper = _CandidateGrouper(threshold, sets.tally(short_keys=True))
    leaders = grouper.lists.answer(sets.visit(grouper.enlist, tally.SCHEMA))
    schema = "set_id long, copies long, size long, shared binary, leader long, in_charge binary"
    return sets.visit(grouper.follow_leaders, schema, leaders)


@dataclass(frozen=True)
class _CandidateGrouper:
    threshold: Fraction
    lists: tally.DistributedCounter

    def enlist(self, shard: int, sets: pa.Table) -> pa.Table:
        posting_keys, n_keys = self._lists(sets)
        return self.lists.ask(
            shard, posting_keys, np.repeat(sets["set_id"].to_numpy(), n_keys)
        )

    def follow_leaders(
        self, shard: int, sets: pa.Table, responses: pa.Table
    ) -> pa.Table:
        posting_keys, n_keys = self._lists(sets)
        offsets = lengths_to_offsets(n_keys)
        shared_idx, totals = self.lists.read(responses, posting_keys)
        bounds = np.searchsorted(shared_idx, offsets)
        set_indices, leaders, masks = [], [], []
        for set_idx in np.flatnonzero(np.diff(bounds)):
            set_slice = slice(bounds[set_idx], bounds[set_idx + 1])
            key_positions = shared_idx[set_slice] - offsets[set_idx]
            key_leaders = totals.holders[set_slice]
            for leader in np.unique(key_leaders):
                ownership_mask = np.zeros(n_keys[set_idx], bool)
                ownership_mask[key_positions[key_leaders == leader]] = True
                set_indices.append(set_idx)
                leaders.append(leader)
                masks.append(ownership_mask.tobytes())
        rows = sets.select(["set_id", "copies", "size", "shared"]).take(
            pa.array(set_indices, pa.int64())
        )
        rows = rows.append_column("leader", pa.array(leaders, pa.int64()))
        return rows.append_column("in_charge", pa.array(masks, pa.binary()))

    def _lists(self, sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened posting list keys and the number of keys per set.

        Each prefix token has one key for the set's size class and one for the next class. This keeps a
        long document out of the candidate groups of all the short texts it quotes.
        """
        tokens, offsets = from_binary_array(sets["shared"], np.uint64)
        sizes = sets["size"].to_pylist()
        n_shared = np.diff(offsets).tolist()
        n_prefix = np.array(
            [
                shared_prefix_length(*lengths, self.threshold)
                for lengths in zip(sizes, n_shared)
            ]
        )
        size_classes = np.repeat(
            [size_class(size, self.threshold) for size in sizes], n_prefix
        )
        prefixes = tokens[concat_ranges(offsets[:-1], n_prefix)]
        return (
            pair_hash(prefixes[:, None], size_classes[:, None] + [0, 1]).ravel(),
            2 * n_prefix,
        )


def _find_components_and_link_counts(
    groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the union of ``component`` assignments and partial ``n_links`` counts, to be aggregated per set."""
    links = materialize(_join_tiles(_replicate_to_tiles(groups), threshold))
    return union_all([_find_connected_components(links), links.drop("root")])


def _assign_components(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set's ``component``, avoiding comparisons between sets already known to be connected.

    Each block of a large candidate group is first self-joined, which usually merges the group's near-duplicates
    into one *main* component. The remaining sets are then compared with the whole group, so no component is
    missed or split.
    """
    small = groups.where(f"n_blocks <= {_REPARTITION_ROUNDS}")
    large = groups.where(f"n_blocks > {_REPARTITION_ROUNDS}")
    block_exprs = ", ".join(
        f"{salt} * n_blocks + pmod(xxhash64(set_id, {salt}), n_blocks)"
        for salt in range(_REPARTITION_ROUNDS)
    )
    diagonal_tiles = large.selectExpr(
        "*", f"explode(array({block_exprs})) AS block"
    ).selectExpr("*", "block AS other")
    components = _find_connected_components(
        _join_tiles(_replicate_to_tiles(small).unionByName(diagonal_tiles), threshold)
    )

    assignments = large.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    multi_component_groups = materialize(_find_multi_component_groups(assignments))
    if multi_component_groups.isEmpty():
        return components
    unresolved = lookup(
        assignments, multi_component_groups, "leader", ["set_id"]
    ).where("main IS NOT NULL")
    tile_rows = unresolved.selectExpr(
        "*",
        "IF(component = main, n_outer + pmod(xxhash64(set_id), n_inner), pmod(xxhash64(set_id), n_outer)) AS block",
        "explode(sequence(0, IF(component = main, n_outer, n_outer + n_inner) - 1)) AS other",
    )
    return _find_connected_components(
        union_all(
            [components.toDF("set_id", "root"), _join_tiles(tile_rows, threshold)]
        )
    )


def _find_multi_component_groups(assignments: DataFrame) -> DataFrame:
    """Return the candidate groups that contain more than one component.

    Each row has the largest component (``main``) and the block counts for it (``n_inner``) and the rest (``n_outer``).
    """
    component_sizes = assignments.groupBy("leader", "n_blocks", "component").count()
    main_components = component_sizes.groupBy("leader", "n_blocks").agg(
        *exprs(
            "max(struct(count, component)).component AS main",
            "max(count) / sum(count) AS share",
        )
    )
    return main_components.where("share < 1").selectExpr(
        "leader",
        "main",
        "ceil(n_blocks * share) AS n_inner",
        "ceil(n_blocks * (1 - share)) AS n_outer",
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``set_id`` to its ``component``, omitting the row for the smallest id in each component."""
    return connected_components(links.selectExpr("set_id AS a", "root AS b")).toDF(
        "set_id", "component"
    )


def _replicate_to_tiles(groups: DataFrame) -> DataFrame:
    return groups.selectExpr(
        "*",
        "pmod(xxhash64(set_id), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )


def _join_tiles(tile_rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the similarity join on each (``block``, ``other``) tile. Return ``root`` and ``n_links`` per set and tile."""
    tiles = tile_rows.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(
            tile.sort_by([("block", "ascending"), ("size", "ascending")]), threshold
        )

    return tiles.groupBy("leader", "low", "high").applyInArrow(
        join_tile, "set_id long, root long, n_links long"
    )


def _compute_block_counts(groups: DataFrame, max_block_sets: int) -> DataFrame:
    """Compute ``n_blocks`` for each candidate group that may need to be split.

    Work is quadratic in group size, so blocks are made smaller than the memory limit requires when large
    groups would otherwise leave most shuffle partitions idle.
    """
    weight_expr = f"greatest(1, octet_length(shared) / {_TYPICAL_SET_BYTES})"
    aggs = exprs(
        "count(*) AS n_sets",
        f"ceil(sum({weight_expr}) / {max_block_sets:d}) AS for_memory",
    )
    large = materialize(
        groups.groupBy("leader")
        .agg(*aggs)
        .where(f"for_memory > 1 OR n_sets > {_MIN_BLOCK_SETS}")
    )
    n_pairs = large.selectExpr("sum(pow(n_sets, 2)) / 2").first()[0] or 0
    n_tiles = _TILES_PER_PARTITION * int(
        groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    balanced_blocks = (
        f"ceil(n_sets / {max(_MIN_BLOCK_SETS, math.isqrt(int(n_pairs / n_tiles)))})"
    )
    return large.selectExpr(
        "leader",
        f"least(greatest(for_memory, {balanced_blocks}), ceil(n_sets / 2)) AS n_blocks",
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, copies, blocks, low, high = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block", "low", "high")
    )
    sets = _unpack_sets(tile)
    probe_offset = int(np.searchsorted(blocks, high[0]))
    probes, indexed = (
        (sets, sets)
        if low[0] == high[0]
        else (sets[probe_offset:], sets[:probe_offset])
    )

    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for probe_idx, matches in (
        find_similar_sets(probes, indexed, threshold) if indexed else ()
    ):
        probe_row = probe_offset + probe_idx
        n_links[probe_row] += copies[matches].sum()
        n_links[matches] += copies[probe_row]
        if (roots[matches] != roots[probe_row]).any():
            roots_to_merge = np.unique(roots[np.append(matches, probe_row)])
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()
    return pa.table({"set_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _unpack_sets(tile: pa.Table) -> Sequence[OrderedSet]:
    return [
        OrderedSet(
            size,
            np.frombuffer(shared, np.uint64),
            np.frombuffer(ownership_mask, bool).reshape(-1, 2).T,
        )
        for size, shared, ownership_mask in zip(
            *(tile[name].to_pylist() for name in OrderedSet._fields)
        )
    ]


def _build_document_results(sets: DataFrame, join_results: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` shared by all documents with each ``set_key``."""
    duplicate_links = sets.selectExpr(
        "set_id", "set_key", "set_id AS component", "copies - 1 AS n_links"
    )
    aggs = exprs(
        "max(set_key) AS set_key",
        "min(component) AS component_id",
        "sum(n_links) AS n_links",
    )
    return (
        union_all([duplicate_links, join_results])
        .groupBy("set_id")
        .agg(*aggs)
        .drop("set_id")
    )
