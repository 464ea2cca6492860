"""Compute token budgets from an exact histogram of document lengths.

The corpus is tokenized once. Suffix sums over the histogram then give totals, quantiles and the tokens
retained under any context limit, without rescanning the text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.functions.sql import exprs, literal
from deskpulse.llm.tokens import ENCODABLE_TEXT, encode_batches, broadcast_tokenizer
from deskpulse.sources.scratch import materialize

# Cumulative sums run within length buckets of this width, then across buckets. No text reaches 2^31 tokens,
# so the single-partition window across buckets processes at most about half a million rows.
_LENGTH_BUCKET_WIDTH = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count the rows of ``docs`` by the number of tokens in their full ``text``.

    No special tokens are added, and null or empty text has zero tokens. Rows are not deduplicated,
    other columns are ignored, and empty input returns no rows.

    Returns:
        One row per distinct length: ``n_tokens``, ``n_docs``, the suffix sums ``docs_at_least`` and
        ``tokens_at_least`` over documents of that length or more, the corpus-wide ``total_docs`` and
        ``total_tokens``, the length's ``quantile``, and the ``truncated_tokens`` remaining if every
        document were truncated to it. Down to the next shorter length, lowering the limit by one drops
        another ``docs_at_least`` tokens; ``truncated_totals`` computes this for arbitrary limits.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, offsets in encode_batches(batches, tokenizer.value):
            yield pa.record_batch(
                list(np.unique(np.diff(offsets), return_counts=True)),
                ["n_tokens", "n_docs"],
            )

    counts = docs.selectExpr(ENCODABLE_TEXT).mapInArrow(
        count_lengths, "n_tokens long, n_docs long"
    )
    return _with_suffix_sums(
        materialize(counts.groupBy("n_tokens").agg(*exprs("sum(n_docs) AS n_docs")))
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    counts = counts.selectExpr("*", f"n_tokens DIV {_LENGTH_BUCKET_WIDTH} AS band")
    bucket_totals = counts.groupBy("band").agg(
        *exprs("sum(n_docs) AS docs", "sum(n_docs * n_tokens) AS tokens")
    )
    bucket_totals = bucket_totals.selectExpr(
        "band",
        "sum(docs) OVER (ORDER BY band DESC) - docs AS docs_above",
        "sum(tokens) OVER (ORDER BY band DESC) - tokens AS tokens_above",
        "sum(docs) OVER () AS total_docs",
        "sum(tokens) OVER () AS total_tokens",
    )
    desc_window = "OVER (PARTITION BY band ORDER BY n_tokens DESC)"
    suffix_sums = counts.join(bucket_totals, "band").selectExpr(
        "n_tokens",
        "n_docs",
        f"docs_above + sum(n_docs) {desc_window} AS docs_at_least",
        f"tokens_above + sum(n_docs * n_tokens) {desc_window} AS tokens_at_least",
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``kept_tokens`` and ``lost_tokens`` after truncating to each ``context_limit``."""
    exploded = histogram.selectExpr(
        "*", f"explode({_distinct_array_literal(limits, 'bigint')}) AS context_limit"
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        *exprs(
            "max(IF(n_tokens > context_limit, docs_at_least, 0)) AS docs_cut",
            "max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens",
        )
    )
    lost_expr = "their_tokens - context_limit * docs_cut"
    return over_limit.selectExpr(
        "context_limit",
        "docs_cut",
        f"total_tokens - ({lost_expr}) AS kept_tokens",
        f"{lost_expr} AS lost_tokens",
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded = histogram.selectExpr(
        "n_tokens",
        "quantile",
        f"explode({_distinct_array_literal(quantiles, 'double')}) AS share",
    )
    return (
        exploded.where("quantile >= share")
        .groupBy("share")
        .agg(*exprs("min(n_tokens) AS n_tokens"))
    )


def _distinct_array_literal(values: Sequence[float], data_type: str) -> str:
    return f"CAST(array({', '.join(map(literal, sorted(set(values))))}) AS array<{data_type}>)"
