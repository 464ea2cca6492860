"""Benchmark contamination detection for training documents, using a positional inverted index."""

from pyspark.sql import DataFrame

from deskpulse.functions.sql import exprs
from deskpulse.llm.cluster import workspace
from deskpulse.llm.phrase_index import PhraseIndex, Phrases
from deskpulse.llm.words import split_lowercase_words


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Measure how much of each document is covered by benchmark n-grams of ``window`` words.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than
    ``window`` yields one n-gram; text that is null or has no words yields none. Items with a null id count
    toward matches but are omitted from ``item_ids``. Documents with a null id are dropped, and rows with
    the same id produce one result with their matches combined. Duplicate items have no effect, other
    columns are ignored, and text is never truncated. An empty benchmark reports no contamination.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window: The n-gram length, in words, that counts as contamination.
        slop: Maximum distance of a word from its expected position, anchored on the n-gram's rarest word.
            A slop of 1 tolerates an inserted word or a swap of two adjacent non-anchor words. The reported
            positions are those that an exact match would cover.
        broadcast_bytes: Size threshold for broadcasting the n-grams. Above it, joins are salted.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), the sorted
        ``item_ids``, and the maximal ``spans`` of matched words as zero-based ``[start, end)`` intervals.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and the slop cannot be negative"
        )
    with workspace(docs.sparkSession) as store_result:
        ngrams = Phrases.store(
            _build_benchmark_ngrams(benchmark, window), broadcast_bytes
        )
        index = PhraseIndex.build(docs, only_for=ngrams)
        ngram_metadata = ngrams.rows.selectExpr(
            "phrase_id", "size(words) AS length", "item_ids"
        )
        matches = ngrams.attach(index.search(ngrams, slop), ngram_metadata, "phrase_id")
        hits = matches.groupBy("doc_id").agg(
            *exprs(
                "sort_array(array_distinct(flatten(collect_set(sequence(position, position + length - 1))))) AS hit",
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids",
            )
        )
        return store_result(
            _summarize_contamination(index.lengths().join(hits, "doc_id", "left"))
        )


def _summarize_contamination(documents: DataFrame) -> DataFrame:
    """Derive the output columns from the sorted word positions in ``hit``."""
    in_bounds_hits = documents.selectExpr(
        "* EXCEPT (hit)",
        "filter(coalesce(hit, array()), word -> word BETWEEN 0 AND n_words - 1) AS hit",
    )
    starts = "filter(hit, (word, number) -> NOT get(hit, number - 1) <=> word - 1)"
    ends = "filter(hit, (word, number) -> NOT get(hit, number + 1) <=> word + 1)"
    return in_bounds_hits.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"zip_with({starts}, {ends}, (first, last) -> struct(bigint(first) AS start, last + 1L AS end)) AS spans",
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one phrase per distinct benchmark n-gram, with the ids of the items that contain it."""
    items = benchmark.selectExpr(
        "item_id", f"{split_lowercase_words('text')} AS item_words"
    ).where("size(item_words) > 0")
    starts_expr = f"sequence(1, greatest(1, size(item_words) - {window:d} + 1))"
    ngrams_expr = (
        f"transform({starts_expr}, first -> slice(item_words, first, {window:d}))"
    )
    ngrams = items.selectExpr("item_id", f"explode({ngrams_expr}) AS words")
    distinct_ngrams = ngrams.groupBy("words").agg(
        *exprs("collect_set(item_id) AS item_ids")
    )
    return distinct_ngrams.selectExpr(
        "monotonically_increasing_id() AS phrase_id", "words", "item_ids"
    )
