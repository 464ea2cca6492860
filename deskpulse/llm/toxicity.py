"""Toxicity filter based on a classifier chain: one linear classifier per category, ending with the overall label.

Features are words and word stems. Spark computes their document frequencies over the training sample and selects
those associated with a category. The chain is trained on the selected features and scores full texts in one pass.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from deskpulse.functions.sql import exprs
from deskpulse.llm import classifier_chain
from deskpulse.llm.arrays import (
    changes,
    from_binary_array,
    mix64,
    rolling_hash,
    find_runs,
    to_binary_array,
)
from deskpulse.llm.classifier_chain import SparseMatrix
from deskpulse.llm.cluster import ship_library, workspace
from deskpulse.llm.vocabulary import Vocabulary
from deskpulse.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, chunk_by_bytes
from deskpulse.sources.scratch import materialize

# Keywords for each type of abuse. Used only to assign categories to documents already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filthy",
        "pathetic",
        "scum",
        "trash",
        "useless",
        "vermin",
        "vile",
        "worthless",
    ),
    "threat": (
        "destroy",
        "hurt",
        "kill",
        "murder",
        "punch",
        "shoot",
        "stab",
        "strangle",
    ),
}
CATEGORIES = (*CATEGORY_KEYWORDS, "toxic")
# Below 0.5 because a false negative (keeping a toxic document) costs more than a false positive.
THRESHOLD = 0.3

_STEM_BYTES = (4, 5)
# Hashing words and stems uses about 20x the memory of the input text.
_CHUNK_BYTES = 1 << 20
# Critical values of the G statistic (twice the log-likelihood ratio) at p = 0.01 and p = 0.001.
_SIGNIFICANCE_THRESHOLD = 6.6
_MIN_G_STATISTIC = 10.8
# Common words can be significant just because a category is skewed towards one language. Requiring a large
# effect size excludes them, which also removes most of the matrix's non-zero entries.
_MIN_ODDS_RATIO = 4
_TYPICAL_WORD_COUNT = 200
_FAMILY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain: ordered ``categories``, feature ``vocabulary`` and classifier weights (``links``)."""

    categories: tuple[str, ...]
    vocabulary: Vocabulary
    links: list[np.ndarray]

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, a ``p_<category>`` probability per category, and ``is_toxic`` for each row.

        ``is_toxic`` is true when the last category's probability is at least ``threshold``. Each row is scored
        independently on its full text, even if its id is null or duplicated. A text that is null or has no words
        scores zero. Other columns are ignored, and empty input returns no rows.
        """
        scored = docs.select("doc_id", self._probabilities(docs).alias("chain"))
        probabilities = [col("chain")[i] for i in range(len(self.links))]
        score_columns = [
            probability.alias(f"p_{name}")
            for name, probability in zip(self.categories, probabilities)
        ]
        return scored.select(
            "doc_id", *score_columns, (probabilities[-1] >= threshold).alias("is_toxic")
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter out the rows that ``score`` flags as toxic. Preserves all columns and does not shuffle."""
        return docs.where(self._probabilities(docs)[len(self.links) - 1] < threshold)

    def _probabilities(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)

        @arrow_udf("array<double>")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            probabilities = np.zeros((len(texts), len(self.links)))
            for rows in chunk_by_bytes(texts, _CHUNK_BYTES):
                tokens = _tokenize(texts[rows])
                probabilities[rows] = classifier_chain.predict(
                    self.links, _build_feature_matrix(tokens, self.vocabulary)
                )
                probabilities[rows][tokens.counts == 0] = 0
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.links)
            return pa.ListArray.from_arrays(offsets, probabilities.ravel())

        return predict_probabilities(expr("CAST(coalesce(text, '') AS binary)"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    max_training_rows: int = 50_000,
    n_folds: int = 4,
    l2_penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a classifier chain on the labelled documents.

    Label rows with no id, no overall label or no matching document containing words are ignored. A null in any
    other category excludes the row from that classifier only. Conflicting labels resolve to toxic. Exact
    duplicates and most near-duplicates are deduplicated so that they neither dominate training nor leak across
    folds. With no toxic examples (e.g. empty input), the model flags nothing.

    Args:
        docs: Rows of ``doc_id`` and ``text``.
        labels: Rows of ``doc_id`` and a 0/1 column for each category not in ``keywords``.
        categories: Categories in chain order. The last is the overall label.
        keywords: Keywords used to derive weak labels for unlabelled categories. A toxic document containing
            one is a positive example.
        max_training_rows: Maximum number of labelled documents to train on, sampled by a hash of the id.
        n_folds: Number of folds for the out-of-fold predictions that later classifiers are trained on.
        l2_penalty: Strength of the L2 (ridge) regularization.
    """
    if categories[-1] in keywords:
        raise ValueError("the last category must come from the labels")
    ship_library(docs.sparkSession)
    indexed_keywords = [
        (i, keywords[name]) for i, name in enumerate(categories) if name in keywords
    ]
    keyword_hashes = {
        i: _tokenize(pa.array(words, pa.binary())).hashes
        for i, words in indexed_keywords
    }
    label_columns = ["NULL" if name in keywords else f"`{name}`" for name in categories]
    with workspace(docs.sparkSession):
        sample = materialize(
            _build_training_examples(
                docs,
                _sample_labels(labels, label_columns, max_training_rows),
                keyword_hashes,
            )
        )
        vocabulary, g_statistics = Vocabulary.gather(
            _select_significant_features(sample, len(categories))
        )
        matrix, targets, group_ids = _collect_training_data(
            sample, vocabulary, len(categories)
        )
    # Downscaling a feature increases its effective penalty, so weak features only explain what strong ones cannot.
    feature_scales = g_statistics / (g_statistics + _MIN_G_STATISTIC)
    scaled = matrix._replace(values=matrix.values * feature_scales[matrix.columns])
    chain_weights, _ = classifier_chain.fit(
        scaled, targets, group_ids % n_folds, l2_penalty
    )
    for weights in chain_weights:
        weights[: vocabulary.n_columns] *= feature_scales
    return ToxicityModel(tuple(categories), vocabulary, chain_weights)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts.to_pylist(), NOT_ALPHANUMERIC, fold_case=True)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    """Yield chunks of training examples along with their tokens and label matrix."""
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            labels = (
                batch["labels"][rows].flatten().to_numpy().reshape(len(batch[rows]), -1)
            )
            yield batch[rows], _tokenize(batch["text"][rows]), labels.copy()


def _hash_features(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    text_indices = [tokens.text_of]
    hashes = [tokens.hashes]
    for word_indices, stem_hashes in map(tokens.stems, _STEM_BYTES):
        text_indices.append(tokens.text_of[word_indices])
        hashes.append(stem_hashes)
    return np.concatenate(text_indices).astype(np.int64), np.concatenate(hashes)


def _build_feature_matrix(
    tokens: TokenizedTexts, vocabulary: Vocabulary
) -> SparseMatrix:
    """Build log-scaled feature counts, length-normalized so that a few isolated words do not flag a long text."""
    text_indices, hashes = _hash_features(tokens)
    columns = vocabulary.columns(hashes)
    packed_keys, counts = np.unique(
        text_indices[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    rows = packed_keys >> 32
    values = np.log1p(
        2 * counts / np.sqrt(1 + tokens.counts[rows] / _TYPICAL_WORD_COUNT)
    )
    return SparseMatrix(
        rows, packed_keys & 0xFFFFFFFF, values, len(tokens.counts), vocabulary.n_columns
    )


def _sample_labels(
    labels: DataFrame, columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and a ``labels`` array, where NaN marks a missing label."""
    label_exprs = ", ".join(
        f"coalesce(double(max(int({column})) > 0), double('NaN'))" for column in columns
    )
    valid_labels = labels.where(f"doc_id IS NOT NULL AND {columns[-1]} IS NOT NULL")
    deduplicated = valid_labels.groupBy("doc_id").agg(
        *exprs(f"array({label_exprs}) AS labels")
    )
    # Downsample first so that the final sort and limit does not read ``max_rows`` rows from every partition.
    sample_key = "pmod(xxhash64(doc_id), 4294967296) / 4294967296"
    downsampled = deduplicated.where(
        f"{sample_key} <= {2 * max_rows / max(deduplicated.count(), 1)}D"
    )
    return downsampled.orderBy(*exprs(sample_key, "doc_id")).limit(max_rows)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, keyword_hashes: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return one labelled ``text`` per ``family``, a group of near-duplicates with the same minimum shingle hash."""

    def label_and_fingerprint(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, tokens, targets in _tokenize_batches(batches):
            for category_index, hashes in keyword_hashes.items():
                has_keyword = (
                    np.bincount(
                        tokens.text_of[np.isin(tokens.hashes, hashes)],
                        minlength=len(chunk),
                    )
                    > 0
                )
                targets[:, category_index] = has_keyword * targets[:, -1]
            minhashes = np.zeros(len(chunk), np.uint64)
            for index in np.flatnonzero(tokens.counts):
                word_hashes = tokens.hashes[
                    tokens.bounds[index] : tokens.bounds[index + 1]
                ]
                minhashes[index] = rolling_hash(
                    word_hashes, min(len(word_hashes), _FAMILY_SHINGLE_WORDS)
                ).min()
            columns = {
                "family": mix64(minhashes).view(np.int64),
                "labels": pa.array(list(targets)),
                "text": chunk["text"],
            }
            yield pa.record_batch(columns).filter(tokens.counts > 0)

    texts = docs.selectExpr("doc_id", "CAST(text AS binary) AS text").where(
        "text IS NOT NULL"
    )
    labelled = (
        texts.join(broadcast(labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(*exprs("max(text) AS text"))
    )
    examples = labelled.mapInArrow(
        label_and_fingerprint, "family long, labels array<double>, text binary"
    )
    deduplicated = examples.groupBy("family").agg(
        *exprs("max(struct(element_at(labels, -1), labels, text)) AS example")
    )
    return deduplicated.select("family", "example.labels", "example.text")


def _select_significant_features(sample: DataFrame, n_categories: int) -> DataFrame:
    """Return each ``feature`` significantly associated with a category, and its highest G statistic as ``evidence``."""
    count_columns = ["n", *(f"n_{i}" for i in range(n_categories))]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, labels in _tokenize_batches(batches):
            text_indices, hashes = _hash_features(tokens)
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            packed_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64) << 32 | text_indices
            )
            packed_keys = packed_keys[changes(packed_keys)]
            run_starts, n_docs = find_runs(changes(packed_keys >> 32))
            text_indices = packed_keys & 0xFFFFFFFF
            positives = [
                np.add.reduceat((column == 1)[text_indices], run_starts, dtype=np.int64)
                for column in labels.T
            ]
            yield pa.record_batch(
                [encoded.dictionary, n_docs, *positives], ["feature", *count_columns]
            )

    n_total, *n_positive = sample.selectExpr(
        "count(*)", *(f"count_if(labels[{i}] = 1)" for i in range(n_categories))
    ).first()
    g_statistic_exprs = [
        _g_statistic_sql(name, n_total, n)
        for name, n in zip(count_columns[1:], n_positive)
        if 0 < n < n_total
    ]
    partial_counts = sample.mapInArrow(
        count_documents,
        ", ".join(f"{name} long" for name in ["feature", *count_columns]),
    )
    totals = partial_counts.groupBy("feature").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in count_columns))
    )
    scored = totals.selectExpr(
        "feature",
        f"array_max(array({', '.join(['0D', *g_statistic_exprs])})) AS evidence",
    )
    return scored.where(f"evidence > {_SIGNIFICANCE_THRESHOLD}")


def _g_statistic_sql(positive_col: str, n_total: int, n_positive: int) -> str:
    """Build SQL for the G statistic of a feature's ``n`` documents against the category's base rate.

    Evaluates to 0 if the effect size is small, or if there is only one positive example, which would cause overfitting.
    """
    base_rate = n_positive / n_total
    expected_rates = {
        positive_col: f"{base_rate!r}D",
        f"(n - {positive_col})": f"{1 - base_rate!r}D",
    }
    terms = " + ".join(
        f"IF({count} > 0, {count} * ln({count} / (n * {rate})), 0)"
        for count, rate in expected_rates.items()
    )
    min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    return f"IF({positive_col} > greatest(1, (n - {positive_col}) * {min_odds!r}D), 2 * ({terms}), 0)"


def _collect_training_data(
    sample: DataFrame, vocabulary: Vocabulary, n_categories: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, labels and ``family`` ids to the driver. Row and column counts are both bounded."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, tokens, _ in _tokenize_batches(batches):
            matrix = _build_feature_matrix(tokens, vocabulary)
            offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1))
            entries = {
                "columns": matrix.columns.astype(np.int32),
                "values": matrix.values.astype(np.float32),
            }
            serialized = {
                name: to_binary_array(values, offsets)
                for name, values in entries.items()
            }
            yield pa.record_batch(
                {"family": chunk["family"], "labels": chunk["labels"], **serialized}
            )

    vectors = sample.mapInArrow(
        vectorize, "family long, labels array<double>, columns binary, values binary"
    )
    table = vectors.toArrow().sort_by("family")
    (columns, offsets), (values, _) = from_binary_array(
        table["columns"], np.int32
    ), from_binary_array(table["values"], np.float32)
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    matrix = SparseMatrix(
        rows,
        columns.astype(np.int64),
        values.astype(np.float64),
        len(table),
        vocabulary.n_columns,
    )
    labels = (
        table["labels"].combine_chunks().flatten().to_numpy().reshape(-1, n_categories)
    )
    return matrix, labels, table["family"].to_numpy()
