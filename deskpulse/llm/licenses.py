"""License detection using n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to the template trigrams. Each hit votes for a
*diagonal*: the document position at which the template would start. Inserting or deleting a word in a
notice shifts the remaining hits to a neighbouring diagonal, so nearby diagonals are merged. Each merged
span is then verified by scanning its hits in order and comparing the actual words.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from deskpulse.functions.sql import exprs, literal
from deskpulse.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from deskpulse.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_lowercase_words
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import literal_table

_NGRAM_SIZE = 3
_MAX_BROADCAST_NGRAMS = 500_000
_NGRAM_COLUMNS = {
    "template": "int",
    "label": "string",
    "is_phrase": "boolean",
    "template_words": "int",
    "key_grams": "int",
    "template_position": "int",
    "is_key": "boolean",
    "gram": "string",
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES),
    min_score: float = 0.7,
    max_drift: int = 4,
) -> DataFrame:
    """Label each document with the licenses whose templates match its text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each row is scanned
    independently and in full, even if its id is null or duplicated. Null text is treated as empty, other
    columns are ignored, and empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        templates: Phrases and notices to match. Each template and key must have at least three words.
        min_score: Minimum fraction of a notice's words that must match in order.
        max_drift: Maximum number of words inserted or deleted at any one position in a notice.

    Returns:
        One row per input row with ``doc_id``, ``n_words`` and ``matches``, sorted by position. Each match has
        a zero-based ``first_word`` and ``last_word``, a ``label``, ``is_phrase`` and a ``score`` of at most 1.
    """
    # The row key only links rows of the materialized hits, so it need not be stable across retries.
    tokenized = docs.selectExpr(
        "doc_id",
        "monotonically_increasing_id() AS row_key",
        f"{split_lowercase_words('text')} AS words",
    )
    hits = materialize(
        _find_ngram_hits(
            tokenized, _build_template_ngrams(docs.sparkSession, templates)
        )
    )
    spans = _filter_valid_spans(
        _merge_diagonals(hits.where("template IS NOT NULL"), max_drift), min_score
    )
    matches = spans.groupBy("row_key").agg(
        *exprs(
            "sort_array(collect_list(struct(first_word, last_word, label, is_phrase, score))) AS matches"
        )
    )
    all_docs = (
        hits.where("position = 0").select("row_key", "doc_id", "n_words").distinct()
    )
    scanned = all_docs.join(matches, "row_key", "left")
    return scanned.selectExpr(
        "doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _extract_ngrams(text: str) -> list[str]:
    words = [
        word.decode()
        for word in TokenizedTexts(
            [text.encode()], NOT_ALPHANUMERIC, fold_case=True
        ).data.split()
    ]
    if len(words) < _NGRAM_SIZE:
        raise ValueError(f"{text!r} has fewer than {_NGRAM_SIZE} words")
    return [
        " ".join(words[start : start + _NGRAM_SIZE])
        for start in range(len(words) - _NGRAM_SIZE + 1)
    ]


def _generate_ngram_rows(
    template_id: int, template: LicenseTemplate
) -> Iterator[tuple]:
    ngrams = _extract_ngrams(template.text)
    key_ngrams = _extract_ngrams(template.key) if template.key else []
    key_start = next(
        (
            start
            for start in range(len(ngrams))
            if ngrams[start : start + len(key_ngrams)] == key_ngrams
        ),
        None,
    )
    if key_start is None:
        raise ValueError(f"the key {template.key!r} is not part of its template")
    metadata = (
        template_id,
        template.label,
        not key_ngrams,
        len(ngrams) + _NGRAM_SIZE - 1,
        len(key_ngrams),
    )
    for position, ngram in enumerate(ngrams):
        yield *metadata, position, key_start <= position < key_start + len(
            key_ngrams
        ), ngram


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        row
        for template_id, template in enumerate(templates)
        for row in _generate_ngram_rows(template_id, template)
    ]
    words_sql = ", ".join(f"split_part(gram, ' ', {i + 1})" for i in range(_NGRAM_SIZE))
    ngrams = literal_table(spark, rows, _NGRAM_COLUMNS).selectExpr(
        "*", f"xxhash64({words_sql}) AS gram_hash"
    )
    return broadcast(ngrams) if len(rows) <= _MAX_BROADCAST_NGRAMS else ngrams


def _find_ngram_hits(tokenized: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return n-grams that match a template, plus position 0 of every row to retain unmatched documents."""
    slices_sql = ", ".join(
        f"slice(words, {i + 1}, size(words))" for i in range(_NGRAM_SIZE)
    )
    words_sql = ", ".join(f"window.`{i}`" for i in range(_NGRAM_SIZE))
    zipped = tokenized.selectExpr(
        "doc_id",
        "row_key",
        "bigint(size(words)) AS n_words",
        f"arrays_zip({slices_sql}) AS windows",
    )
    windows = zipped.selectExpr(
        "* EXCEPT (windows)", "posexplode_outer(windows) AS (position, window)"
    )
    joined = windows.fillna(0, "position").join(
        template_ngrams, expr(f"xxhash64({words_sql}) = gram_hash"), "left"
    )
    return joined.where("template IS NOT NULL OR position = 0").selectExpr(
        "* EXCEPT (window, gram, gram_hash)",
        f"concat_ws(' ', {words_sql}) = gram AS is_verbatim",
    )


def _merge_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group hits into spans by merging diagonals at most ``max_drift`` apart. Phrase diagonals are not merged."""
    group_cols = (
        "row_key",
        "template",
        "label",
        "is_phrase",
        "template_words",
        "key_grams",
    )
    diagonals = hits.groupBy(
        *group_cols, expr("position - template_position AS diagonal")
    ).agg(
        *exprs(
            "collect_list(struct(position, template_position, is_key, is_verbatim)) AS votes"
        )
    )
    window_spec = "OVER (PARTITION BY row_key, template ORDER BY diagonal)"
    gap = f"diagonal - lag(diagonal) {window_spec}"
    flagged = diagonals.selectExpr(
        "*", f"{gap} <= IF(is_phrase, 0, {max_drift:d}) AS is_near"
    )
    with_span_ids = flagged.selectExpr(
        "*", f"count_if(is_near IS NOT TRUE) {window_spec} AS span"
    )
    return with_span_ids.groupBy(*group_cols, "span").agg(
        *exprs("sort_array(flatten(collect_list(votes))) AS votes")
    )


def _filter_valid_spans(spans: DataFrame, min_score: float) -> DataFrame:
    """Keep spans whose best alignment meets the score threshold and covers the entire key.

    An alignment is a run of exact hits that advance in both texts; a hit that does not advance starts a new one.
    """
    advances = "vote.position > walk.now.last_gram AND vote.template_position > walk.now.reached"
    coverage_gain = f"least({_NGRAM_SIZE}, vote.position - walk.now.last_gram, vote.template_position - walk.now.reached)"
    format_state = "named_struct('keys', {}, 'covered', {}, 'first_gram', {}, 'last_gram', {}, 'reached', {})".format
    hit_positions = ("vote.position", "vote.template_position")
    accumulated = (
        "walk.now.keys + int(vote.is_key)",
        f"walk.now.covered + {coverage_gain}",
        "walk.now.first_gram",
    )
    extended_state = format_state(*accumulated, *hit_positions)
    next_state = f"IF({advances}, {extended_state}, {format_state('int(vote.is_key)', _NGRAM_SIZE, 'vote.position', *hit_positions)})"
    initial_state = format_state(0, 0, 0, 0, "template_words")
    best_alignment = f"""aggregate(
        filter(votes, vote -> vote.is_verbatim),
        named_struct('now', {initial_state}, 'best', {initial_state}),
        (walk, vote) -> named_struct('now', {next_state}, 'best', greatest(walk.best, {next_state})),
        walk -> walk.best)"""
    threshold = f"IF(is_phrase, 1, {literal(min_score)})"
    aligned = spans.where(
        f"{_NGRAM_SIZE} * size(votes) / template_words >= {threshold}"
    ).selectExpr("*", f"{best_alignment} AS best")
    return aligned.where(
        f"best.keys = key_grams AND best.covered / template_words >= {threshold}"
    ).selectExpr(
        "row_key",
        "bigint(best.first_gram) AS first_word",
        f"bigint(best.last_gram + {_NGRAM_SIZE - 1}) AS last_word",
        "label",
        "is_phrase",
        "best.covered / template_words AS score",
    )
