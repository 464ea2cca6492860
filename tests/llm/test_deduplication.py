"""Compare the three deduplication operators with brute-force results, using small shard sizes to force many shards."""

import random
from functools import partial

import pytest

from deskpulse.llm import jaccard_join
from deskpulse.llm.jaccard_join import near_duplicates
from deskpulse.llm.repeated_phrases import remove_repeated_passages
from deskpulse.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    table,
    generate_texts_with_duplicates,
)


def assert_passages_removed(result_df, texts, window):
    expected_words = brute_force.deduplicate_passages(texts, window)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, n_words, n_removed, text in rows:
        assert brute_force.spaced_words(text) == expected_words[doc_id]
        assert (n_words, n_words - n_removed) == (
            len(brute_force.spaced_words(texts[doc_id])),
            len(expected_words[doc_id]),
        )
        assert n_removed or text == (texts[doc_id] or "")


def assert_bytes_removed(result_df, texts, width):
    expected = [
        (
            doc_id,
            len((texts[doc_id] or "").encode()),
            spans,
            brute_force.remove_spans(texts[doc_id], spans),
        )
        for doc_id, spans in brute_force.find_repeated_spans(texts, width).items()
    ]
    rows = [
        (doc_id, n_bytes, list(map(tuple, spans)), deduped)
        for doc_id, n_bytes, spans, deduped in result_df.collect()
    ]
    assert_same_rows(rows, expected)


def generate_skewed_texts(seed: int) -> dict[int, str]:
    """Generate hundreds of exact duplicates, near duplicates and excerpts of a single text."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 60)
    texts = [
        *[base_text] * 200,
        *(apply_random_edits(rng, base_text, rng.randrange(1, 3)) for _ in range(300)),
        *(
            f"{generate_text(rng, 3, vocabulary=4)} {base_text[: 150]} {generate_text(rng, 20)}"
            for _ in range(300)
        ),
    ]
    return dict(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("texts", "window"),
    [
        (generate_texts_with_duplicates(1), 50),
        (generate_texts_with_duplicates(2), 1),
        (generate_skewed_texts(3), 7),
    ],
)
def test_repeated_passages(spark, texts, window):
    assert_passages_removed(
        remove_repeated_passages(table(spark, texts), window, shard_bytes=9_000),
        texts,
        window,
    )


def test_passage_dedup_handles_multi_megabyte_words(spark):
    long_word = "ab" * 1_500_000
    texts = {1: f"a {long_word} b", 2: f"c a {long_word} b", 3: f"a {long_word}c b"}
    assert_passages_removed(remove_repeated_passages(table(spark, texts), 3), texts, 3)


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    deduped_df = remove_repeated_passages(
        table(spark, {1: "a b c", 2: " title\n\na\tb c\nrest  of it\n", 3: "xa b c"}), 3
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: " title\n\nrest  of it\n",
        3: "xa b c",
    }


@pytest.mark.parametrize(
    ("texts", "width"),
    [
        (generate_texts_with_duplicates(4), 200),
        (generate_texts_with_duplicates(5), 8),
        (generate_skewed_texts(6), 45),
    ],
)
def test_repeated_bytes(spark, texts, width):
    result_df = remove_repeated_bytes(
        table(spark, texts), width, shard_bytes=20_000, array_bytes=4_000
    )
    assert_bytes_removed(result_df, texts, width)


def test_repeated_spans_may_overlap_but_not_cross_documents(spark):
    texts = {
        1: "q" * 201,
        2: "r" * 200,
        3: "s" * 150,
        4: "s" * 150,
        5: "tu" * 101,
        6: "vw" * 100 + "v",
    }
    assert_bytes_removed(remove_repeated_bytes(table(spark, texts)), texts, 200)


@pytest.mark.parametrize(
    ("texts", "width", "percent"),
    [
        (generate_texts_with_duplicates(7), 5, 80),
        (generate_texts_with_duplicates(8), 2, 40),
        (generate_skewed_texts(9), 5, 80),
    ],
)
def test_near_duplicates(spark, texts, width, percent):
    result_df = near_duplicates(
        table(spark, texts), width, percent / 100, shard_bytes=20_000, block_sets=40
    )
    assert_same_rows(
        result_df.collect(), brute_force.jaccard_groups(texts, width, percent)
    )


@pytest.mark.parametrize(
    ("texts", "width", "percent"),
    [(generate_texts_with_duplicates(11), 2, 40), (generate_skewed_texts(12), 5, 80)],
)
def test_groups_without_link_counts(spark, texts, width, percent):
    result_df = near_duplicates(
        table(spark, texts), width, percent / 100, block_sets=8, count_links=False
    )
    assert_same_rows(
        result_df.collect(),
        [row[:3] for row in brute_force.jaccard_groups(texts, width, percent)],
    )


def test_join_input_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    original_join_tiles = jaccard_join._join_tiles
    tile_row_counts = []

    def join_tiles_spy(paired_df, threshold):
        tile_row_counts[-1] += paired_df.count()
        return original_join_tiles(paired_df, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    rng = random.Random(13)
    base_text = generate_text(rng, 150)
    for n_copies in (300, 1_200):
        tile_row_counts.append(0)
        docs_df = table(
            spark,
            {
                doc_id: apply_random_edits(rng, f"{base_text} {doc_id}", 1)
                for doc_id in range(n_copies)
            },
        )
        groups_df = near_duplicates(docs_df, block_sets=20, count_links=False)
        assert groups_df.groupBy("component_id").count().collect() == [(0, n_copies)]
        assert tile_row_counts[-1] <= 8 * n_copies


def test_transitive_matches_at_exact_threshold_form_one_component(spark):
    texts = {
        100 - start: " ".join(map(str, range(start, start + 13))) for start in range(20)
    }
    expected = brute_force.jaccard_groups(texts)
    assert {(component, n_links) for _, _, component, n_links in expected} == {
        (81, 1),
        (81, 2),
    }
    assert_same_rows(near_duplicates(table(spark, texts)).collect(), expected)


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    rng = random.Random(10)
    long_text = generate_text(rng, 30_000)
    long_word = generate_text(rng, 30_000).replace(" ", "-")
    texts = {
        1: f"{long_text} {long_word}",
        2: f"{apply_random_edits(rng, long_text, 20)} {long_word}",
        3: generate_text(rng, 80),
        4: generate_text(rng, 80),
    }
    docs_df = table(
        spark,
        [
            *texts.items(),
            (3, texts[3]),
            (4, None),
            (4, "less"),
            (None, texts[4]),
            (None, None),
        ],
    )
    assert_passages_removed(remove_repeated_passages(docs_df), texts, 50)
    assert_bytes_removed(remove_repeated_bytes(docs_df), texts, 200)
    assert_same_rows(
        near_duplicates(docs_df).collect(), brute_force.jaccard_groups(texts)
    )


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_passages,
        remove_repeated_bytes,
        near_duplicates,
        partial(near_duplicates, count_links=False),
    ],
)
@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_input_and_missing_text(spark, operator, texts):
    assert sorted(row[:2] for row in operator(table(spark, texts)).collect()) == [
        (doc_id, 0) for doc_id in texts
    ]
