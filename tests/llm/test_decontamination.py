"""Tests for phrase search and benchmark decontamination."""

import random
from itertools import pairwise

import pytest

from deskpulse.llm.decontamination import find_contamination
from deskpulse.llm.phrase_index import PhraseIndex, Phrases
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    table,
    generate_texts_with_duplicates,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    texts = generate_texts_with_duplicates(1, n_docs=60)
    excerpts = [
        text[40:200]
        for text in rng.sample([text for text in texts.values() if text], 12)
    ]
    texts[7] = f"{generate_text(rng, 30_000)} {excerpts[0]}"
    edge_cases = [
        None,
        "",
        "...",
        "one",
        "a a",
        "ünï",
        "Ünï ΣΑΣ",
        "σας",
        "a " * 12,
        generate_text(rng, 14, vocabulary=2),
    ]
    items = list(
        enumerate(
            [
                *(
                    apply_random_edits(rng, text, 1).upper().replace(" ", ", ")
                    for text in excerpts
                ),
                *edge_cases,
            ]
        )
    )
    items += [items[0], (0, excerpts[1]), (None, excerpts[2]), (100, excerpts[0])]
    result = find_contamination(
        table(spark, texts),
        table(spark, items, ITEM_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        result.drop("spans").collect(), brute_force.contamination(texts, items, 10)
    )
    for row in result.collect():
        assert sum(end - start for start, end in row.spans) == row.n_hit
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in pairwise(row.spans)
        )


def test_duplicate_doc_ids_merge_hits_without_matching_across_rows(spark):
    docs = table(
        spark,
        [(1, "a b"), (1, "a b"), (1, "x x a b"), (2, "a x"), (2, "x b"), (None, "a b")],
    )
    result = find_contamination(docs, table(spark, {5: "a b"}, ITEM_SCHEMA))
    assert_same_rows(result.collect(), [(1, 4, 4, [5], [(0, 4)]), (2, 2, 0, [], [])])


def test_slop_matches_inserted_or_transposed_words(spark):
    docs = table(
        spark,
        {
            1: "x a b c d y a b c d",
            2: "a b x c d",
            3: "a c b d",
            4: "a x x b c d",
            5: "b a c d",
        },
    )
    items = table(spark, {5: "a b c d"}, ITEM_SCHEMA)
    exact_matches, proximity_matches = (
        dict(
            find_contamination(docs, items, slop=slop)
            .where("n_hit > 0")
            .select("doc_id", "spans")
            .collect()
        )
        for slop in (0, 1)
    )
    assert exact_matches == {1: [(1, 5), (6, 10)]}
    assert proximity_matches == {**exact_matches, 2: [(0, 4)], 3: [(0, 4)]}


def test_empty_tables(spark):
    assert find_contamination(
        table(spark, {}), table(spark, {1: "a"}, ITEM_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        table(spark, {1: "a"}), table(spark, {}, ITEM_SCHEMA)
    ).collect() == [(1, 1, 0, [], [])]


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = {
        1: "the rare word is",
        2: "the rare odd word is",
        3: "the rare a b c word is",
        4: "the the word is is",
    }
    index = PhraseIndex.build(table(spark, texts), str(tmp_path / "index"))
    phrases = Phrases.store(
        spark.sql("SELECT 9 AS phrase_id, array('the', 'rare', 'word', 'is') AS words")
    )
    assert index.search(phrases, n_lists=4).collect() == [(1, 9, 0)]
    assert_same_rows(index.search(phrases, slop=1).collect(), [(1, 9, 0), (2, 9, 0)])
