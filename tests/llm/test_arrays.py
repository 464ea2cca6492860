"""Tests comparing executor-side primitives with pure Python reference implementations."""

import os
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.llm import arrays, set_relations
from deskpulse.llm.suffix_array import SuffixIndex, build_lcp_array, build_suffix_array
from deskpulse.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts
from tests.llm import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)
byte_patterns = st.sampled_from([b"a", b"b", b"\0", b"abababababab", b"\xff" * 20])
repetitive_bytes = st.lists(byte_patterns, max_size=40).map(b"".join)


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_rolling_hash_and_min_match_brute_force(values, width):
    windows = brute_force.windows(tuple(values), width)
    hashes = arrays.rolling_hash(
        arrays.mix64(np.array(values, np.int64)), width
    ).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
    assert arrays.rolling_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@hypothesis_settings
@given(st.lists(st.text("aAÉé\0 .\n\x1c\xa0", max_size=50), max_size=5))
def test_tokenizes_and_hashes_words_without_collisions(texts):
    cases = [
        (WHITE_SPACE, False, brute_force.spaced_words),
        (NOT_ALPHANUMERIC, True, brute_force.plain_words),
    ]
    for separators, fold_case, tokenize in cases:
        words = TokenizedTexts([text.encode() for text in texts], separators, fold_case)
        expected = [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert words.single_spaced()[0].decode() == " ".join(["", *expected, ""])
        assert (
            len(set(words.hashes))
            == len(set(expected))
            == len(set(zip(words.hashes, expected)))
        )


@hypothesis_settings
@given(repetitive_bytes, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    expected = sorted(range(len(text)), key=lambda start: text[start : start + depth])
    suffix_array = build_suffix_array(text, depth)
    assert suffix_array.tolist() == expected
    prefixes = [text[start : start + depth] for start in expected]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@hypothesis_settings
@given(repetitive_bytes, repetitive_bytes)
def test_suffix_index_matches_only_indexed_offsets(text, query):
    text += b"padding!"
    starts = np.arange(0, len(text) - 7, 2)
    indexed_ngrams = {text[start : start + 8] for start in starts}
    matches = SuffixIndex(text, starts, 8).contains(
        arrays.sliding_byte_view(query, "S8")
    )
    assert matches.tolist() == [
        ngram in indexed_ngrams for ngram in brute_force.windows(query, 8)
    ]


@hypothesis_settings
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_candidate_pruning_keeps_all_similar_pairs(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    ordered = [
        set_relations.OrderedSet(
            len(elements),
            np.array(sorted(elements), np.uint64),
            np.ones(
                (
                    2,
                    set_relations.shared_prefix_length(
                        len(elements), len(elements), threshold
                    ),
                ),
                bool,
            ),
        )
        for elements in sets
    ]
    actual = [
        (a, b)
        for b, similar in set_relations.find_similar_sets(ordered, ordered, threshold)
        for a in similar
    ]
    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
