"""Tests for license scanning on synthetic notices."""

import random

import pytest

from deskpulse.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from deskpulse.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table


def test_finds_all_phrase_occurrences_in_every_row(spark):
    rng = random.Random(1)
    fragments = "under the|under|MIT|license|the mit license|Apache-License|version 2|CC|by nc|cc_by_nc|é".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(40)] + [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 30_000)} CC BY NC",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    phrases = [
        (brute_force.plain_words(phrase.text), phrase.label) for phrase in PHRASES
    ]
    expected = []
    for doc_id, text in rows:
        words = brute_force.plain_words(text)
        occurrences = [
            (i, label)
            for i in range(len(words))
            for ngram, label in phrases
            if words[i : i + len(ngram)] == ngram
        ]
        expected.append((doc_id, len(words), occurrences))
    actual = [
        (
            doc_id,
            n_words,
            [(match.first_word, match.label) for match in matches if match.is_phrase],
        )
        for doc_id, n_words, matches in scan_licenses(table(spark, rows)).collect()
    ]
    assert_same_rows(actual, expected)


def test_notice_matching_tolerates_small_edits_but_requires_key_phrase(spark):
    notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    texts = {
        1: f"two words {notice} and more",
        2: notice.replace("without modification", "without any kind of modification"),
        3: notice.replace("permitted provided", "allowed if"),
        4: notice.replace("binary", "other"),
        5: notice[:50],
        6: " ".join(reversed(notice.split(","))),
        7: f"{notice} {notice}",
        8: "licensed under the GNU General Public License, version 3",
    }
    actual = {
        doc_id: [
            (match.label, match.first_word, match.last_word, round(match.score, 2))
            for match in matches
        ]
        for doc_id, _, matches in scan_licenses(table(spark, texts)).collect()
    }
    assert actual == {
        1: [("bsd", 2, 22, 1)],
        2: [("bsd", 0, 23, 1)],
        3: [("bsd", 0, 20, 0.9)],
        4: [],
        5: [],
        6: [],
        7: [("bsd", 0, 20, 1), ("bsd", 21, 41, 1)],
        8: [("gpl-3", 1, 8, 1)],
    }


def test_handles_empty_input(spark):
    assert scan_licenses(table(spark, {})).isEmpty()


@pytest.mark.parametrize(
    "template",
    [
        LicenseTemplate("short", "two words"),
        LicenseTemplate("keyless", "a b c d", key="b c e"),
    ],
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError):
        scan_licenses(table(spark, {}), [template])
