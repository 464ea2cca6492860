"""Tests for tokenization, sequence packing and token counts."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deskpulse.llm import packing, token_counts, tokens
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    generate_texts_with_duplicates,
)


def tokenizer_file(name: str = tokens.DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    return {
        **generate_texts_with_duplicates(1),
        7: generate_text(random.Random(1), 20_000),
    }


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 20)
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        " ",
        "\n",
        "'s",
        "e",
        "\u0301",
        "\xa0",
        "\u2003",
        "<|endoftext|>",
        "12",
        "?!",
    ]
    for _ in range(10):
        batch = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("capacity", [2048, 100])
def test_every_token_is_packed_exactly_once(spark, encode, texts, capacity):
    chunks_df = packing.pack(table(spark, texts), capacity=capacity)
    documents = defaultdict(list)
    sequences = defaultdict(list)
    rows = chunks_df.collect()
    for chunk in sorted(rows, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(documents[chunk.doc_id])
            and 4 * chunk.length == len(chunk.ids) > 0
        )
        documents[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(
            sequences[chunk.sequence_id]
        ) and chunk.doc_tokens == len(documents[chunk.doc_id])
        sequences[chunk.sequence_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert documents == {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    assert max(map(len, sequences.values())) == capacity
    assert sum(map(len, sequences.values())) > 0.95 * capacity * len(sequences)

    for row in packing.assemble_sequences(chunks_df, capacity, pad_id=7).collect():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else capacity - row.n_tokens
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == sequences[row.sequence_id] + [7] * n_padding
        )


def test_sequence_of_size_class_k_contains_k_chunks_of_that_class():
    rng = random.Random(1)
    packer = packing.HarmonicPacker(2048, max_padding=0.02)
    sequences = [
        chunks
        for doc_id in range(3_000)
        for chunks in packer.add(doc_id, bytes(4 * rng.randrange(1, 3_000)))
    ]
    assert all(
        {2048 // chunk.length for chunk in chunks} == {len(chunks)}
        for chunks in sequences
    )
    assert sum(
        chunk.length for chunks in sequences for chunk in chunks
    ) > 0.99 * 2048 * len(sequences)
    assert len(packer.finish()) < 0.02 * len(sequences)


def test_packing_ignores_row_order_and_keeps_duplicate_rows(spark, texts):
    rows = [*texts.items(), (1, "twice"), (1, "twice"), (None, "nameless")]
    chunks, reversed_input_chunks = (
        packing.pack(table(spark, ordering).coalesce(1)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert chunks == reversed_input_chunks
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        [*texts, 1, 1]
    )


def test_length_histogram_totals_quantiles_and_truncation(spark, encode, texts):
    rows = [*texts.items(), (1, "twice"), (1, "twice"), (None, "nameless")]
    lengths = np.array([len(encode(text)) for _, text in rows])
    histogram_df = token_counts.length_histogram(table(spark, rows))
    totals = (len(lengths), int(lengths.sum()))
    assert_same_rows(
        histogram_df.collect(),
        [
            (
                n,
                count,
                int((lengths >= n).sum()),
                int(lengths[lengths >= n].sum()),
                *totals,
            )
            + (float((lengths <= n).mean()), int(np.minimum(lengths, n).sum()))
            for n, count in Counter(lengths.tolist()).items()
        ],
    )
    retained_tokens = {
        limit: int(lengths.clip(0, limit).sum()) for limit in (0, 1, 77, 4096, 10**7)
    }
    assert_same_rows(
        token_counts.truncated_totals(histogram_df, list(retained_tokens)).collect(),
        [
            (
                n,
                int((lengths > n).sum()),
                retained_tokens[n],
                totals[1] - retained_tokens[n],
            )
            for n in retained_tokens
        ],
    )
    probabilities = [0.0, 0.5, 0.9, 1.0]
    assert_same_rows(
        token_counts.length_quantiles(histogram_df, probabilities).collect(),
        zip(
            probabilities,
            np.quantile(lengths, probabilities, method="inverted_cdf").tolist(),
        ),
    )


def test_handles_empty_input(spark):
    assert packing.pack(table(spark, {})).isEmpty()
    assert token_counts.length_histogram(table(spark, {})).isEmpty()
