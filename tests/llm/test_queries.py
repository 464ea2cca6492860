"""Tests for the operators on the sample corpus, using production settings."""

import base64
import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from deskpulse.llm import queries
from deskpulse.llm.tokens import DEFAULT_TOKENIZER
from tests.comparison import assert_same_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def token_ids(data_dir) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    texts = column_by_id(data_dir, "documents", "text")
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, "license_phrases"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.jaccard_groups, "jaccard_groups"),
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.benchmark_contamination, "benchmark_contamination"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(
            (Path(queries.__file__).parent / "sql" / f"{sql}.sql").read_text()
        )
        assert_same_rows(
            query(spark, data_dir).select(expected.columns).collect(),
            expected.fetchall(),
        )


def test_repeated_bytes(spark, data_dir):
    texts = column_by_id(data_dir, "documents", "text")
    expected = []
    for doc_id, spans in brute_force.find_repeated_spans(texts, 200).items():
        n_bytes = len((texts[doc_id] or "").encode())
        deduped = brute_force.remove_spans(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, data_dir).collect(), expected)


def test_warc_round_trip(spark, data_dir):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in column_by_id(data_dir, "pages", "html").items()
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).drop("url").collect(), expected
    )


def test_harmonic_packing(spark, data_dir, token_ids):
    chunks = queries.harmonic_packing(spark, data_dir).collect()
    for chunk in chunks:
        ids = [*token_ids[chunk.doc_id], 1]
        assert chunk.doc_tokens == len(ids)
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.start : chunk.start + chunk.length], "<u4").tobytes()
        )
    n_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert n_tokens / (2048 * len({chunk.sequence_id for chunk in chunks})) > 0.99


def test_token_length_histogram(spark, data_dir, token_ids):
    histogram_df = queries.token_length_histogram(spark, data_dir).select(
        "n_tokens", "n_docs"
    )
    assert dict(histogram_df.collect()) == Counter(map(len, token_ids.values()))


def test_toxicity_scores(spark, data_dir):
    predictions = dict(
        queries.toxicity_scores(spark, data_dir).select("doc_id", "is_toxic").collect()
    )
    assert predictions.keys() == column_by_id(data_dir, "documents", "text").keys()
    labels = column_by_id(data_dir, "labels", "toxic")
    assert (
        np.mean(
            [
                predictions[doc_id] == toxic
                for doc_id, toxic in labels.items()
                if toxic is not None
            ]
        )
        > 0.98
    )
