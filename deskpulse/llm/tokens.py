"""Batch tokenization inside Spark tasks, using a ``tokenizers`` file."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from deskpulse.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from deskpulse.llm.cluster import ship_library
from deskpulse.llm.words import chunk_by_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
ENCODABLE_TEXT = "make_valid_utf8(coalesce(text, '')) AS text"

_CHUNK_BYTES = 4 << 20
# Encoding objects are large, so use small batches that fit in the CPU cache.
_TEXTS_PER_CALL = 16
_MAX_KNOWN_WORDS = 1_000_000
_WHITESPACE_TEST_TEXT = " Two  words,\tit's\n\n12 34 . . \r\nend "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer JSON (a few megabytes) to the executors, so only the driver needs the file.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    ship_library(spark)
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize the ``text`` column in chunks, yielding the rows, flattened token ids and per-text offsets."""
    encoder = _get_cached_encoder(tokenizer_json)
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            yield batch[rows], *encoder.encode(batch["text"][rows].cast(pa.string()))
    # The worker is reused after this task, and Arrow would otherwise retain the memory of freed word hash tables.
    pa.default_memory_pool().release_unused()


class Encoder:
    """Encodes text to token ids without special tokens, truncation or padding.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. In that case
    ids are cached per word and only cache misses are tokenized, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._tokenize(pa.array(texts))[0]
            for texts in ([_WHITESPACE_TEST_TEXT], _WHITESPACE_TEST_TEXT.split())
        )
        self._ignores_spacing = np.array_equal(full_text_ids, per_word_ids)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if not self._ignores_spacing:
            return self._tokenize(texts)
        # Frequent words tend to be seen first, so evict the newer half when the cache is full.
        n_cached = (
            len(self._known_words)
            if len(self._known_words) <= _MAX_KNOWN_WORDS
            else _MAX_KNOWN_WORDS // 2
        )
        words = pc.ascii_split_whitespace(texts)
        encoded = pa.concat_arrays(
            [self._known_words[:n_cached], words.flatten()]
        ).dictionary_encode()
        new_ids = to_binary_array(*self._tokenize(encoded.dictionary[n_cached:]))
        self._known_words, self._known_ids = encoded.dictionary, pa.concat_arrays(
            [self._known_ids[:n_cached], new_ids]
        )
        ids, word_offsets = from_binary_array(
            self._known_ids.take(encoded.indices[n_cached:]), ID_TYPE
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _tokenize(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, ID_TYPE), lengths_to_offsets(lengths)


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer_json: str) -> Encoder:
    """Return one encoder per worker, so its word cache is reused across tasks.

    Tokenizer parallelism is off by default because Spark allocates one core per task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)
