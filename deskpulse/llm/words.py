"""Word tokenization, either vectorized within a task or as SQL expressions.

Separators are ASCII-only and case folding applies only to A-Z, so UTF-8 input does not need to be decoded.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskpulse.functions.sql import literal
from deskpulse.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    pair_hash,
    concat_ranges,
    find_runs,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated texts, each preceded by a space, with every separator replaced by a space.
        starts, ends: Start and end byte offsets of each word in ``data``.
        text_starts: Byte offset of each text in ``data``.
        bounds: Word offsets. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        counts: Number of words in each text.
    """

    def __init__(
        self, texts: Sequence[bytes], separators: bytes, fold_case: bool = False
    ):
        table = bytes.maketrans(separators, b" " * len(separators))
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(
            table.lower() if fold_case else table
        )
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over its full length."""
        uint64_view = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = pair_hash(
            uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)], lengths
        )

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] = pair_hash(
            hashes[long_words],
            np.add.reduceat(
                pair_hash(tail_blocks, offsets), lengths_to_offsets(n_tail_blocks)[:-1]
            ),
        )
        return hashes

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words at least ``prefix_bytes`` long. The maximum prefix is 8 bytes."""
        word_indices = np.flatnonzero(self.ends - self.starts >= prefix_bytes)
        return word_indices, mix64(
            sliding_byte_view(self.data, "<u8")[self.starts[word_indices]]
            & _PREFIX_MASKS[prefix_bytes]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words delimited by single spaces, and the space offsets. Space ``i`` precedes word ``i``."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != _SPACE
        keep_mask[0] = keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``chunk_bytes``, to bound task memory regardless of batch size."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, length in zip(*find_runs(changes(offsets // chunk_bytes))):
        yield slice(start, start + length)


def split_words(text: str, separators: bytes) -> str:
    """Build SQL that splits a text into an array of words. Null input yields an empty array."""
    # Java regex matches a class of individual characters with one lookup, but checks ranges one at a time.
    char_class = "".join(f"\\x{code:02X}" for code in separators)
    return (
        f"regexp_extract_all(coalesce({text}, ''), {literal(f'[^{char_class}]+')}, 0)"
    )


def ascii_lower(word: str) -> str:
    """Build SQL that lowercases only A-Z. ``lower`` is much faster, but is equivalent only for ASCII words."""
    translated = f"translate({word}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({word}) = length({word}), lower({word}), {translated})"


def split_lowercase_words(text: str) -> str:
    """Build SQL that splits a text on non-alphanumeric ASCII characters and lowercases A-Z in each word."""
    return f"transform({split_words(text, NOT_ALPHANUMERIC)}, word -> {ascii_lower('word')})"
