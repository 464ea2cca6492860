"""Brute-force reference implementations of the operators, over dictionaries of texts keyed by id."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER_TABLE)
    )


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def deduplicate_passages(texts: dict, window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = tuple(spaced_words(texts[doc_id]))
        ngrams = windows(words, window)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(ngrams)
    return deduplicated


def find_repeated_spans(texts: dict, width: int) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        ngram for data in encoded.values() for ngram in windows(data, width)
    )
    spans = {doc_id: [] for doc_id in texts}
    for doc_id, data in encoded.items():
        for start, ngram in enumerate(windows(data, width)):
            if counts[ngram] > 1:
                extends_last_span = spans[doc_id] and spans[doc_id][-1][1] >= start
                spans[doc_id].append(
                    (
                        spans[doc_id].pop()[0] if extends_last_span else start,
                        start + width,
                    )
                )
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def jaccard_groups(
    texts: dict, width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(spaced_words((text or "").translate(_ASCII_LOWER_TABLE)))
        shingles[doc_id] = (
            set(windows(words, min(width, len(words)))) if words else set()
        )
    neighbors = defaultdict(list)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    ]


def contamination(texts: dict, items: list[tuple], window: int) -> list[tuple]:
    inverted_index = defaultdict(set)
    for item_id, text in items:
        if words := tuple(plain_words(text)):
            for ngram in windows(words, min(window, len(words))):
                inverted_index[ngram].add(item_id)
    rows = []
    for doc_id, text in texts.items():
        words = tuple(plain_words(text))
        matched_positions = set()
        matched_item_ids = set()
        for width in {len(ngram) for ngram in inverted_index}:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= inverted_index[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return rows


def top_k(queries: dict, vectors: dict, k: int) -> list[tuple[int, int, int, int]]:
    rows = []
    for query_id, query in queries.items():
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_matches = sorted(
            candidate for candidate in scores if candidate[1] != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return rows
