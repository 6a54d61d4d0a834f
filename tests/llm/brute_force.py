"""Brute-force reference implementations used to verify the text operators."""

import math
import re
from collections import Counter, defaultdict


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters only, then tokenize with ``split_words``."""
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def duplicate_groups(
    texts: dict, shingle_size: int, min_jaccard_pct: int
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and connected component, using exact Jaccard similarity."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_lowercase_words(text)
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            match_id for s in shingles for match_id in inverted_index[s]
        ).items():
            if 100 * overlap >= min_jaccard_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def find_repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows that occur more than once."""

    def get_windows(text: str | None) -> list[bytes]:
        content = (text or "").encode()
        return [content[i : i + min_bytes] for i in range(len(content) - min_bytes + 1)]

    counts = Counter(hash(window) for text in texts for window in get_windows(text))
    spans_per_text = []
    for text in texts:
        spans = []
        for offset, window in enumerate(get_windows(text)):
            if counts[hash(window)] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + min_bytes))
        spans_per_text.append(spans)
    return spans_per_text


def find_shared_spans(rows: list[tuple], min_words: int) -> list[list[tuple[int, int]]]:
    """Return each (ID, text) row's maximal word ranges covered by n-grams found in another ID."""

    def get_ngrams(text: str | None) -> list[tuple[str, ...]]:
        words = split_words(text)
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    inverted_index = defaultdict(set)
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            inverted_index[ngram].add(doc_id)
    spans_per_row = []
    for _, text in rows:
        spans = []
        for offset, ngram in enumerate(get_ngrams(text)):
            if len(inverted_index[ngram]) > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + min_words))
        spans_per_row.append(spans)
    return spans_per_row


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the byte segments that remain after removing the spans from a text."""
    content = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return [
        content[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def unigram_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    """Return (tokens, known tokens, training tokens, add-one log10 probability) for each text."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    scores = []
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), None]]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        scores.append(
            (len(frequencies), sum(count > 0 for count in frequencies), total, log_prob)
        )
    return scores
