"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

DIGIT_DTYPE = np.dtype("<u2")
MAX_CHUNK_MISMATCHES = 1
SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashScheme:
    """Near-duplicate criteria and the MinHash signature parameters derived from them.

    A signature stores 16 bits (one *digit*) of each MinHash value. Two sets differ on a digit with
    probability at most 1 minus their Jaccard similarity. The signature length is chosen so that a
    pair exactly at ``similarity`` exceeds the Hamming ``radius`` with probability at most
    ``miss_probability``; the false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.similarity <= 1
            and self.miss_probability > 0
        ):
            raise ValueError(
                "need shingles of a word or more, and shares above 0 and up to 1"
            )

    @cached_property
    def chunk_digits(self) -> int:
        """Digits per chunk, sized for about one expected mismatch at the similarity threshold."""
        return max(2, int(1 / max(1 - self.similarity, 1 / 8)))

    @cached_property
    def chunks(self) -> int:
        """Minimum number of chunks that satisfies ``miss_probability``."""
        return next(
            n for n in itertools.count(1) if self._missed(n) <= self.miss_probability
        )

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a join key.

        By the pigeonhole principle, some chunk has at most ``MAX_CHUNK_MISMATCHES`` mismatches.
        """
        return self.chunks * (MAX_CHUNK_MISMATCHES + 1) - 1

    def _missed(self, num_chunks: int) -> float:
        num_digits = num_chunks * self.chunk_digits
        p_match = self.similarity
        return sum(
            math.comb(num_digits, mismatches)
            * (1 - p_match) ** mismatches
            * p_match ** (num_digits - mismatches)
            for mismatches in range(
                num_chunks * (MAX_CHUNK_MISMATCHES + 1), num_digits + 1
            )
        )

    def chunk_keys(self, signature: Column, chunk: Column) -> Column:
        """Return a chunk's join keys, one per combination of digits allowed to mismatch."""
        width, keys = DIGIT_DTYPE.itemsize, []
        chunk_start = chunk * self.chunk_digits * width + 1
        masks = itertools.combinations(range(self.chunk_digits), MAX_CHUNK_MISMATCHES)
        for mask_index, masked_digits in enumerate(masks):
            segments = [
                F.substring(
                    signature, chunk_start + (a + 1) * width, (b - a - 1) * width
                )
                for a, b in itertools.pairwise([-1, *masked_digits, self.chunk_digits])
            ]
            keys.append(F.xxhash64(chunk, F.lit(mask_index), *segments))
        return F.array(*keys)

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a text.

        A non-blank text with fewer than ``shingle_words`` words yields a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = min(self.shingle_words, len(word_hashes))
        if not shingle_size:
            return word_hashes
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = [
            xxh3_64_intdigest(b"", seed)
            for seed in range(self.chunks * self.chunk_digits)
        ]
        return np.array(seeds, np.uint64).astype(np.uint32) | 1

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the b-bit MinHash signature of a shingle set."""
        minima = np.full_like(self._multipliers, np.iinfo(np.uint32).max)
        for start in range(0, len(shingles), 1024):
            batch = shingles[start : start + 1024, None].astype(np.uint32) | 1
            np.minimum(minima, (batch * self._multipliers).min(axis=0), out=minima)
        return (
            (minima * _HASH_MULTIPLIER >> np.uint64(64 - 8 * DIGIT_DTYPE.itemsize))
            .astype(DIGIT_DTYPE)
            .tobytes()
        )

    def sketch(self, texts: pa.Array) -> Iterator[list]:
        """Return the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit digest and signature."""
        shingle_sets = map(self.shingle_set, texts.to_pylist())
        rows = [
            (len(shingles), xxh3_128_digest(shingles), self.signature(shingles))
            for shingles in shingle_sets
        ]
        return map(list, zip(*rows))

    def spanning_links(
        self, members: list[dict], num_probes: int | None = None
    ) -> Iterator[tuple]:
        """Return ``(node, root)`` edges spanning the similarity graph of a bounded member list.

        If ``num_probes`` is given, only pairs between the first ``num_probes`` members and the rest
        are compared. A pair within the Hamming radius is verified by exact Jaccard similarity,
        unless it is already in the same connected component.
        """
        signatures = np.array(
            [np.frombuffer(member["signature"], DIGIT_DTYPE) for member in members]
        )
        nodes = np.array([member["doc_id"] for member in members])
        roots, set_index = nodes.copy(), None
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        for i in range(len(members) - 1 if num_probes is None else num_probes):
            start = i + 1 if num_probes is None else num_probes
            unconnected = start + np.flatnonzero(roots[start:] != roots[i])
            candidates = unconnected[
                (signatures[unconnected] != signatures[i]).sum(axis=1) <= self.radius
            ]
            if not len(candidates):
                continue
            set_index = set_index or _DenseSetIndex(
                [self.shingle_set(member["text"]) for member in members]
            )
            intersection = set_index.overlaps(i, candidates)
            union = set_index.sizes[i] + set_index.sizes[candidates] - intersection
            matches = candidates[
                threshold.denominator * intersection >= threshold.numerator * union
            ]
            merged_roots = np.append(roots[matches], roots[i])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return zip(nodes[roots != nodes].tolist(), roots[roots != nodes].tolist())


class _DenseSetIndex:
    """Sets encoded as dense integer ids, for one-to-many intersection using a lookup table."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        distinct, dense_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(dense_ids, self.sizes.cumsum()[:-1])
        self.marks = np.zeros(len(distinct), np.int32)

    def overlaps(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self.marks[self.sets[query]] = 1
        hits = self.marks[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marks[self.sets[query]] = 0
        sizes = self.sizes[candidates]
        return np.add.reduceat(hits, sizes.cumsum() - sizes, dtype=np.int64)
