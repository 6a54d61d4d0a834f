"""Tests for suffix array construction, checked against a naive sort of the suffixes."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from stayrate.llm.induced_sort import ArrayAllocator, sort_suffixes
from tests.llm.texts import generate_text


@pytest.mark.parametrize(
    "memory_bytes, block", [(1 << 30, 1 << 16), (1 << 30, 5), (0, 32)]
)
def test_suffix_and_lcp_arrays_match_naive_sort_on_repetitive_texts(
    memory_bytes, block
):
    rng = random.Random(block)
    for _ in range(60):
        length, alphabet_size, text = (
            rng.choice([0, 1, 2, 9, 150]),
            rng.choice([2, 3, 20]),
            [],
        )
        while len(text) < length:
            text += rng.choices(
                range(1, alphabet_size), k=rng.randint(1, 4)
            ) * rng.choice([1, 1, 2, 12])
        text, max_lcp = [*text, 0], rng.choice([1, 2, 7, 400])
        allocator = ArrayAllocator(memory_bytes, block)
        suffix_array, lcp_array = sort_suffixes(
            np.array(text, np.uint16), alphabet_size, max_lcp, allocator
        )

        sorted_suffixes = sorted(text[start:] for start in range(len(text)))
        expected_lcps = [
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ]
        assert suffix_array.tolist() == [
            len(text) - len(suffix) for suffix in sorted_suffixes
        ]
        assert lcp_array.tolist() == [0, *(min(lcp, max_lcp) for lcp in expected_lcps)]


def test_shard_exceeding_memory_budget_spills_to_disk():
    content = (generate_text(1, 40_000) * 2).encode() + b"\0"
    text = np.frombuffer(content, np.uint8)
    allocator = ArrayAllocator(memory_bytes=0, block=2_048)
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(text, 256, 400, allocator)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert allocator.spilled_bytes > 15 * peak_bytes
    assert len(set(suffix_array.tolist())) == len(content)
    for rank in range(1, len(content), 97):
        previous, current = (
            content[start : start + 400] for start in suffix_array[rank - 1 : rank + 1]
        )
        assert previous <= current and lcp_array[rank] == len(
            os.path.commonprefix([previous, current])
        )
