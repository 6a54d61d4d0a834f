"""Tests for benchmark contamination detection, using injected quotes and a reference SimHash."""

import random

import pytest
from pyspark.sql import functions as F

from stayrate.llm import simhash
from stayrate.llm.decontamination import (
    WINDOW_SIZES,
    MatchConfig,
    detect_contamination,
    find_item_matches,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.tables import make_df


def make_benchmark_df(spark, texts: list[str | None]):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(size)]
        for size in (63, 63, 20, 3)
    ]
    windows_df = make_df(spark, "number int, window array<long>", enumerate(windows))

    def reference_simhash(hashes: list[int], size: int) -> int:
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[:size]) for bit in range(64)
        ]
        return to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > size)
        )

    expected = [
        [reference_simhash(window, size) for size in WINDOW_SIZES] for window in windows
    ]
    assert_rows_equal(
        simhash.with_fingerprints(windows_df, list(WINDOW_SIZES)), enumerate(expected)
    )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_within_hamming_radius_match_on_a_block_key(spark, radius):
    rng, rows = random.Random(radius), []
    for _ in range(300):
        bits = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        rows.append((to_signed_int64(bits), to_signed_int64(bits ^ flip_mask)))
    key_columns = [simhash.block_keys(F.col(name), F.lit(2)) for name in "ab"]
    probe_masks = set(simhash.bit_flip_masks(radius))
    for left, right in (
        make_df(spark, "a long, b long", rows).select(key_columns).collect()
    ):
        assert any(
            left_key ^ right_key in probe_masks
            for left_key, right_key in zip(left, right)
        )


@pytest.mark.parametrize("broadcast_keys", [1_000_000, 6_000])
def test_finds_quoted_items_at_any_offset(spark, broadcast_keys):
    items = [
        generate_text(num_words, num_words)
        for num_words in (12, 13, 14, 17, 18, 25, 41, 66, 150)
    ]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(5)]
    reformatted_items = [item.upper().replace(" ", " | ") for item in items]
    texts = [
        f"{generate_text(1_000 + n, offset)} {reformatted_items[item_id]} {generate_text(n + 200, n % 2)}"
        for n, (item_id, offset) in enumerate(cases)
    ]
    reversed_item = " ".join(reversed(items[6].split()))
    docs = make_documents_df(
        spark, [*texts, reversed_item, items[8][:400], generate_text(2_000, 500)]
    )
    matches = find_item_matches(
        docs,
        make_benchmark_df(spark, items),
        MatchConfig(broadcast_keys=broadcast_keys),
    )
    assert_rows_equal(
        matches,
        [(n, item_id, 1.0, offset + 1) for n, (item_id, offset) in enumerate(cases)],
    )


def test_detects_minor_edit_but_ignores_shared_template(spark):
    words = [f"w{n}" for n in range(104)]
    template = generate_text(1, 60)
    items = [
        " ".join(words),
        *(f"{template} {generate_text(n + 2, 10)}" for n in range(20)),
    ]
    texts = [
        " ".join([*words[:90], "inserted", *words[90:]]),
        f"{template} {generate_text(99, 10)}",
    ]
    actual = detect_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert_rows_equal(actual, [(0, True, 1, 0, 0.96), (1, False, 0, None, None)])


def test_handles_edge_case_rows_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        None,
        "",
        "the of",
        suffix,
        suffix,
        generate_text(901, 120),
        generate_text(903, 5, "de"),
    ]
    actual = detect_contamination(
        make_edge_case_documents_df(spark), make_benchmark_df(spark, items)
    )
    actual = actual.select("doc_id", "n_items", "item_id")
    clean_rows = [(doc_id, 0, None) for doc_id in (-7, 1, 2, 3, 8)]
    assert_rows_equal(actual, [*clean_rows, (4, 2, 3), *[(5, 1, 5), (9, 1, 6)] * 2])


def test_empty_benchmark_flags_no_documents(spark):
    actual = detect_contamination(
        make_documents_df(spark, [generate_text(1, 50)]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(actual, [(0, False, 0, None, None)])


def test_detects_quote_with_single_edit_at_any_position(spark):
    items = [
        generate_text(700 + n, length) for n, length in enumerate([30, 38, 47, 59])
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        words = item.split()
        for pos in range(len(words)):
            for replacement in ([], ["changed"], ["added", words[pos]]):
                prefix = generate_text(len(texts), 8 + len(texts) % 4)
                expected.append((len(texts), item_id))
                texts.append(
                    " ".join([prefix, *words[:pos], *replacement, *words[pos + 1 :]])
                )
    actual = detect_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert_rows_equal(actual.select("doc_id", "item_id"), expected)
