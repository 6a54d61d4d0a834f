"""Tests for repeated passage detection and removal, checked against brute-force window counts."""

import random

import pytest

from stayrate.llm import repeated_passages
from stayrate.llm.repeated_passages import (
    ShardingConfig,
    remove_repeats,
    find_shared_passages,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.tables import make_df


def assert_removal_matches_brute_force(
    result_df, rows: list[tuple], min_bytes: int
) -> None:
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force.find_repeated_spans([text for _, text in rows], min_bytes)
    ):
        segments = brute_force.remove_spans(text, spans)
        decoded_text = "".join(segment.decode(errors="ignore") for segment in segments)
        expected.append((doc_id, spans, b"".join(segments), decoded_text))
    actual = [
        (
            row.document.doc_id,
            list(map(tuple, row.spans)),
            bytes(row.kept_bytes),
            row.kept_text,
        )
        for row in result_df.collect()
    ]
    assert_rows_equal(actual, expected)


def assert_shared_spans_match_brute_force(
    shared_df, rows: list[tuple], min_words: int
) -> None:
    spans_by_row = dict(zip(rows, brute_force.find_shared_spans(rows, min_words)))
    expected = [(doc_id, spans) for (doc_id, _), spans in spans_by_row.items() if spans]
    assert expected
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.spans))) for row in shared_df.collect()],
        expected,
    )


def test_min_bytes_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    passage = generate_text(1, 200)
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        passage[500:899],
    ]
    texts += [
        passage[900:1100],
        passage[1100:1300],
        passage[900:1300],
        "ab" * 201,
        "cd" * 200,
    ]
    rows = remove_repeats(make_documents_df(spark, texts)).collect()
    actual = {
        row.document.doc_id: list(map(tuple, row.spans)) for row in rows if row.spans
    }
    assert actual == {0: [(1, 401)], 1: [(1, 401)], 7: [(0, 402)]}


@pytest.mark.parametrize(
    "min_bytes, sharding",
    [
        (9, ShardingConfig()),
        (20, ShardingConfig(3_000, memory_bytes=0, crowd=2, route_fragments=2)),
    ],
)
@pytest.mark.usefixtures("like_a_cluster")
def test_removal_is_independent_of_sharding_with_multibyte_characters(
    spark, min_bytes, sharding
):
    rng = random.Random(min_bytes)
    characters = "aéè€₭\U0001f600\U0001f601"
    parts = ["".join(rng.choices(characters, k=rng.randrange(14))) for _ in range(30)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(60)]
    texts += [texts[0]] * 5 + [parts[0] * 40]
    result_df = remove_repeats(make_documents_df(spark, texts), min_bytes, sharding)
    assert_removal_matches_brute_force(result_df, list(enumerate(texts)), min_bytes)


def test_remove_repeats_avoids_skew_on_frequent_passage(spark, monkeypatch):
    group_sizes = []
    map_groups = repeated_passages.map_groups

    def map_groups_spy(fragments, keys, *args):
        group_sizes.extend(
            row["count"] for row in fragments.groupBy(keys).count().collect()
        )
        return map_groups(fragments, keys, *args)

    monkeypatch.setattr(repeated_passages, "map_groups", map_groups_spy)
    texts = [
        f"{generate_text(n, 6)} {generate_text(-1, 12)} {generate_text(n + 500, 6)}"
        for n in range(2, 300)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, texts), 40, ShardingConfig(crowd=8, route_fragments=20)
    )
    assert_removal_matches_brute_force(result_df, list(enumerate(texts)), 40)
    assert max(group_sizes) <= 40


def test_remove_repeats_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    result_df = remove_repeats(docs)
    assert result_df.select("document.*").columns == docs.columns
    assert_removal_matches_brute_force(
        result_df, [row[:2] for row in EDGE_CASE_ROWS if row[0] is not None], 400
    )


def test_invalid_min_bytes_raises(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(make_documents_df(spark, []), min_bytes=0)


@pytest.mark.parametrize(
    "min_words, sharding",
    [
        (7, ShardingConfig()),
        (8, ShardingConfig(crowd=2)),
        (9, ShardingConfig(600, memory_bytes=0, crowd=2, route_fragments=2)),
    ],
)
@pytest.mark.usefixtures("like_a_cluster")
def test_shared_passages_are_independent_of_sharding(spark, min_words, sharding):
    # Two of these synthetic words contain characters that are whitespace in Unicode but not in ASCII.
    rng = random.Random(min_words)
    words = ["a", "A", "ab", "é€", "a\xa0a", "a\x1fa"]
    parts = [rng.choices(words, k=rng.randrange(12)) for _ in range(40)]
    word_lists = [sum(rng.choices(parts, k=rng.randrange(6)), []) for _ in range(60)]
    word_lists += [word_lists[0]] * 5 + [part * 20 for part in parts[:10]]
    texts = [
        rng.choice([" ", "\t", " \r\n", "\x0b\x0c"]).join(word_list)
        for word_list in word_lists
    ]
    shared_df = find_shared_passages(
        make_documents_df(spark, texts), min_words, sharding
    )
    assert_shared_spans_match_brute_force(shared_df, list(enumerate(texts)), min_words)


def test_find_shared_passages_avoids_skew_on_frequent_passage(spark, monkeypatch):
    group_sizes = []
    map_groups = repeated_passages.map_groups

    def map_groups_spy(fragments, keys, *args):
        group_sizes.extend(
            row["count"] for row in fragments.groupBy(keys).count().collect()
        )
        return map_groups(fragments, keys, *args)

    monkeypatch.setattr(repeated_passages, "map_groups", map_groups_spy)
    texts = [
        f"{generate_text(n, 6)} {generate_text(-1, 16)} {generate_text(n + 500, 6)}"
        for n in range(2, 300)
    ]
    shared_df = find_shared_passages(
        make_documents_df(spark, texts), 10, ShardingConfig(crowd=8, route_fragments=20)
    )
    assert_shared_spans_match_brute_force(shared_df, list(enumerate(texts)), 10)
    assert max(group_sizes) <= 40


def test_find_shared_passages_handles_edge_case_rows(spark):
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    rows += [(100 + i, text and f"quote {text}") for i, (_, text) in enumerate(rows)]
    shared_df = find_shared_passages(make_df(spark, "doc_id long, text string", rows))
    assert_shared_spans_match_brute_force(
        shared_df, [row for row in rows if row[0] is not None], 51
    )


def test_invalid_min_words_raises(spark):
    with pytest.raises(ValueError, match="min_words"):
        find_shared_passages(make_documents_df(spark, []), min_words=0)
