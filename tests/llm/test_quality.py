"""Tests for text statistics (against brute force) and the vote model (against ground truth)."""

import random
from collections import Counter

import pytest

from stayrate.llm import quality
from stayrate.llm.quality import ABSTAIN, BAD, GOOD, VoteModel
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


def test_text_stats_match_brute_force_on_repetitive_texts(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "#é<\t",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(80)]
    actual = [
        row[:6]
        for row in quality.compute_text_stats(make_documents_df(spark, texts)).collect()
    ]
    assert_rows_equal(
        actual, [(n, *brute_force.quality_counts(text)) for n, text in enumerate(texts)]
    )


def test_base_filter_thresholds_are_exact(spark):
    def make_numbered_words(prefix: str, num_words: int) -> str:
        return "".join(f"{prefix}{n} " for n in range(num_words))

    texts = [make_numbered_words("a", 19), make_numbered_words("a", 20)]
    texts += [
        make_numbered_words("r", 15) * 2 + make_numbered_words("a", num_unique)
        for num_unique in (69, 70)
    ]
    actual = quality.compute_text_stats(make_documents_df(spark, texts)).select(
        "doc_id", "base_failed"
    )
    assert_rows_equal(actual, enumerate([True, False, True, False]))


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label, wrong_label = (GOOD, BAD) if rng.random() < 0.7 else (BAD, GOOD)
        votes = [
            true_label if rng.random() < accuracy else wrong_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = VoteModel.fit(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.belief((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.5


def test_rejects_low_quality_documents_but_tolerates_single_bad_vote(spark):
    good_texts = [generate_text(n, 150) for n in range(60)] + [
        generate_text(60, 150) + " $$$$$$$$" * 2
    ]
    bad_texts = [
        corrupt(generate_text(100 + n, 150))
        for n in range(4)
        for corrupt in (
            lambda t: t.replace(" ", "### "),
            lambda t: t.upper().replace(" ", "!! "),
        )
    ]
    rows = sorted(
        quality.assess_quality(make_documents_df(spark, good_texts + bad_texts))[
            0
        ].collect()
    )
    assert [row.kept for row in rows] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert BAD in rows[len(good_texts) - 1].votes and not any(
        row.base_failed for row in rows
    )


def test_assess_quality_handles_edge_case_rows(spark):
    rows = quality.assess_quality(make_edge_case_documents_df(spark))[0].collect()
    expected = [
        (doc_id, *brute_force.quality_counts(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal([row[:6] for row in rows], expected)
    assert all(
        row.kept == (row.n_words >= 20) and 0 < row.quality_probability < 1
        for row in rows
    )
