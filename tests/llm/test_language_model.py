"""Tests for the hidden Markov model, checked by enumerating all paths, and for document scoring."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrate.llm.hmm import HiddenMarkovModel
from stayrate.llm.language_model import TrainingConfig, score_documents
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)

SEQUENCES = [np.array(symbols) for symbols in ([2], [0, 3, 3, 1, 2], [1, 0], [3, 3])]
SMALL_TRAINING_CONFIG = TrainingConfig(
    states=3, iterations=5, own_symbols=20, classes=64
)


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, symbols: np.ndarray
) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * math.prod(
            model.transitions[transition] for transition in itertools.pairwise(path)
        )
        * math.prod(model.emissions[symbols, path])
        for path in itertools.product(range(3), repeat=len(symbols))
    }


def test_likelihood_equals_sum_over_all_paths(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert model.log10_likelihoods(SEQUENCES) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability(model):
    expected = model.no_counts()
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(model, symbols)
        for path, prob in path_probs.items():
            row_indices = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(
                expected, (row_indices, path * 2), prob / sum(path_probs.values())
            )
    assert model.expected_counts(SEQUENCES) == pytest.approx(expected)


def test_long_sequence_does_not_underflow(model):
    uniform_model = replace(model, emissions=np.full((4, 3), 0.25))
    [actual] = uniform_model.log10_likelihoods([np.arange(20_000) % 4])
    assert actual == pytest.approx(20_000 * math.log10(0.25))


def test_hmm_beats_unigram_baseline_regardless_of_partitioning_and_count_lookup(spark):
    docs = make_documents_df(
        spark, [generate_text(n, 120, ("en", "de")[n % 2]) for n in range(100)]
    )
    held_out = F.col("doc_id") >= 80
    default_scores = score_documents(docs, held_out, SMALL_TRAINING_CONFIG).collect()
    assert all(
        row.score > row.base_score + 0.1 * row.n_tokens
        for row in default_scores
        if row.held_out
    )
    joined_scores = score_documents(
        docs.coalesce(1), held_out, replace(SMALL_TRAINING_CONFIG, listed_tokens=0)
    )
    assert_rows_equal(joined_scores, default_scores)


@pytest.mark.parametrize("last_training_id", [5, -100])
def test_scoring_handles_edge_case_rows(spark, last_training_id):
    held_out = F.col("doc_id") > last_training_id
    config = replace(SMALL_TRAINING_CONFIG, iterations=1)
    rows = score_documents(
        make_edge_case_documents_df(spark), held_out, config
    ).collect()
    training_texts = [
        text
        for doc_id, text, *_ in EDGE_CASE_ROWS
        if doc_id is not None and doc_id <= last_training_id
    ]
    assert_rows_equal(
        [row[2:6] for row in rows],
        brute_force.unigram_scores(EDGE_CASE_TEXTS, training_texts),
    )
    assert all(-math.inf < row.score < 0 for row in rows)
