"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrate.llm.components import connected_components
from stayrate.llm.minhash import DIGIT_DTYPE, MinHashScheme
from stayrate.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.tables import make_df

SCHEME = MinHashScheme(shingle_words=3, similarity=0.85)


@pytest.mark.parametrize("block_members", [1_024, 6])
@pytest.mark.usefixtures("like_a_cluster")
def test_groups_match_brute_force_for_any_block_size(spark, block_members):
    base_text = generate_text(1, 150)
    edit_chain = [generate_text(2, 100)]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    variants = [replace_random_words(base_text, 100 + n, n % 9) for n in range(60)]
    texts = [
        *variants,
        *(replace_random_words(text, 200, 1) for text in variants[::7]),
        *edit_chain,
        base_text.upper(),
    ]
    texts += [
        f"{generate_text(3, 70)} {generate_text(300 + n, 25)}" for n in range(25)
    ] + ["a b", "A  b", "a"]
    random.Random(1).shuffle(texts)

    groups = find_duplicate_groups(
        make_documents_df(spark, texts), SCHEME, block_members
    ).drop("version")
    expected = brute_force.duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert_rows_equal(
        groups,
        [(doc_id, *group, doc_id == group[1]) for doc_id, group in expected.items()],
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_words(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    texts = [
        make_numbered_words("a", 102),
        make_numbered_words("a", 87),
        make_numbered_words("b", 102),
        make_numbered_words("b", 86),
    ]
    groups = find_duplicate_groups(make_documents_df(spark, texts), SCHEME)
    assert_rows_equal(
        groups.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


@pytest.mark.parametrize("scheme", [SCHEME, MinHashScheme()])
def test_worst_case_signatures_share_a_key_only_within_radius(spark, scheme):
    rng = np.random.default_rng(1)
    chunk_digits = scheme.chunk_digits
    original = rng.integers(0, 1 << 16, scheme.chunks * chunk_digits).astype(
        DIGIT_DTYPE
    )
    rows = []
    for num_mismatches in [scheme.radius, scheme.radius + 1] * 20:
        # Worst case: two mismatched digits in as many chunks as possible.
        chunks = rng.permutation(scheme.chunks)
        positions = [
            chunk * chunk_digits + offset
            for chunk in chunks
            for offset in rng.permutation(chunk_digits)[:2]
        ]
        modified = original.copy()
        modified[positions[:num_mismatches]] ^= 1
        rows.append((num_mismatches, original.tobytes(), modified.tobytes()))

    def build_chunk_keys(col_name: str):
        chunks = map(F.lit, range(scheme.chunks))
        return F.flatten(
            F.transform(
                F.array(*chunks), lambda c: scheme.chunk_keys(F.col(col_name), c)
            )
        )

    pairs_df = make_df(spark, "errors int, left binary, right binary", rows)
    actual = pairs_df.select(
        "errors", F.arrays_overlap(build_chunk_keys("left"), build_chunk_keys("right"))
    ).distinct()
    assert_rows_equal(actual, [(scheme.radius, True), (scheme.radius + 1, False)])


def test_signature_mismatches_are_binomial_in_jaccard_distance():
    distances = []
    for seed in range(600):
        words = [b"%d-%d" % (seed, n) for n in range(102)]
        shingle_sets = (
            SCHEME.shingle_set(b" ".join(doc_words))
            for doc_words in (words, words[:87])
        )
        left, right = (
            np.frombuffer(SCHEME.signature(shingles), DIGIT_DTYPE)
            for shingles in shingle_sets
        )
        distances.append((left != right).sum())
    assert np.mean(distances) == pytest.approx(0.15 * len(left), rel=0.05)
    assert np.var(distances) == pytest.approx(0.15 * 0.85 * len(left), rel=0.2)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(100, 130))]
    edges = make_df(
        spark, "node long, root long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 500]
    ]
    assert_rows_equal(connected_components(edges), expected)


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        1,
        2,
        3,
        4,
        5,
        8,
        9,
    ]
