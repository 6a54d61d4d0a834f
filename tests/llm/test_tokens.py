"""Tests for tokenization, the token count rollup and sequence packing."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from stayrate.llm import packing
from stayrate.llm.token_counts import (
    GROUP_COLUMNS,
    MEASURE_COLUMNS,
    TokenRollup,
    delete_changes,
    insert_changes,
    update_changes,
)
from stayrate.llm.tokenizing import Tokenizer
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.read()


def make_reference_encoder(tokenizer: Tokenizer):
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_fast_path_matches_reference_tokenizer(tokenizer):
    rng = random.Random(1)
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0x4DF0, 0xD800, 7)]
    ]
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "'s",
        "'LL",
        "a",
        "é",
        "7",
        "!",
        "\x85",
        "<|endoftext|>",
    ]
    texts = [f"a{c}b {c}{c} 1{c}  {c}!" for c in characters]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(2_000)]
    texts += [" " * 100_000 + "x", *filter(None, EDGE_CASE_TEXTS), ""]
    actual = [token_ids.tolist() for token_ids in tokenizer.encode(pa.array(texts))]
    assert actual == list(map(make_reference_encoder(tokenizer), texts))


def test_tiktoken_file_gives_same_ids_on_long_whitespace_runs(tokenizer):
    texts = pa.array([f"a \n\n b\x1c  \x1c{' ' * 1_200_000}c  ", generate_text(1, 100)])
    tiktoken_tokenizer = Tokenizer.read("byte_bpe_50k.tiktoken")
    assert all(
        map(np.array_equal, tiktoken_tokenizer.encode(texts), tokenizer.encode(texts))
    )


def test_rollup_handles_edge_case_rows_with_two_tokenizers(spark, tokenizer, tmp_path):
    all_tokenizers = [tokenizer, Tokenizer.read("word_bpe_49k.json")]
    rollup = TokenRollup(spark, str(tmp_path), all_tokenizers)
    assert_rows_equal(rollup.totals(), [])
    rollup.commit(insert_changes(make_edge_case_documents_df(spark)), 0)
    rollup.commit(insert_changes(make_documents_df(spark, [])), 1)

    expected = defaultdict(lambda: np.zeros(3, int))
    for tok in all_tokenizers:
        encode = make_reference_encoder(tok)
        for _, text, lang, source, _ in EDGE_CASE_ROWS:
            expected[source, lang, tok.version] += (
                1,
                len(encode(text)),
                len((text or "").encode()),
            )
    assert_rows_equal(
        rollup.totals(), [(*group, *sums.tolist()) for group, sums in expected.items()]
    )


def test_commits_are_idempotent_and_order_independent(spark, tokenizer, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path), [tokenizer])
    draft_df = make_documents_df(spark, ["one two"], "de")
    spam_df = make_documents_df(spark, ["buy now"])
    updates_df = update_changes(draft_df, make_documents_df(spark, ["one two three"]))
    # Simulate a partial file left by an interrupted writer.
    (tmp_path / "batch-2").mkdir()
    (tmp_path / "batch-2" / "part-0.parquet").write_text("PAR1 cut off")

    batches = [
        (insert_changes(draft_df.union(spam_df)), 1),
        (delete_changes(spam_df), 3),
        (updates_df, 2),
        (updates_df, 2),
    ]
    assert [rollup.commit(*batch) for batch in batches] == [True, True, True, False]
    assert_rows_equal(rollup.totals(), [("web", "en", tokenizer.version, 1, 3, 13)])
    assert_rows_equal(
        rollup.totals(through=1).select("lang", "n_tokens"), [("de", 2), ("en", 2)]
    )


def test_snapshots_limit_files_read_and_include_late_batches(
    spark, tokenizer, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path), [tokenizer], max_pending=2)
    # Simulate a partial snapshot left by an interrupted writer.
    (tmp_path / "snapshot-9").mkdir()
    (tmp_path / "snapshot-9" / "batches.json").write_text("[1, 2")

    def add_tokens(num_tokens: int, batch_id: int) -> bool:
        values = ["web", None, "v1", 1, num_tokens, None]
        columns = [
            F.lit(value).alias(name)
            for name, value in zip(GROUP_COLUMNS + MEASURE_COLUMNS, values)
        ]
        return rollup.adjust(spark.range(1).select(columns), batch_id)

    assert all(
        [add_tokens(1, 5), add_tokens(10, 6), add_tokens(-100, 7), add_tokens(1_000, 2)]
    ) and not add_tokens(10, 6)
    assert_rows_equal(rollup.totals(), [("web", None, "v1", 4, 911, 0)])
    assert {path.split("/")[-2] for path in rollup.totals().inputFiles()} == {
        "totals",
        "batch-2",
    }
    assert_rows_equal(rollup.totals(through=6).select("n_tokens"), [(1_011,)])
    add_tokens(10_000, 3)
    assert_rows_equal(rollup.totals().select("n_tokens"), [(10_911,)])


def test_restarted_stream_counts_each_document_exactly_once(spark, tokenizer, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"), [tokenizer])
    landing_dir = str(tmp_path / "landing")
    for texts in (["one two", None], ["three"]):
        docs = make_documents_df(spark, texts)
        docs.write.parquet(landing_dir, mode="append")
        writer = insert_changes(
            spark.readStream.schema(docs.schema).parquet(landing_dir)
        ).writeStream
        writer = writer.foreachBatch(rollup.commit).trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert_rows_equal(rollup.totals().select(MEASURE_COLUMNS), [(3, 3, 12)])


def test_max_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        length_counts = {
            length: rng.randrange(5) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randrange(120)
        combinations = itertools.product(
            *(range(count + 1) for count in length_counts.values())
        )
        sums = (
            sum(length * n for length, n in zip(length_counts, combination))
            for combination in combinations
        )
        subset = packing.max_subset_sum(length_counts, capacity)
        assert subset <= Counter(length_counts)
        assert sum(subset.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_minimum_slack_uses_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing pairs 5 with 4 and needs three bins.
    plan = list(packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, capacity=10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 3, 3]), 1)]


def test_packing_plan_stays_small_for_billions_of_pieces():
    length_counts = {length: 10**10 // (length + 40) for length in range(1, 513)}
    plan = list(packing.plan_bins(length_counts, 512))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert packed_counts == length_counts and len(plan) < 4 * 512
    assert sum(num_bins for _, num_bins in plan) < 1.0001 * total_tokens / 512


def assert_packed_without_gaps(pieces: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_edge_case_rows_are_split_and_packed(spark, tokenizer):
    docs = make_edge_case_documents_df(spark)
    packed_df = packing.pack_documents(docs, tokenizer)
    pieces, expected = packed_df.collect(), []
    encode = make_reference_encoder(tokenizer)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = np.array([*encode(text), 0], "<u4")
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 2_048 + 1, len(token_ids) + 1, 2_048),
        ]
        for piece_index, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert_packed_without_gaps(pieces, 2_048)

    sequences = dict(packing.build_sequences(docs, packed_df, tokenizer).collect())
    assert sum(map(len, sequences.values())) == sum(piece.length for piece in pieces)
    for piece in pieces:
        token_ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        assert zlib.crc32(np.array(token_ids, "<u4")) == piece.ids_crc32
    with pytest.raises(Exception, match="not among the documents"):
        packing.build_sequences(
            docs.filter("doc_id != 4"), packed_df, tokenizer
        ).collect()


@pytest.mark.usefixtures("like_a_cluster")
def test_documents_round_trip_through_densely_packed_sequences(spark, tokenizer):
    texts = (
        [generate_text(n, n % 40) for n in range(120)]
        + ["the same words"] * 80
        + [" a" * 63]
    )
    docs = make_documents_df(spark, texts)
    encode = make_reference_encoder(tokenizer)
    packed_df = packing.pack_documents(docs, tokenizer, capacity=64, ranking_parts=30)
    pieces = packed_df.collect()
    sequences = dict(
        packing.build_sequences(docs, packed_df, tokenizer, capacity=64).collect()
    )

    restored = defaultdict(list)
    for piece in sorted(pieces):
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == {doc_id: [*encode(text), 0] for doc_id, text in enumerate(texts)}
    assert (
        assert_packed_without_gaps(pieces, 64)
        <= sum(piece.length for piece in pieces) / 64 + 2
    )
