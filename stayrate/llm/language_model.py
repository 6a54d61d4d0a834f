"""Document scoring with a hidden Markov language model trained on the corpus itself.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The states
emit *symbols*: each frequent token has a dedicated symbol, and every other token is hashed to a
class by its first and last bytes. Within a class, token probabilities are add-one smoothed corpus
frequencies, so the model has a fixed size while covering the full vocabulary.

Baum-Welch runs over all training tokens: each partition sums its expected counts, and Spark
aggregates the partial sums. Counts for the most frequent tokens are sent to every task, and the
rest are looked up with a join.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.llm.corpus import materialize, valid_utf8_text
from stayrate.llm.hmm import HiddenMarkovModel
from stayrate.llm.tasks import (
    Batches,
    slice_by_bytes,
    map_batches,
    dictionary_encode_words,
    make_text_udf,
)

END_TOKEN = "END"  # Cannot collide with a word, since words are lowercased.
MAX_VOCAB_TOKEN_BYTES = 64

_SYMBOL_DTYPE = np.dtype("<u2")
_TOKENS_PER_BATCH = 1 << 19
_ENCODED_SCHEMA = "symbols binary, n_listed long, listed_log_counts double, rare array<string>, times array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training texts are split into segments of ``segment_tokens`` tokens, which bounds memory at the
    cost of one transition per split; scoring always uses whole texts. Up to ``listed_tokens`` token
    counts are sent to every task so those tokens skip the join; this does not affect results.
    """

    states: int = 8
    iterations: int = 6
    own_symbols: int = 4_096
    classes: int = 4_096
    back_off: float = 0.02
    segment_tokens: int = 512
    listed_tokens: int = 250_000
    seed: int = 42

    def __post_init__(self) -> None:
        if self.own_symbols + self.classes > 1 << 8 * _SYMBOL_DTYPE.itemsize:
            raise ValueError("own symbols and classes must fit 16 bits together")


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` under an add-one
    unigram baseline, and ``score`` under the HMM. ``perplexity`` is the HMM's per-token perplexity.

    A null text is treated as empty and contains only the end token. Long texts are scored exactly,
    without truncation. Every row is counted and scored, including duplicates and rows with a null
    ID. Rows where ``held_out`` is null are held out. With no training rows, every token is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        valid_utf8_text().alias("text"),
    )
    token_counts = _count_tokens(texts.filter("not held_out"), config.classes)
    vocabulary = Vocabulary.of(token_counts, config)

    encode_udf = make_text_udf(spark, vocabulary.encode, _ENCODED_SCHEMA)
    encoded = texts.select("doc_id", "held_out", encode_udf("text").alias("encoded"))
    # Use a surrogate join key, as doc_id may be null or duplicated. It is stable once materialized.
    row_id = F.monotonically_increasing_id().alias("row")
    encoded = materialize(
        encoded.select(row_id, "doc_id", "held_out", "encoded.*"), "encoded-texts"
    )
    model = _baum_welch(
        encoded.filter("not held_out").select("symbols"), vocabulary, config
    )

    rare_token_stats = (
        encoded.select(
            "row", F.inline(F.arrays_zip(F.col("rare").alias("token"), "times"))
        )
        .join(token_counts, "token")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_rare"),
            F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias(
                "rare_log_counts"
            ),
        )
    )
    likelihood_fn = partial(_log_likelihoods, model=model, masses=vocabulary.masses)
    sequences = encoded.withColumns(
        {
            "n_tokens": (F.octet_length("symbols") / _SYMBOL_DTYPE.itemsize).cast(
                "long"
            ),
            "sequence": make_text_udf(spark, likelihood_fn, "log10 double")("symbols"),
        }
    )
    log_counts = F.col("listed_log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    total_mass = vocabulary.train_tokens + vocabulary.distinct_tokens + 1
    score = F.col("sequence.log10") + log_counts
    return sequences.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total_mass))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A bounded-size summary of the token counts. Class IDs come before dedicated symbol IDs.

    ``masses`` holds the sum of count + 1 over each symbol's tokens, plus 1 per class for unknown
    tokens. The probability of a token given its symbol is (count + 1) / mass.
    """

    listed: pa.Array
    listed_counts: np.ndarray
    classes: int
    masses: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, token_counts: DataFrame, config: TrainingConfig) -> "Vocabulary":
        """Build a vocabulary from the most frequent tokens and the per-class totals."""
        top_tokens = _most_frequent_tokens(
            token_counts, max(config.listed_tokens, config.own_symbols)
        )
        class_totals = (
            token_counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
        )
        masses = np.ones(config.classes)
        for class_id, n_tokens, n_distinct in class_totals:
            masses[class_id] += n_tokens + n_distinct
        dedicated_tokens = top_tokens.slice(0, config.own_symbols)
        dedicated_masses = dedicated_tokens["count"].to_numpy() + 1.0
        np.subtract.at(masses, dedicated_tokens["class"].to_numpy(), dedicated_masses)
        return cls(
            top_tokens["token"].combine_chunks(),
            top_tokens["count"].to_numpy(),
            config.classes,
            np.append(masses, dedicated_masses),
            train_tokens=sum(n_tokens for _, n_tokens, _ in class_totals),
            distinct_tokens=sum(n_distinct for _, _, n_distinct in class_totals),
        )

    def encode(self, texts: pa.Array) -> list:
        """Return each text's symbols, totals over ``listed`` tokens, and rare tokens with counts."""
        row_ids, token_ids, tokens = _tokenize(texts)
        rank = pc.index_in(tokens, self.listed).fill_null(-1).to_numpy()
        is_dedicated = (rank >= 0) & (rank < len(self.masses) - self.classes)
        symbols = np.where(
            is_dedicated, self.classes + rank, _hash_token_classes(tokens, self.classes)
        )
        row_ends = row_ids.searchsorted(np.arange(1, len(texts)))
        sequences = [
            seq.tobytes()
            for seq in np.split(symbols.astype(_SYMBOL_DTYPE)[token_ids], row_ends)
        ]

        is_listed = (rank >= 0)[token_ids]
        log_counts = np.log10(np.append(self.listed_counts, 0)[rank] + 1.0)[token_ids]
        pair_keys, pair_counts = np.unique(
            (row_ids * len(tokens) + token_ids)[~is_listed], return_counts=True
        )
        offsets = pair_keys.searchsorted(
            np.arange(len(texts) + 1) * len(tokens)
        ).astype(np.int32)
        return [
            sequences,
            np.bincount(row_ids[is_listed], minlength=len(texts)),
            np.bincount(row_ids, log_counts),
            pa.ListArray.from_arrays(offsets, tokens.take(pair_keys % len(tokens))),
            pa.ListArray.from_arrays(offsets, pair_counts),
        ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return dictionary_encode_words(pc.ascii_split_whitespace(terminated))


def _hash_token_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each token to a class by hashing its first two and last two bytes."""
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        tokens.offset : tokens.offset + len(tokens) + 1
    ]
    first, last = offsets[:-1], offsets[1:] - 1
    byte_idx = np.stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last], 1
    )
    packed_bytes = np.frombuffer(data, np.uint8)[byte_idx].view("<u4")[:, 0]
    return ((packed_bytes * np.uint32(0x9E3779B1) >> 12) % n_classes).astype(np.int32)


def _count_tokens(texts: DataFrame, n_classes: int) -> DataFrame:
    """Return ``token``, ``class`` and ``count`` for every distinct token."""

    def count_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                _, token_ids, tokens = _tokenize(batch["text"][row_slice])
                yield [
                    tokens,
                    _hash_token_classes(tokens, n_classes),
                    np.bincount(token_ids),
                ]

    partial_counts = map_batches(
        texts.select("text"), count_partition, "token string, class int, count long"
    )
    counts = partial_counts.groupBy("token", "class").agg(F.sum("count").alias("count"))
    return materialize(counts, "token-counts")


def _most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` tokens by count, pruning with a histogram before sorting."""
    counts = counts.filter(F.octet_length("token") <= MAX_VOCAB_TOKEN_BYTES)
    bucket = F.floor(4 * F.log2("count"))
    histogram = counts.groupBy(bucket).agg(F.count("*")).collect()
    min_bucket, n_candidates = 0, 0
    for min_bucket, n_tokens in sorted(histogram, reverse=True):
        n_candidates += n_tokens
        if n_candidates >= limit:
            break
    return (
        counts.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _baum_welch(
    sequences: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> HiddenMarkovModel:
    frequencies = vocabulary.masses / vocabulary.masses.sum()
    model = HiddenMarkovModel.near(frequencies, config.states, config.seed)
    state_cols = [f"state_{state}" for state in range(config.states)]
    schema = ", ".join(["entry long", *(f"{name} double" for name in state_cols)])
    for _ in range(config.iterations):
        e_step = partial(
            _expected_counts, model=model, segment_tokens=config.segment_tokens
        )
        aggregated = (
            map_batches(sequences, e_step, schema).groupBy("entry").sum(*state_cols)
        )
        counts = model.no_counts()
        for entry, *sums in aggregated.collect():
            counts[entry] = sums
        model = HiddenMarkovModel.from_counts(counts, frequencies, config.back_off)
    return model


def _decode_sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(symbols, _SYMBOL_DTYPE) for symbols in column.to_pylist()]


def _expected_counts(
    batches: Batches, model: HiddenMarkovModel, segment_tokens: int
) -> Iterator[list]:
    segments = (
        sequence[start : start + segment_tokens]
        for batch in batches
        for sequence in _decode_sequences(batch["symbols"])
        for start in range(0, len(sequence), segment_tokens)
    )
    counts = model.no_counts()
    while segment_batch := list(
        itertools.islice(segments, 1 + _TOKENS_PER_BATCH // segment_tokens)
    ):
        counts += model.expected_counts(segment_batch)
    entries = np.flatnonzero(counts.any(axis=1))
    yield [entries, *counts[entries].T]


def _log_likelihoods(
    column: pa.Array, model: HiddenMarkovModel, masses: np.ndarray
) -> list:
    """Return each text's log10 probability, excluding the per-token log10(count + 1) terms."""
    sequences = _decode_sequences(column)
    log_masses = np.log10(masses)
    return [
        model.log10_likelihoods(sequences)
        - [log_masses[seq].sum() for seq in sequences]
    ]
