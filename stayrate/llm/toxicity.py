"""A toxicity classifier trained to be insensitive to identity terms.

The model is a logistic regression on binary word and word-stem features. Abusive text often
mentions an identity group, so an unconstrained fit learns to flag the identity terms themselves.
Each labelled sentence that mentions a group is therefore paired with copies that mention another,
and the loss penalizes the squared logit difference within each pair (counterfactual logit pairing;
Garg et al., 2019).
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.llm.corpus import bounded_sample, materialize, valid_utf8_text
from stayrate.llm.tasks import (
    Batches,
    slice_by_bytes,
    map_batches,
    map_rows,
    dictionary_encode_words,
    make_text_udf,
)

STEM_LENGTHS = (3, 4, 5, 6)

# Identity terms by category. Counterfactuals replace a term with each other term in its tuple.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "african", "european"),
    ("american", "mexican", "chinese", "indian", "nigerian", "canadian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training samples at most ``max_examples`` labelled documents and selects at most
    ``max_features`` features whose association with the label has a G statistic of at least
    ``min_evidence``. Together, the two limits bound the size of the solver's feature matrix. In a
    large vocabulary some words reach ``chance_evidence`` by chance, so the ridge penalty rises
    steeply below that value.
    """

    max_examples: int = 20_000
    max_features: int = 1_024
    min_evidence: float = 6.63
    chance_evidence: float = 14.0
    counterfactual_penalty: float = 1.0
    steps: int = 600
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression. Each feature is a word, or a stem followed by ``-``."""

    features: list[str]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Null ids and labels are ignored, and rows are deduplicated. With no examples, every text
        scores below 0.5. With examples of only one class, every text is assigned that class.
        """
        valid_labels = labels.filter(
            F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        label_sample = bounded_sample(
            valid_labels.select("doc_id", "toxic"), config.max_examples
        )
        texts = docs.select("doc_id", valid_utf8_text().alias("text"))
        examples = materialize(
            texts.join(F.broadcast(label_sample), "doc_id").distinct(), "labelled-texts"
        )

        g_statistics = _select_features(examples, config)
        features = list(g_statistics)
        featurize = partial(_feature_lists, features=features)
        feature_udf = make_text_udf(docs.sparkSession, featurize, "at array<int>")
        matrix = examples.select(
            "doc_id", "toxic", feature_udf("text")["at"].alias("at")
        ).toArrow()
        matrix = matrix.sort_by("doc_id").combine_chunks()
        moments = _counterfactual_moments(examples, features, config.identity_terms)
        ridge_penalties = (
            config.chance_evidence / np.array(list(g_statistics.values()))
        ) ** 3
        penalty = config.counterfactual_penalty * moments + np.diag(ridge_penalties)
        return cls(features, *_fit_logistic_regression(matrix, penalty, config.steps))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per row, including duplicates and null ids.

        Texts are not truncated. A null or empty text has no features, so it gets the minimum score.
        """
        score_udf = make_text_udf(
            docs.sparkSession, self._probabilities, "score double"
        )
        return docs.select(
            "doc_id", score_udf(valid_utf8_text())["score"].alias("score")
        )

    def _probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        row_ids, feature_ids = _match_features(texts, self.features)
        return [
            _sigmoid(
                self.intercept
                + np.bincount(row_ids, self.weights[feature_ids], len(texts))
            )
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's row index and word id, and the features of the distinct words.

    The features are one array of whole words followed by one array per stem length.
    """
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    row_ids, word_ids, words = dictionary_encode_words(tokens)
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "-", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return row_ids, word_ids, [words, *stems]


def _distinct_pairs(
    row_ids: np.ndarray, feature_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, feature) index pairs, dropping negative (unmatched) feature indices."""
    pairs = np.sort((row_ids * width + feature_ids)[feature_ids >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], width)


def _match_features(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and feature indices for the ``features`` found in each text, sorted by row."""
    row_ids, word_ids, feature_arrays = _word_features(texts)
    vocab = pa.array(features, pa.string())
    feature_ids = np.stack(
        [pc.index_in(arr, vocab).fill_null(-1).to_numpy() for arr in feature_arrays],
        axis=1,
    )
    has_match = (feature_ids >= 0).any(axis=1)[word_ids]
    return _distinct_pairs(
        row_ids[has_match, None], feature_ids[word_ids[has_match]], len(features) + 1
    )


def _feature_lists(texts: pa.Array, features: list[str]) -> list[pa.Array]:
    row_ids, feature_ids = _match_features(texts, features)
    offsets = row_ids.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, feature_ids)]


def _feature_counts(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            row_ids, word_ids, feature_arrays = _word_features(batch["text"][row_slice])
            labels = batch["toxic"][row_slice].to_numpy()
            for encoded in map(pc.dictionary_encode, feature_arrays):
                vocab_size = len(encoded.dictionary)
                token_feature_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
                doc_rows, feature_ids = _distinct_pairs(
                    row_ids, token_feature_ids, vocab_size + 1
                )
                toxic_counts = np.bincount(feature_ids, labels[doc_rows], vocab_size)
                yield [
                    encoded.dictionary,
                    np.bincount(feature_ids, minlength=vocab_size),
                    toxic_counts,
                ]


def _select_features(examples: DataFrame, config: TrainingConfig) -> dict[str, float]:
    """Return the features most associated with toxicity and their G (likelihood-ratio) statistics."""
    total_docs, total_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if total_toxic in (0, total_docs):
        return {}

    def log_likelihood(successes: Column, trials: Column) -> Column:
        terms = (
            n * F.log(F.try_divide(n, trials)) for n in (successes, trials - successes)
        )
        return sum(F.ifnull(term, F.lit(0.0)) for term in terms)

    doc_count = F.col("holders")
    toxic_count = F.col("hits")
    g_statistic = 2 * (
        log_likelihood(toxic_count, doc_count)
        + log_likelihood(total_toxic - toxic_count, total_docs - doc_count)
        - log_likelihood(F.lit(total_toxic), F.lit(total_docs))
    )
    top_features = (
        map_batches(
            examples, _feature_counts, "feature string, holders long, hits double"
        )
        .groupBy("feature")
        .agg(F.sum(doc_count).alias("holders"), F.sum(toxic_count).alias("hits"))
        .filter(
            (toxic_count * total_docs > doc_count * total_toxic)
            & (g_statistic >= config.min_evidence)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
    )
    return dict(top_features.select("feature", g_statistic).collect())


def generate_counterfactuals(
    text: str, identity_terms: tuple[tuple[str, ...], ...]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (sentence, counterfactual) pair for each identity term substitution."""
    substitutes = {term: group for group in identity_terms for term in group}
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        tokens = re.split(r"([\W_]+)", sentence)
        for term in sorted(substitutes.keys() & tokens):
            for substitute in substitutes[term]:
                if substitute != term:
                    yield sentence, "".join(
                        substitute if token == term else token for token in tokens
                    )


def _counterfactual_moments(
    examples: DataFrame,
    features: list[str],
    identity_terms: tuple[tuple[str, ...], ...],
) -> np.ndarray:
    """Compute the matrix M such that w'Mw is the sum of squared logit differences over all pairs."""

    def sum_outer_products(rows: Iterator[dict]) -> Iterator[tuple]:
        sums = Counter()
        for row in rows:
            pairs = generate_counterfactuals(row["text"], identity_terms)
            while batch := [text for _, pair in zip(range(32), pairs) for text in pair]:
                feature_sets = map(
                    set, _feature_lists(pa.array(batch), features)[0].to_pylist()
                )
                for before, after in zip(feature_sets, feature_sets):
                    delta = dict.fromkeys(before - after, 1) | dict.fromkeys(
                        after - before, -1
                    )
                    sums.update(
                        {(i, j): delta[i] * delta[j] for i in delta for j in delta}
                    )
        return ((i, j, value) for (i, j), value in sums.items())

    entries = map_rows(
        examples.select("text"), sum_outer_products, "i int, j int, value long"
    )
    matrix = np.zeros((len(features), len(features)))
    for i, j, value in entries.groupBy("i", "j").sum("value").collect():
        matrix[i, j] = value
    return matrix


def _fit_logistic_regression(
    matrix: pa.Table, penalty: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Fit weights w and an intercept to minimize log loss plus w'Pw, using Adam with linear decay.

    Weights are constrained to be non-negative, so adding benign text can never lower a score.
    """
    labels = matrix["toxic"].to_numpy()
    row_ids = pc.list_parent_indices(matrix["at"]).to_numpy()
    feature_ids = pc.list_flatten(matrix["at"]).to_numpy()
    prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
    params = np.append(np.zeros(len(penalty)), np.log(prior_odds))
    weights = params[:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1 if len(weights) else 0):
        errors = (
            _sigmoid(
                params[-1] + np.bincount(row_ids, weights[feature_ids], len(labels))
            )
            - labels
        )
        weight_gradient = np.bincount(
            feature_ids, errors[row_ids], len(weights)
        ) + 2 * (penalty @ weights)
        gradient = np.append(weight_gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        lr = 0.2 * (1 - step / steps)
        params -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])
