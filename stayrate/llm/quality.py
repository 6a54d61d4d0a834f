"""Document quality scoring with weak supervision.

Each rule (labelling function) votes good or bad, or abstains. No labels are needed:
expectation-maximisation estimates each rule's vote distribution on good and bad documents from the
agreement between rules (Dawid and Skene, 1979). Documents are filtered on their posterior
probability of being good, so a single incorrect rule cannot reject one.

Text statistics and scores are DataFrame expressions, computed in one pass over the texts. The model
is fitted to corpus-wide counts of vote patterns, of which there are at most ``3 ** len(rules)``.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.columns import with_pushdown_barrier
from stayrate.llm.corpus import materialize, text_or_empty
from stayrate.llm.expressions import bind, total, window_starts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for was on as "
    "der die das und den von zu mit sich des auf ist nicht ein "
    "de la le et les en un du une que est pour qui dans "
    "el y los se del las por con una para"
).split()

BAD, ABSTAIN, GOOD = VOTES = range(3)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes on ``signal``, a SQL expression over the ``compute_text_stats`` columns.

    It votes good inside the ``usual`` range and bad outside the ``tolerated`` range, and abstains
    in between or when the value is null.
    """

    name: str
    signal: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return an expression that evaluates to one of ``VOTES``."""
        value = F.expr(self.signal)
        is_usual = value.between(*self.usual)
        is_tolerated = value.between(*self.tolerated)
        return F.when(is_usual, GOOD).when(~is_tolerated, BAD).otherwise(ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "word_length", "try_divide(word_chars, n_words)", (3, 10), (2.5, 12)
    ),
    LabellingFunction("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    LabellingFunction(
        "letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.8, 1)
    ),
    LabellingFunction(
        "capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.5)
    ),
    LabellingFunction(
        "plain_words", "try_divide(n_plain_words, n_words)", (0.85, 1), (0.6, 1)
    ),
    LabellingFunction(
        "stop_words", "try_divide(n_stop_words, n_words)", (0.1, 0.6), (0.02, 0.75)
    ),
    LabellingFunction(
        "stop_word_variety",
        "n_distinct_stop_words / ln(n_words + 2)",
        (1.2, 99),
        (0.6, 99),
    ),
    LabellingFunction(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.85, 1),
        (0.7, 1),
    ),
    LabellingFunction(
        "repeated_windows", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)
    ),
    LabellingFunction(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """A label model: the prior for good documents and each rule's vote probabilities per class."""

    good_share: float
    on_good: list[list[float]]
    on_bad: list[list[float]]

    @classmethod
    def fit(
        cls,
        pattern_counts: dict[tuple[int, ...], int],
        num_rules: int,
        tolerance: float = 1e-7,
    ) -> "VoteModel":
        """Fit the model by expectation-maximisation on the document count of each vote pattern.

        Posteriors are initialized so that each bad vote halves the probability of being good,
        which also determines which of the two latent classes is the good one.
        """
        posteriors = {
            votes: 0.5 ** votes.count(BAD) for votes in sorted(pattern_counts)
        }
        for _ in range(200):
            model = cls._most_likely(pattern_counts, posteriors, num_rules)
            previous, posteriors = posteriors, {
                votes: model.belief(votes) for votes in posteriors
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < tolerance
                for votes in posteriors
            ):
                break
        return model

    @classmethod
    def _most_likely(
        cls, pattern_counts: dict, posteriors: dict, num_rules: int
    ) -> "VoteModel":
        # Pseudo-counts that assume the rules are mostly correct stabilize the fit on a tiny corpus.
        good_counts = [[0.1, 1.0, 8.9] for _ in range(num_rules)]
        bad_counts = [[5.0, 1.0, 4.0] for _ in range(num_rules)]
        for votes, posterior in posteriors.items():
            for rule, vote in enumerate(votes):
                good_counts[rule][vote] += pattern_counts[votes] * posterior
                bad_counts[rule][vote] += pattern_counts[votes] * (1 - posterior)
        n_good = sum(good_counts[0])
        n_bad = sum(bad_counts[0])
        return cls(
            n_good / (n_good + n_bad),
            [[count / n_good for count in counts] for counts in good_counts],
            [[count / n_bad for count in counts] for counts in bad_counts],
        )

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        prior = self.good_share
        return [
            (prior * good[GOOD] + (1 - prior) * bad[BAD])
            / (1 - prior * good[ABSTAIN] - (1 - prior) * bad[ABSTAIN])
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def belief(self, votes: tuple[int, ...]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        ratios = (
            bad[v] / good[v] for good, bad, v in zip(self.on_good, self.on_bad, votes)
        )
        return 1 / (
            1 + math.prod(ratios, start=(1 - self.good_share) / self.good_share)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the same probability as ``belief``, as a column expression."""
        odds_against = F.lit((1 - self.good_share) / self.good_share)
        for rule, (good, bad) in enumerate(zip(self.on_good, self.on_bad)):
            odds_against *= F.lit([bad[vote] / good[vote] for vote in VOTES])[
                votes[rule]
            ]
        return 1 / (1 + odds_against)


def assess_quality(
    docs: DataFrame,
    rules: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    min_probability: float = 0.5,
) -> tuple[DataFrame, VoteModel]:
    """Score document quality and return the scored DataFrame and the fitted model.

    Adds ``votes``, ``quality_probability`` and ``kept`` to the ``compute_text_stats`` columns. A
    row is kept if it is not ``base_failed`` and its probability is at least ``min_probability``.
    All rules abstain on texts under ``MIN_WORDS``, which are too short for meaningful ratios.
    """
    votes = [
        F.when(F.col("n_words") >= MIN_WORDS, r.vote()).otherwise(ABSTAIN)
        for r in rules
    ]
    with_votes = materialize(compute_text_stats(docs), "quality-signals").withColumn(
        "votes", F.array(*votes)
    )
    pattern_counts = Counter(
        {tuple(votes): n for votes, n in with_votes.groupBy("votes").count().collect()}
    )
    del pattern_counts[(ABSTAIN,) * len(rules)]
    model = VoteModel.fit(pattern_counts, len(rules))

    scored = with_votes.withColumn(
        "quality_probability", model.posterior(F.col("votes"))
    )
    is_kept = ~F.col("base_failed") & (F.col("quality_probability") >= min_probability)
    return scored.withColumn("kept", is_kept), model


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules, plus ``base_failed`` (too short or too repetitive).

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a ``REPEAT_WINDOW``-word window that
    occurs more than once. A null text is treated as empty, and long texts are not truncated. Each
    row is processed independently, including duplicate rows and rows with a null id.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    tokenized = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .select("*", with_pushdown_barrier(parts).alias("parts"))
        .select("doc_id", "text", "parts.*")
        .withColumn("stop_words", F.filter(words, lambda word: word.isin(STOP_WORDS)))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_plain_words": F.regexp_count(
            text, F.lit(r"(?<!\S)[\p{L}'-]++[.,;:!?]?(?!\S)")
        ),
        "n_stop_words": F.size("stop_words"),
        "n_distinct_stop_words": F.size(F.array_distinct("stop_words")),
        "n_distinct_words": F.size(F.array_distinct(words)),
    }
    stats = tokenized.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting.

    Most texts have no duplicate windows, so a cheap hash check runs first to skip the sort.
    """
    starts = window_starts(words, REPEAT_WINDOW)

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def window_struct(start: Column) -> Column:
        return F.struct(
            F.array_join(window(start), " ").alias("words"), start.alias("start")
        )

    def repeated_starts(windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        window_size = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                positions,
                lambda start, i: F.least(F.get(positions, i + 1) - start, window_size),
            )
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    exact_count = bind(
        bind(F.sort_array(F.transform(starts, window_struct)), repeated_starts),
        count_covered,
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(starts), exact_count
    ).otherwise(0)
