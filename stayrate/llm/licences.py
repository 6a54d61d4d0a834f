"""Licence notice detection with a paragraph-level classifier.

A multinomial logistic regression on sparse word unigrams and bigrams labels each paragraph with a
licence family or ``unknown``. Positive examples are the templates, both standalone and appended to
corpus paragraphs; negatives are hard negative examples and ordinary corpus paragraphs. A temperature
and a logit shift for the unknown class are then calibrated on held-out examples. A prediction is
confirmed only if the paragraph also contains most of the n-grams of one of that family's templates.

The fitted model is embedded as literals in DataFrame expressions, so a scan needs no shuffle.
"""

import itertools
import zlib
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.columns import with_pushdown_barrier
from stayrate.llm import licence_templates
from stayrate.llm.corpus import bounded_sample, materialize, text_or_empty
from stayrate.llm.expressions import bind, nested_literal, normalized_words, total

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_CONTAINMENT = 0.8

# A paragraph ends at a blank line, or at a line break that follows the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?][ \r]\n)|[ \t\r]*\n)"
_NUM_VARIANTS = 12
_HELD_OUT_VARIANTS = 3
_NUM_BUCKETS = 256
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4)
_UNKNOWN_SHIFTS = (-2.0, -1.0, 0.0, 1.0, 2.0)


def split_paragraphs(text: Column) -> Column:
    """Split a text into paragraphs, keeping hard-wrapped lines together."""
    return F.split(text, _PARAGRAPH_BREAK)


def _tokenize(paragraph: Column) -> Column:
    return normalized_words(
        F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    )


def _ngrams(words: Column, known_words: list[str] | None = None) -> Column:
    """Return the distinct unigrams and bigrams, using only ``known_words`` if given."""

    def with_bigrams(words: Column) -> Column:
        def bigram(word: Column, i: Column) -> Column:
            return F.when(
                word.isNotNull(), F.concat(word, F.lit(" "), F.get(words, i + 1))
            )

        return F.array_distinct(
            F.array_compact(F.concat(words, F.transform(words, bigram)))
        )

    if known_words is not None:
        words = F.transform(words, lambda word: F.when(word.isin(known_words), word))
    return bind(words, with_bigrams)


def _max_containment(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams that appear in ``ngrams``."""
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
    )


@dataclass(frozen=True)
class LicenceClassifier:
    """A fitted classifier: templates, weights and intercepts for ``families`` (unknown first)."""

    families: list[str]
    templates: list[list[list[str]]]
    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: dict[str, list[str]] | None = None,
        background_documents: int = 1_000,
    ) -> "LicenceClassifier":
        """Train on the templates and on one paragraph per document from a bounded sample."""
        family_texts = {UNKNOWN: licence_templates.negative_examples()}
        family_texts |= templates or licence_templates.templates()
        labelled = _create_labelled_texts(
            docs.sparkSession, list(family_texts.values())
        )
        template_ngrams = [[] for _ in family_texts]
        for label, ngrams in labelled.select(
            "label", _ngrams(F.col("words"))
        ).collect():
            template_ngrams[label].append(ngrams)
        vocabulary = sorted(
            {
                gram
                for family in template_ngrams
                for template in family
                for gram in template
            }
        )

        background = _sample_background(
            docs, background_documents, sum(template_ngrams[1:], [])
        )
        examples = materialize(
            _build_examples(labelled, background, background_documents),
            "licence-examples",
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features"
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=60
        )
        model = estimator.fit(vectorizer.transform(examples.filter("not held_out")))
        weights = dict(
            zip(vocabulary, model.coefficientMatrix.toArray().T.round(4).tolist())
        )
        classifier = cls(
            list(family_texts), template_ngrams, weights, model.interceptVector.tolist()
        )
        return classifier._calibrated(examples.filter("held_out"))

    def _calibrated(self, examples: DataFrame) -> "LicenceClassifier":
        """Return a copy with the temperature and shift that minimize log loss on ``examples``."""
        setting = F.col("setting")
        grid = list(itertools.product(_TEMPERATURES, _UNKNOWN_SHIFTS))
        probabilities = _softmax(F.col("logits"), setting[0], setting[1])
        temperature, shift = (
            examples.select(
                "label",
                with_pushdown_barrier(self._logits(F.col("ngrams"))).alias("logits"),
            )
            .withColumn(
                "setting", F.explode(nested_literal(grid, "array<array<double>>"))
            )
            .groupBy("setting")
            .agg(F.sum(-F.log(probabilities[F.col("label")] + 1e-12)).alias("loss"))
            .orderBy(F.round("loss", 6), "setting")
            .first()["setting"]
        )
        return replace(self, temperature=temperature, unknown_shift=shift)

    def _logits(self, ngrams: Column) -> Column:
        # Spark map lookups are linear scans, so hash the weights into many small maps.
        buckets = [{} for _ in range(_NUM_BUCKETS)]
        for gram, weights in self.weights.items():
            buckets[zlib.crc32(gram.encode()) % _NUM_BUCKETS][gram] = weights
        lookup = nested_literal(buckets, "array<map<string, array<double>>>")
        ngram_weights = F.transform(
            ngrams, lambda g: F.try_element_at(lookup[F.crc32(g) % _NUM_BUCKETS], g)
        )
        return F.aggregate(
            F.array_compact(ngram_weights),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
        )

    def classify(self, paragraph: Column) -> Column:
        """Return a paragraph's predicted ``family`` with its ``probability`` and ``containment``."""
        known_words = [gram for gram in self.weights if " " not in gram]
        templates = nested_literal(self.templates, "array<array<array<string>>>")

        def predict(ngrams: Column) -> Column:
            def top_prediction(probabilities: Column) -> Column:
                label = (
                    F.array_position(probabilities, F.array_max(probabilities)) - 1
                ).cast("int")
                return F.struct(
                    F.lit(self.families)[label].alias("family"),
                    F.array_max(probabilities).alias("probability"),
                    F.when(label > 0, _max_containment(ngrams, templates[label])).alias(
                        "containment"
                    ),
                )

            calibration = F.lit(self.temperature), F.lit(self.unknown_shift)
            return bind(_softmax(self._logits(ngrams), *calibration), top_prediction)

        return bind(_ngrams(_tokenize(paragraph), known_words), predict)

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = MIN_PROBABILITY,
        min_containment: float = MIN_CONTAINMENT,
    ) -> DataFrame:
        """Classify every paragraph of every row.

        ``notices`` lists the confirmed paragraphs with their zero-based index. ``licence``,
        ``probability`` and ``containment`` come from the notice with the highest containment, with
        ties broken by highest probability and then by last position. ``licence`` is ``unknown`` if
        there are no notices. ``n_unconfirmed`` counts the paragraphs that were assigned a family
        but not confirmed, for review.

        A null or empty text has no notices, and long texts are not truncated. Each row is
        classified independently, including duplicate rows and rows with a null id.
        """

        def classify_with_index(paragraph: Column, index: Column) -> Column:
            return bind(
                self.classify(paragraph),
                lambda prediction: F.struct(
                    *[
                        prediction[name].alias(name)
                        for name in ("containment", "probability")
                    ],
                    index.alias("paragraph"),
                    prediction["family"].alias("family"),
                ),
            )

        def is_confirmed(prediction: Column) -> Column:
            is_likely = prediction["probability"] >= min_probability
            return is_likely & (prediction["containment"] >= min_containment)

        predictions = F.transform(
            split_paragraphs(text_or_empty()), classify_with_index
        )
        candidates = F.filter(
            predictions, lambda prediction: prediction["family"] != UNKNOWN
        )
        best = F.array_max("notices")
        return (
            docs.select("doc_id", with_pushdown_barrier(candidates).alias("predicted"))
            .withColumn("notices", F.filter("predicted", is_confirmed))
            .select(
                "doc_id",
                F.coalesce(best["family"], F.lit(UNKNOWN)).alias("licence"),
                best["probability"].alias("probability"),
                best["containment"].alias("containment"),
                (F.size("predicted") - F.size("notices")).alias("n_unconfirmed"),
                "notices",
            )
        )


def _softmax(logits: Column, temperature: Column, unknown_shift: Column) -> Column:
    def stable_exp(values: Column) -> Column:
        return bind(
            F.array_max(values),
            lambda maximum: F.transform(values, lambda v: F.exp(v - maximum)),
        )

    def normalize(values: Column) -> Column:
        return bind(
            total(values),
            lambda denominator: F.transform(values, lambda v: v / denominator),
        )

    scaled = F.transform(
        logits,
        lambda logit, i: logit / temperature
        + F.when(i == 0, unknown_shift).otherwise(0),
    )
    return bind(bind(scaled, stable_exp), normalize)


def _create_labelled_texts(
    spark: SparkSession, texts_by_label: list[list[str]]
) -> DataFrame:
    """Return ``label`` and ``words`` for each text, where the label is the outer list index."""
    by_label = F.posexplode(
        nested_literal(texts_by_label, "array<array<string>>")
    ).alias("label", "texts")
    texts = (
        spark.range(1, numPartitions=1)
        .select(by_label)
        .withColumn("text", F.explode("texts"))
    )
    return texts.select(
        "label", with_pushdown_barrier(_tokenize(F.col("text"))).alias("words")
    )


def _sample_background(
    docs: DataFrame, limit: int, templates: list[list[str]]
) -> DataFrame:
    """Tokenize one paragraph per sampled document as ``context``, excluding likely notices."""
    texts = bounded_sample(docs.select(text_or_empty().alias("text")), limit).distinct()
    paragraph = bind(
        split_paragraphs(F.col("text")),
        lambda parts: parts[F.pmod(F.hash("text"), F.size(parts))],
    )
    template_ngrams = nested_literal(templates, "array<array<string>>")
    containment = bind(
        _ngrams(F.col("context")),
        lambda ngrams: _max_containment(ngrams, template_ngrams),
    )
    contexts = texts.select(
        with_pushdown_barrier(_tokenize(paragraph)).alias("context")
    )
    return materialize(contexts.filter(containment < 0.5), "licence-background")


def _build_examples(
    labelled: DataFrame, background: DataFrame, limit: int
) -> DataFrame:
    """Return ``label``, ``ngrams`` and ``held_out`` for background text and template variants.

    The first variant is the unmodified template. The others drop about one word in twelve, and
    odd-numbered variants are prefixed with a background paragraph.
    """
    variant = F.col("variant")
    num_slots = max(1, limit // 4)
    retained_words = F.filter(
        "words", lambda _, i: (variant == 0) | (F.hash("words", variant, i) % 12 != 0)
    )
    slot = F.when(variant % 2 == 1, F.pmod(F.hash("words", variant), F.lit(num_slots)))
    contexts = background.groupBy(
        F.pmod(F.hash("context"), F.lit(num_slots)).alias("slot")
    ).agg(F.min("context").alias("context"))
    augmented = (
        labelled.withColumn(
            "variant", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1)))
        )
        .withColumn("slot", slot)
        .join(contexts, "slot", "left")
        .select(
            "label",
            F.concat(F.coalesce("context", F.array()), retained_words).alias("words"),
            (variant >= _NUM_VARIANTS - _HELD_OUT_VARIANTS).alias("held_out"),
        )
    )
    held_out = F.pmod(F.xxhash64("context"), F.lit(_NUM_VARIANTS)) < _HELD_OUT_VARIANTS
    negatives = background.select(F.lit(0), "context", held_out)
    # Sort these few thousand rows in a single partition so training is reproducible on any cluster.
    examples = (
        augmented.union(negatives)
        .withColumn("ngrams", _ngrams(F.col("words")))
        .drop("words")
    )
    return examples.repartition(1).sortWithinPartitions(*examples.columns)
