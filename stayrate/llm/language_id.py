"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of sample text. A document is compressed with
every dictionary, and the language with the smallest output is predicted. Text is first lowercased
and stripped of digits and punctuation, which carry little information about the language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayrate.llm.corpus import is_sample_candidate, valid_utf8_text
from stayrate.llm.tasks import make_text_udf

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress long texts in chunks, or matches against their own earlier content would dominate.
_PART_BYTES = 8_192
# zstd stores barely compressible blocks raw. Padding keeps that from hiding a short text's matches.
_PADDING = bytes(40)
_COMPRESSION_LEVEL = 6
_SEPARATOR_PATTERN = r"[^\pL\pM ][^\pL\pM]*| [^\pL\pM]+"
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier backed by one raw-content zstandard dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_excerpts: int = 512,
        excerpt_chars: int = 512,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Build dictionaries from rows with a non-null ``lang`` and at least one letter of text.

        For each of the ``max_languages`` most frequent labels, sample up to ``max_excerpts``
        deduplicated excerpts of ``excerpt_chars`` characters from anywhere in its texts. Together,
        these three parameters bound the model size.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), valid_utf8_text().alias("text")
        )
        labelled = labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        n_excerpts = F.ceil(F.length("text") / excerpt_chars)
        lang_counts = labelled.groupBy("lang").agg(
            F.sum(n_excerpts).alias("population")
        )
        lang_counts = lang_counts.orderBy(F.desc("population"), "lang").limit(
            max_languages
        )

        sample_hash = F.xxhash64("version", "part")
        excerpt = F.substring("text", F.col("part") * excerpt_chars + 1, excerpt_chars)
        sampled = (
            labelled.join(F.broadcast(lang_counts), "lang")
            .withColumn("version", F.xxhash64("text"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), n_excerpts - 1)))
            .filter(is_sample_candidate(sample_hash, F.col("population"), max_excerpts))
            .groupBy("lang", excerpt.alias("excerpt"))
            .agg(F.min(sample_hash).alias("draw"))
            .withColumn(
                "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .filter(F.col("rank") <= max_excerpts)
        )
        sorted_excerpts = F.sort_array(F.collect_list(F.struct("rank", "excerpt")))[
            "excerpt"
        ]
        samples = dict(
            sampled.groupBy("lang").agg(F.array_join(sorted_excerpts, " ")).collect()
        )
        return cls(
            {
                lang: _normalize_texts(pa.array([samples[lang]]))[0]
                for lang in sorted(samples)
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row.

        The score is the margin: the fraction of bytes the best dictionary saves over the runner-up.
        Compression without a dictionary also counts as a runner-up, which catches unknown scripts.
        Rows below ``min_margin`` are ``rejected`` but still report their best language. Ties are
        broken alphabetically.

        Null texts and texts without letters are labelled ``und`` and rejected, as are all texts if
        the model has no languages. Texts are not truncated. Duplicate rows and null IDs get no
        special handling.
        """
        prediction = self.verdict(docs.sparkSession, min_margin)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out the rows that ``identify`` rejects, preserving all input columns."""
        return docs.filter(~self.verdict(docs.sparkSession, min_margin)["rejected"])

    def verdict(self, spark: SparkSession, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for the ``text`` column."""
        classify_udf = make_text_udf(
            spark, lambda texts: self._classify(texts, min_margin), _PREDICTION_SCHEMA
        )
        return classify_udf(valid_utf8_text())

    def _classify(self, texts: pa.Array, min_margin: float) -> list:
        if not self.dictionaries:
            return [
                [UNDETERMINED] * len(texts),
                [0.0] * len(texts),
                [True] * len(texts),
            ]
        normalized = _normalize_texts(texts)
        sizes = np.array(
            [
                _compressed_sizes(normalized, content)
                for content in [*self.dictionaries.values(), b""]
            ]
        )
        best_idx = sizes[:-1].argmin(axis=0)
        runner_up_size = np.where(
            np.arange(len(sizes))[:, None] == best_idx, np.inf, sizes
        ).min(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        margin = (
            np.maximum(1 - sizes[:-1].min(axis=0) / np.maximum(runner_up_size, 1), 0)
            * has_letter
        )
        labels = np.array([*self.dictionaries, UNDETERMINED], object)
        return [
            labels[np.where(has_letter, best_idx, -1)],
            margin,
            ~has_letter | (margin < min_margin),
        ]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse runs of non-letters into a single space."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SEPARATOR_PATTERN, " "
    )
    return normalized.cast(pa.large_binary()).to_pylist()


def _compressed_sizes(texts: list[bytes], dict_content: bytes) -> list[int]:
    """Return the compressed size of each text, excluding the fixed frame overhead."""
    dictionary = None
    if dict_content:
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )

    def compressed_size(chunk: bytes) -> int:
        return len(compressor.compress(b" %b %b" % (chunk, _PADDING)))

    overhead = compressed_size(b"")
    return [
        sum(
            compressed_size(text[i : i + _PART_BYTES]) - overhead
            for i in range(0, len(text), _PART_BYTES)
        )
        for text in texts
    ]
