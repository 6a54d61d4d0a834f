"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last return only the columns of ``documents``. Nulls in ``lang``, ``source`` and ``n_chars`` pass
through, texts are never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.llm.corpus import DOCUMENT_COLUMNS, load, materialize
from stayrate.llm.decontamination import drop_contaminated
from stayrate.llm.language_id import LanguageIdentifier
from stayrate.llm.near_duplicates import drop_near_duplicates
from stayrate.llm.packing import pack_documents
from stayrate.llm.repeated_passages import remove_repeats
from stayrate.llm.tokenizing import Tokenizer

# About 50 tokens: longer than stock phrases and menu lines, shorter than a copied paragraph.
MIN_REPEAT_BYTES = 200


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unidentified language, including null texts and those with no letters.

    The identifier is trained on the documents' own labels; with no labels, every row is dropped.
    Duplicate rows and rows with a null id get no special handling.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on five-word shingles), keeping each group's lowest id.

    Drops rows with a null id and deduplicates by id. Null and blank texts never match.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least ``MIN_REPEAT_BYTES`` and recompute ``n_chars``.

    Drops documents reduced to whitespace and rows with a null id. Duplicate rows count as repeats
    of each other. Documents with nothing to remove, including null texts, pass through unchanged.
    """
    is_unchanged = F.size("spans") == 0
    updated_document = (
        F.col("document")
        .withField("text", F.col("kept_text"))
        .withField("n_chars", F.length("kept_text").cast("long"))
    )
    return (
        remove_repeats(docs.select(DOCUMENT_COLUMNS), MIN_REPEAT_BYTES)
        .filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
        .select(
            F.inline(
                F.array(
                    F.when(is_unchanged, F.col("document")).otherwise(updated_document)
                )
            )
        )
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Rows with a null id are dropped, and a match drops every row with the same id. Null and empty
    texts are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's chunks into 2,048-token sequences, treating null text as empty."""
    return pack_documents(docs, Tokenizer.read())


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
