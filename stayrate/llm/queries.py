"""Named queries that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.llm import quality
from stayrate.llm.corpus import DOCUMENT_KEY, load, text_hash
from stayrate.llm.decontamination import detect_contamination
from stayrate.llm.language_id import LanguageIdentifier
from stayrate.llm.language_model import score_documents
from stayrate.llm.licences import LicenceClassifier
from stayrate.llm.minhash import MinHashScheme
from stayrate.llm.near_duplicates import find_duplicate_groups
from stayrate.llm.packing import pack_documents
from stayrate.llm.repeated_passages import remove_repeats, find_shared_passages
from stayrate.llm.tokenizing import Tokenizer
from stayrate.llm.toxicity import ToxicityModel


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to ``fold`` out of ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote a benchmark item and report the closest matching item."""
    return detect_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    scheme = MinHashScheme(shingle_words=3, similarity=0.85)
    return find_duplicate_groups(load(spark, data_dir, "documents"), scheme).drop(
        "version"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes; return per-document stats and a digest of the rest.

    A copied paragraph is often below that threshold, so ``n_shared_words`` counts the words,
    removed or not, in passages of more than 50 words that also occur in another document.
    """
    docs = load(spark, data_dir, "documents")
    docs = docs.select("doc_id", text_hash().alias("version"), "text")
    text_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    total_span_length = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    removal_stats = remove_repeats(docs, min_bytes=400).select(
        "document.doc_id",
        "document.version",
        text_bytes.alias("n_bytes"),
        total_span_length.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    shared_passages = find_shared_passages(docs, min_words=51)
    shared_passages = shared_passages.select(
        *DOCUMENT_KEY, total_span_length.alias("n_shared_words")
    )
    return (
        removal_stats.join(shared_passages, DOCUMENT_KEY, "left")
        .fillna({"n_shared_words": 0})
        .drop("version")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality probability and filter decision."""
    assessed_docs, _ = quality.assess_quality(load(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(load(spark, data_dir, "documents"), Tokenizer.read())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on 6 of 7 folds."""
    return score_documents(load(spark, data_dir, "documents"), held_out=in_fold(2, 7))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 4 of 5 folds of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries built from 3 of 4 folds."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, if any, and all licence families it mentions."""
    docs = load(spark, data_dir, "documents")
    families = F.array_join(F.sort_array(F.array_distinct("notices.family")), ",")
    findings = LicenceClassifier.fit(docs).scan(docs)
    return findings.withColumns(
        {"n_notices": F.size("notices"), "families": families}
    ).drop("notices")
