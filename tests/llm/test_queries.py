"""Tests for the named queries and the pipeline, using the supplied corpus and synthetic tables."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayrate.llm import corpus, queries
from stayrate.llm.__main__ import main
from stayrate.llm.corpus import DOCUMENT_COLUMNS, TABLE_SCHEMAS, load, materialize
from stayrate.llm.packing import pack_documents
from stayrate.llm.tokenizing import Tokenizer
from stayrate.sources.tables import get_table_path
from tests.brute_force import auc
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.tables import make_df

JVM_ONLY_QUERIES = [
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.licence_findings,
]
PYTHON_WORKER_QUERIES = [
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    corpus_pipeline.run,
]
BENCHMARK_ITEM = generate_text(50, 25)


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        table = make_df(spark, schema, rows_by_table.get(name, [])).toArrow()
        pq.write_table(table, get_table_path(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(scope="module")
def supplied_texts(spark, small_dir) -> dict[int, str]:
    return dict(load(spark, small_dir, "documents").select("doc_id", "text").collect())


@pytest.mark.parametrize("query", PYTHON_WORKER_QUERIES)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_jvm_only_queries_avoid_python_workers_and_handle_empty_tables(
    spark, tmp_path, monkeypatch, capsys, query
):
    def explain_and_store(df, location, store=corpus.stored):
        df.explain("extended")
        return store(df, location)

    monkeypatch.setattr(corpus, "stored", explain_and_store)
    assert (
        materialize(query(spark, write_tables(spark, tmp_path)), "result").collect()
        == []
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_contamination_flags_exactly_the_documents_containing_an_item(
    spark, small_dir, supplied_texts
):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(row.text) for row in load(spark, small_dir, "benchmark").collect()
    ]
    texts = {doc_id: normalize(text) for doc_id, text in supplied_texts.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(actual.collect()) == expected and any(expected.values())


def test_near_duplicate_groups_match_brute_force(spark, small_dir, supplied_texts):
    expected = brute_force.duplicate_groups(supplied_texts, 3, 85)
    actual = queries.near_duplicate_groups(spark, small_dir)
    assert_rows_equal(
        actual,
        [(doc_id, *group, doc_id == group[1]) for doc_id, group in expected.items()],
    )


def test_repeated_passage_removal_matches_brute_force(spark, small_dir, supplied_texts):
    repeated_spans_per_doc = brute_force.find_repeated_spans(
        list(supplied_texts.values()), 400
    )
    shared_spans_per_doc = brute_force.find_shared_spans(
        list(supplied_texts.items()), 51
    )
    expected = [
        (
            *(
                doc_id,
                len(text.encode()),
                sum(stop - start for start, stop in spans),
                len(spans),
            ),
            hashlib.sha256(b"".join(brute_force.remove_spans(text, spans))).hexdigest(),
            sum(stop - start for start, stop in shared_spans),
        )
        for (doc_id, text), spans, shared_spans in zip(
            supplied_texts.items(), repeated_spans_per_doc, shared_spans_per_doc
        )
    ]
    assert_rows_equal(queries.repeated_passage_removal(spark, small_dir), expected)


def test_shared_passage_below_removal_threshold_is_reported(spark, tmp_path):
    # The synthetic words are short enough that 51 of them stay well below 400 bytes.
    shared_words, truncated_words, repeated_words = (
        [f"{letter}{n}" for n in range(51)] for letter in "abc"
    )
    texts = [" ".join(["before", *shared_words]), "\n".join([*shared_words, "after"])]
    texts += [
        " ".join(truncated_words),
        " ".join(truncated_words[:50]),
        " ".join(repeated_words * 2),
        None,
    ]
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    actual = queries.repeated_passage_removal(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    expected = [
        (doc_id, 0, num_shared)
        for doc_id, num_shared in enumerate([51, 51, 0, 0, 0, 0])
    ]
    assert_rows_equal(actual.select("doc_id", "n_removed", "n_shared_words"), expected)


def test_quality_verdicts_agree_with_unseen_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir).where("not base_failed")
    rows = verdicts_df.join(load(spark, medium_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        is_correct = [row.kept == label for row in rows if row.quality == label]
        assert sum(is_correct) > 0.95 * len(is_correct)


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    rows = scores_df.join(load(spark, medium_dir, "labels"), "doc_id").collect()
    assert auc(("Yes" if row.toxic else "No", row.score) for row in rows) > 0.8
    assert sum(row.predicted == row.toxic for row in rows) > 0.93 * len(rows)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_predictions(spark, medium_dir).where("held_out")
    rows = predictions_df.join(load(spark, medium_dir, "documents"), "doc_id").collect()
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in rows
    ) > 0.98 * len(rows)


def test_cli_writes_complete_result(spark, small_dir, supplied_texts, tmp_path):
    main(["packed_pieces", f"--tables={small_dir}", f"--output={tmp_path}"])
    first_pieces = spark.read.parquet(str(tmp_path)).where("piece = 0")
    assert_rows_equal(first_pieces.select("doc_id"), zip(supplied_texts))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(n, 200) for n in range(4)]
    passage = generate_text(10, 60)
    texts = [
        *clean_texts,
        "1234 5678",
        replace_random_words(clean_texts[0], 1, 1),
        clean_texts[1],
        f"{generate_text(11, 200)} {BENCHMARK_ITEM}",
    ]
    texts += [
        f"{generate_text(12, 100)}<{passage}",
        f"{generate_text(13, 100)}>{passage}",
        passage,
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    packed_df = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, documents=rows, benchmark=[(1, BENCHMARK_ITEM)]),
    )
    expected_texts = [
        *clean_texts,
        *[None] * 4,
        f"{generate_text(12, 100)}<",
        f"{generate_text(13, 100)}>",
    ]
    expected = pack_documents(
        make_documents_df(spark, expected_texts).dropna(subset="text"), Tokenizer.read()
    )
    assert_rows_equal(packed_df, expected.collect())


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 5, 5, 9, 9, None]),
        ("near_dedup", [1, 2, 3, 4, 5, 9]),
        ("suffix_array_dedup", [1, 2, 3, 4, 9, 9]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 9, 9]),
        ("packing", [1, 2, 3, 4, 5, 5, 9, 9, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    data_dir = write_tables(
        spark, tmp_path, benchmark=[(1, BENCHMARK_ITEM), (None, None)]
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_edge_case_documents_df(spark), data_dir
    )
    if name == "packing":
        result = result.where(F.col("piece") == 0)
    else:
        assert result.columns == DOCUMENT_COLUMNS
    assert_rows_equal(
        [row[:1] for row in result.collect() if row.doc_id not in (-7, 8)], zip(kept)
    )
