"""Tests for the toxicity, language and licence classifiers, using synthetic text."""

import itertools

import pytest
from pyspark.sql import functions as F

from stayrate.llm.language_id import LanguageIdentifier
from stayrate.llm.licences import LicenceClassifier
from stayrate.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.tables import make_df


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def test_counterfactuals_swap_only_whole_identity_terms():
    pairs = generate_counterfactuals(
        "A Woman, one woman. The manager left!", IDENTITY_TERMS
    )
    swapped = [f"a {term}, one {term}" for term in ("man", "girl", "boy")]
    assert list(pairs) == [("a woman, one woman", sentence) for sentence in swapped]


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(spark):
    # Every synthetic toxic text mentions one of two identity groups; the non-toxic texts never do.
    insults = ["idiot", "moron", "loser", "clown", "fool", "creep"]
    cases = itertools.product(["gay", "muslim"], insults, range(6))
    toxic_texts = [
        f"{generate_text(n, 8)}. That {identity} {insult}."
        for n, (identity, insult, _) in enumerate(cases)
    ]
    docs = make_documents_df(
        spark,
        toxic_texts + [f"{generate_text(500 + n, 8)}. That one." for n in range(200)],
    )
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(docs.count())]
    )
    test_df = make_documents_df(
        spark, ["My friend is gay.", "A Muslim feast.", f"{LONG_TEXT} IDIOT!!"]
    )

    def fit_and_predict(penalty: float) -> list[bool]:
        model = ToxicityModel.fit(
            docs, labels_df, TrainingConfig(counterfactual_penalty=penalty)
        )
        return [row.score >= 0.5 for row in sorted(model.score(test_df).collect())]

    assert fit_and_predict(penalty=0)[:2] == [True, True]
    assert fit_and_predict(penalty=1) == [False, False, True]


@pytest.mark.parametrize(
    "marks", [[(5, 1), (5, 1), (1, 0), (4, 0), (9, None), (None, 1)], [(2, 1)]]
)
def test_toxicity_model_handles_edge_case_rows(spark, marks):
    docs = make_edge_case_documents_df(spark)
    model = ToxicityModel.fit(
        docs, labels(spark, marks), TrainingConfig(min_evidence=1)
    )
    rows = model.score(docs).collect()
    assert_rows_equal([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    assert 0 < dict(rows)[1] == dict(rows)[2] == min(row.score for row in rows) < 1


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    english_df, german_df = (
        make_documents_df(spark, [generate_text(n, 200, lang) for n in range(30)], lang)
        for lang in ("en", "de")
    )
    return LanguageIdentifier.fit(english_df.union(german_df))


def test_language_is_predicted_from_full_text(spark, identifier):
    texts = [
        generate_text(100, 12),
        generate_text(101, 40, "de").upper(),
        generate_text(102, 400, "de") + LONG_TEXT,
    ]
    actual = identifier.identify(make_documents_df(spark, texts)).drop("score")
    assert_rows_equal(actual, [(0, "en", False), (1, "de", False), (2, "en", False)])


def test_low_margin_predictions_are_rejected(spark, identifier):
    unknown_lang_text = (
        "это предложение написано на языке которого нет ни в одном из словарей"
    )
    rows = sorted(
        identifier.identify(
            make_documents_df(spark, [unknown_lang_text, "12 + 3 = ?"])
        ).collect()
    )
    assert [(row.lang_pred == "und", row.rejected) for row in rows] == [
        (False, True),
        (True, True),
    ]

    tied_identifier = LanguageIdentifier(
        dict.fromkeys(["a", "b"], identifier.dictionaries["en"])
    )
    assert_rows_equal(
        tied_identifier.identify(make_documents_df(spark, [generate_text(1, 50)])),
        [(0, "a", 0.0, True)],
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [generate_text(n, 300) for n in range(50)])
    first, second = (
        LanguageIdentifier.fit(df, 5, 100) for df in (docs, docs.coalesce(1))
    )
    assert first == second and 300 < len(first.dictionaries["en"]) <= 505


def test_language_identifier_handles_edge_case_rows(spark, identifier):
    docs = make_edge_case_documents_df(spark)
    assert list(LanguageIdentifier.fit(docs).dictionaries) == ["de", "en"]
    actual = identifier.identify(docs).filter("doc_id is null or doc_id not in (-7, 8)")
    doc_ids_by_lang = {"und": (1, 2, 3, None), "en": (4, 5, 5, None), "de": (9, 9)}
    expected = [
        (doc_id, lang) for lang in doc_ids_by_lang for doc_id in doc_ids_by_lang[lang]
    ]
    assert_rows_equal(actual.select("doc_id", "lang_pred"), expected)

    untrained = LanguageIdentifier.fit(docs.withColumn("lang", F.lit(None)))
    assert_rows_equal(
        untrained.identify(docs).drop("doc_id").distinct(), [("und", 0.0, True)]
    )


@pytest.fixture(scope="module")
def licences(spark) -> LicenceClassifier:
    background_df = make_documents_df(
        spark, [generate_text(n, 30) for n in range(200)] + ["All rights reserved."]
    )
    return LicenceClassifier.fit(
        make_edge_case_documents_df(spark).unionByName(background_df, True)
    )


def test_classifies_licence_families(spark, licences):
    expected_by_text = {
        "This package is released under the MIT licence.": "MIT",
        "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "Proprietary",
        "Photos licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Photos licensed under CC BY 4.0.": "CC-BY",
        "It is distributed under the terms of the GNU\nLesser General Public License.": "LGPL",
        f"{LONG_TEXT}.\nLicensed under the GNU General Public License, version 3.": "GPL",
        "Licensed under the Lighthouse License.": "unknown",
        "The rights of all readers are reserved for later.": "unknown",
        "MIT is a university, and the public may visit.": "unknown",
        generate_text(1_000, 80): "unknown",
    }
    actual = licences.scan(make_documents_df(spark, list(expected_by_text))).select(
        "doc_id", "licence"
    )
    assert_rows_equal(actual, enumerate(expected_by_text.values()))


def test_licences_are_classified_per_paragraph_and_require_template_match(
    spark, licences
):
    text = "Intro.\nReleased under the MIT License.\n\nAll rights reserved.\nUnder the GNU Affero"
    [row] = licences.scan(make_documents_df(spark, [text])).collect()
    assert [(notice.paragraph, notice.family) for notice in row.notices] == [
        (1, "MIT"),
        (2, "Proprietary"),
    ]
    assert (
        row.n_unconfirmed == 1 and row.containment == 1 and 0.5 < row.probability <= 1
    )


def test_licence_classifier_handles_edge_case_rows(spark, licences):
    expected = [(row[0], "unknown", None, None, 0, []) for row in EDGE_CASE_ROWS]
    assert_rows_equal(licences.scan(make_edge_case_documents_df(spark)), expected)
