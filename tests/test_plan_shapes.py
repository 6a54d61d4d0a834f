"""Check physical query plans for scalability regressions."""

import re

import pytest

from stayrate.operators import campaigns as campaign_operators
from stayrate.plans import (
    campaigns,
    evaluation,
    exploration,
    features,
    ingestion,
    preparation,
    quality,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, small_dir, settings, capsys):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(query, mode: str = "simple") -> str:
        query(spark, small_dir).explain(mode)
        plan = capsys.readouterr().out
        assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
        return plan

    return explain


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(contract,Month-to-month)" in plan_of(exploration.segment_extract)
    plan = plan_of(evaluation.roc_auc)
    assert "ReadSchema: struct<customer_id:string,churn:string>" in plan
    assert "LessThanOrEqual(score,1.0)" in plan


def test_feature_view_shuffles_only_partial_aggregates(plan_of):
    plan = plan_of(features.feature_view)
    assert plan.count("BroadcastHashJoin") == 2
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+).*\n.*functions=\[partial_", plan
    )
    assert (
        shuffle_keys == ["contract", "_groupingexpression"]
        and plan.count("hashpartitioning") == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.csv_rejected_lines,
        ingestion.flatten_index_responses,
        preparation.stratified_folds,
        exploration.scatter_sample,
    ],
)
def test_parsing_and_sampling_avoid_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        campaigns.top_risk_quartile,
        evaluation.fold_metrics,
        exploration.fiber_price_audit,
    ],
)
def test_ranking_avoids_single_partition(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        quality.class_balance,
        exploration.tenure_cohort_rates,
        exploration.tenure_histogram,
    ],
)
def test_percent_of_total_queries_scan_accounts_once(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


def test_roc_curve_evaluates_window_once(plan_of):
    plan = plan_of(evaluation.roc_curve)
    assert len(re.findall(r"Sort \[.*min_score", plan)) == 1 and "Union" not in plan


def test_top_risk_quartile_ranks_only_scores_at_or_above_cutoff(
    spark, small_dir, monkeypatch
):
    ranked_scores = []
    original_running_totals = campaign_operators.running_totals

    def spy_running_totals(df, *args):
        ranked_scores.extend(row.score for row in df.collect())
        return original_running_totals(df, *args)

    monkeypatch.setattr(campaign_operators, "running_totals", spy_running_totals)
    quartile_rows = campaigns.top_risk_quartile(spark, small_dir).collect()
    assert min(ranked_scores) == min(row.score for row in quartile_rows)


def test_csv_is_parsed_once_and_codegen_stays_under_jit_limit(plan_of):
    assert plan_of(ingestion.csv_rejected_lines).count("from_csv") == 1
    generated_code = plan_of(ingestion.csv_rejected_lines, "codegen")
    # The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000
