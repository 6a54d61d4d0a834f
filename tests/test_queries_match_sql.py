"""Check that every batch query with a SQL equivalent returns the same rows and types as DuckDB."""

import pytest

from stayrate.plans import (
    campaigns,
    campaigns_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    sharing,
    sharing_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.land_price_index: ingestion_sql.LANDED_PRICE_INDEX,
    ingestion.stage_raw_files: ingestion_sql.STAGED_ACCOUNTS,
    ingestion.csv_rejected_lines: ingestion_sql.CSV_REJECTED_LINES,
    ingestion.csv_type_inference: ingestion_sql.CSV_TYPE_INFERENCE,
    ingestion.normalize_column_names: ingestion_sql.NORMALIZED_COLUMN_NAMES,
    ingestion.flatten_index_responses: ingestion_sql.FLAT_INDEX_RESPONSES,
    ingestion.index_response_audit: ingestion_sql.INDEX_RESPONSE_AUDIT,
    ingestion.price_index_upsert: ingestion_sql.MERGED_PRICE_INDEX,
    ingestion.subscriber_upsert: ingestion_sql.MERGED_ACCOUNTS,
    ingestion.database_roundtrip: ingestion_sql.DATABASE_ACCOUNTS,
    quality.inspect_raw_inputs: quality_sql.INPUT_OVERVIEW,
    quality.missing_audit: quality_sql.MISSING_AUDIT,
    quality.class_balance: quality_sql.CLASS_BALANCE,
    quality.dictionary_validation: quality_sql.DICTIONARY_VIOLATIONS,
    quality.clean_total_charges: quality_sql.CLEAN_TOTAL_CHARGES,
    quality.index_coverage_check: quality_sql.INDEX_GAPS,
    features.feature_view: features_sql.FEATURE_VIEW,
    features.freeze_feature_snapshot: features_sql.FROZEN_SNAPSHOT,
    features.feature_preview: features_sql.FEATURE_PREVIEW,
    features.index_at_signup: features_sql.INDEX_AT_SIGNUP,
    features.peer_charge_deviation: features_sql.PEER_CHARGE_DEVIATION,
    exploration.churn_rate_by_contract: exploration_sql.CHURN_RATE_BY_CONTRACT,
    exploration.segment_extract: exploration_sql.SEGMENT_EXTRACT,
    exploration.segment_mix: exploration_sql.SEGMENT_MIX,
    exploration.relative_risk: exploration_sql.RELATIVE_RISK,
    exploration.riskiest_segments: exploration_sql.RISKIEST_SEGMENTS,
    exploration.tenure_cohort_rates: exploration_sql.TENURE_COHORT_RATES,
    exploration.tenure_survival: exploration_sql.TENURE_SURVIVAL,
    exploration.inflation_cohort_rates: exploration_sql.INFLATION_COHORT_RATES,
    exploration.overpayer_churn: exploration_sql.OVERPAYER_CHURN,
    exploration.fiber_price_audit: exploration_sql.FIBER_PRICE_AUDIT,
    exploration.revenue_summary: exploration_sql.REVENUE_SUMMARY,
    exploration.revenue_loss_by_segment: exploration_sql.REVENUE_LOSS_BY_SEGMENT,
    exploration.headline_labels: exploration_sql.HEADLINE_LABELS,
    exploration.charges_box_stats: exploration_sql.CHARGES_BOX_STATS,
    exploration.charges_outliers: exploration_sql.CHARGES_OUTLIERS,
    exploration.tenure_histogram: exploration_sql.TENURE_HISTOGRAM,
    exploration.revenue_risk_grid: exploration_sql.REVENUE_RISK_GRID,
    preparation.complete_cases: preparation_sql.COMPLETE_CASES,
    preparation.factor_levels: preparation_sql.FACTOR_LEVELS,
    preparation.design_matrix: preparation_sql.DESIGN_MATRIX,
    preparation.holdout_complement: preparation_sql.HOLDOUT_COMPLEMENT,
    evaluation.attach_scores: evaluation_sql.ATTACHED_SCORES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.segment_model_quality: evaluation_sql.SEGMENT_MODEL_QUALITY,
    evaluation.risk_decile_lift: evaluation_sql.RISK_DECILE_LIFT,
    evaluation.threshold_for_recall: evaluation_sql.THRESHOLD_FOR_RECALL,
    evaluation.fold_metrics: evaluation_sql.FOLD_METRICS,
    evaluation.best_setting: evaluation_sql.BEST_SETTING,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.select_champion: evaluation_sql.CHAMPION,
    campaigns.campaign_targets: campaigns_sql.CAMPAIGN_TARGETS,
    campaigns.top_risk_quartile: campaigns_sql.TOP_RISK_QUARTILE,
    campaigns.threshold_roi: campaigns_sql.THRESHOLD_ROI,
    campaigns.best_threshold: campaigns_sql.BEST_THRESHOLD,
    campaigns.dashboard_totals: campaigns_sql.DASHBOARD_TOTALS,
    campaigns.morning_hit_lists: campaigns_sql.HIT_LIST_TURNOVER,
    history.revenue_bridge: history_sql.REVENUE_BRIDGE,
    history.predictor_drift: history_sql.PREDICTOR_DRIFT,
    sharing.shared_feature_view: sharing_sql.FEATURES_BEFORE_AND_AFTER,
}

parametrize_all_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_all_queries
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_all_queries
@pytest.mark.usefixtures("like_a_cluster")
def test_matches_sql_on_edge_cases_across_partitions(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@parametrize_all_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
