"""DuckDB reference SQL for the evaluation queries."""

from stayrate.plans.exploration_sql import CHURN_COUNTS, MRR

SCORED_ACCOUNTS = """(
FROM subscribers JOIN risk_scores USING (customer_id)
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND churn IN ('Yes', 'No'))
"""

# Compute AUC from the Mann-Whitney rank sum, giving tied scores their average rank.
_MID_RANK = "(rank() OVER by_score + count(score) OVER by_score) / 2 AS mid_rank"
_CHURNED = "count(score) FILTER (churn = 'Yes')"
_RETAINED = "count(score) FILTER (churn = 'No')"
_AUC = f"""
(avg(mid_rank) FILTER (churn = 'Yes' AND score IS NOT NULL) - ({_CHURNED} + 1) / 2)
/ nullif({_RETAINED}, 0)
"""

ATTACHED_SCORES = """
SELECT customer_id, contract, monthly_charges, churn, score AS churn_risk_score,
       CASE WHEN score > 0.5 THEN 'Yes' WHEN score <= 0.5 THEN 'No' END AS predicted_churn
FROM subscribers
LEFT JOIN (FROM risk_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)) USING (customer_id)
"""

CONFUSION_MATRIX = f"""
SELECT predicted, actual, count(score) AS accounts, {MRR} AS mrr
FROM (VALUES ('No', 'No'), ('No', 'Yes'), ('Yes', 'No'), ('Yes', 'Yes')) cells(predicted, actual)
LEFT JOIN {SCORED_ACCOUNTS} ON actual = churn AND predicted = if(score > 0.5, 'Yes', 'No')
GROUP BY 1, 2
"""

CLASSIFICATION_METRICS = f"""
SELECT count(*) AS accounts, 100 * avg((flag = yes)::INT) AS accuracy_pct,
       100 * avg(flag) FILTER (yes = 1) AS recall_pct,
       avg(1 - flag) FILTER (yes = 0) AS specificity,
       avg(yes) FILTER (flag = 1) AS ppv, avg(1 - yes) FILTER (flag = 0) AS npv,
       2 * sum(flag * yes) / nullif(sum(flag + yes), 0) AS f1, avg(yes) AS prevalence,
       (recall_pct / 100 + specificity) / 2 AS balanced_accuracy,
       1 - avg((flag <> yes)::INT) / nullif(avg(flag) + avg(yes) - 2 * avg(flag) * avg(yes), 0)
           AS kappa
FROM (SELECT (score > 0.5)::INT AS flag, (churn = 'Yes')::INT AS yes FROM {SCORED_ACCOUNTS})
"""

ROC_CURVE = f"""
SELECT *, tp / nullif(max(tp) OVER (), 0) AS sensitivity,
       (max(fp) OVER () - fp) / nullif(max(fp) OVER (), 0) AS specificity
FROM (SELECT DISTINCT dense_rank() OVER downwards AS point_no, score AS min_score,
             {_CHURNED} OVER downwards AS tp, {_RETAINED} OVER downwards AS fp
      FROM {SCORED_ACCOUNTS} WINDOW downwards AS (ORDER BY score DESC)
      UNION ALL SELECT 0, NULL, 0, 0)
"""

ROC_AUC = f"""
SELECT {_CHURNED} AS churned, {_RETAINED} AS retained, {_AUC} AS auc
FROM (SELECT *, {_MID_RANK} FROM {SCORED_ACCOUNTS} WINDOW by_score AS (ORDER BY score))
"""

LOG_LOSS = f"""
SELECT count(*) AS accounts,
       avg(-ln(greatest(if(churn = 'Yes', score, 1 - score), 1e-15))) AS log_loss,
       avg(-ln(greatest(if(churn = 'Yes', rate, 1 - rate), 1e-15))) AS baseline_log_loss
FROM (SELECT *, avg((churn = 'Yes')::INT) OVER () AS rate FROM {SCORED_ACCOUNTS})
"""

SEGMENT_MODEL_QUALITY = f"""
SELECT contract, internet_service, count(*) AS accounts, {_CHURNED} AS churned, {_AUC} AS auc,
       100 * avg((score > 0.5)::INT) FILTER (churn = 'Yes') AS recall_pct,
       coalesce(sum(monthly_charges) FILTER (churn = 'Yes' AND score <= 0.5), 0)::DECIMAL(22,2)
           AS missed_mrr
FROM (SELECT *, {_MID_RANK} FROM {SCORED_ACCOUNTS}
      WINDOW by_score AS (PARTITION BY contract, internet_service ORDER BY score))
GROUP BY 1, 2
"""

RISK_DECILE_LIFT = f"""
SELECT *, churned / accounts * sum(accounts) OVER () / nullif(sum(churned) OVER (), 0) AS lift,
       100 * sum(churned) OVER (ORDER BY band) / nullif(sum(churned) OVER (), 0) AS captured_pct
FROM (SELECT (10 * (place - 1) // size + 1)::INT AS band, {CHURN_COUNTS},
             100 * avg(score) AS forecast_pct
      FROM (SELECT *, rank() OVER (ORDER BY score DESC, customer_id) AS place,
                   count(*) OVER () AS size
            FROM {SCORED_ACCOUNTS})
      GROUP BY 1)
"""

THRESHOLD_FOR_RECALL = f"""
SELECT min_score, tp + fp AS flagged, tp AS caught, 100 * sensitivity AS recall_pct,
       100 * tp / (tp + fp) AS precision_pct
FROM ({ROC_CURVE}) WHERE tp > 0
QUALIFY 10 * tp >= 7 * max(tp) OVER () ORDER BY point_no LIMIT 1
"""

FOLD_METRICS = f"""
SELECT model_name, setting, fold, count(score) AS n_rows, {_AUC} AS auc,
       avg((score > 0.5)::INT) FILTER (churn = 'Yes') AS sensitivity,
       avg((score <= 0.5)::INT) FILTER (churn = 'No') AS specificity
FROM (SELECT *, {_MID_RANK}
      FROM (SELECT * REPLACE (
                if(score BETWEEN 0 AND 1 AND NOT isnan(score) AND churn IN ('Yes', 'No'),
                   score, NULL) AS score)
            FROM (SELECT DISTINCT * FROM cv_scores))
      WINDOW by_score AS (PARTITION BY model_name, setting, fold ORDER BY score NULLS LAST))
GROUP BY 1, 2, 3
"""

BEST_SETTING = f"""
SELECT *, mean_auc IS NOT NULL AND 1 = rank() OVER (
              PARTITION BY model_name ORDER BY round(mean_auc, 9) DESC NULLS LAST, setting
          ) AS chosen
FROM (SELECT model_name, setting, count(auc)::INT AS folds, avg(auc) AS mean_auc,
             stddev_samp(auc) AS sd_auc
      FROM ({FOLD_METRICS}) GROUP BY 1, 2)
"""

_CHOSEN_FOLDS = f"""(
FROM ({FOLD_METRICS}) JOIN ({BEST_SETTING}) USING (model_name, setting) WHERE chosen)
"""

_TOP_SETTING_FOLDS = f"""(
FROM ({FOLD_METRICS}) JOIN ({BEST_SETTING}) USING (model_name, setting)
QUALIFY 1 = rank() OVER (PARTITION BY model_name ORDER BY chosen DESC, setting))
"""

MODEL_COMPARISON = f"""
SELECT model_name, metric, setting, min(value) AS lowest, quantile_cont(value, 0.25) AS q1,
       median(value) AS middle, avg(value) AS average, quantile_cont(value, 0.75) AS q3,
       max(value) AS highest, (count(*) - count(value))::INT AS missing
FROM (SELECT model_name, setting, unnest(['auc', 'sensitivity', 'specificity']) AS metric,
             unnest([auc, sensitivity, specificity]) AS value
      FROM {_TOP_SETTING_FOLDS})
GROUP BY 1, 2, 3
"""

CHAMPION = f"""
SELECT *, 1 = rank() OVER (ORDER BY round(median_auc, 9) DESC, model_name) AS champion,
       median_auc / nullif(max(median_auc) FILTER (model_name = 'Logistic') OVER (), 0) AS auc_ratio
FROM (SELECT model_name, setting, median(auc) AS median_auc FROM {_CHOSEN_FOLDS} GROUP BY 1, 2)
"""
