"""DuckDB reference SQL for the campaign queries."""

from stayrate.plans.evaluation_sql import SCORED_ACCOUNTS
from stayrate.plans.exploration_sql import LOST_MRR, MRR
from stayrate.plans.features_sql import CLEAN_TOTAL
from stayrate.plans.ingestion_sql import VALID_UPDATES

_ACTIVE_ACCOUNTS = f"(FROM {SCORED_ACCOUNTS} WHERE churn = 'No')"

CAMPAIGN_TARGETS = f"""
SELECT customer_id, score, {CLEAN_TOTAL} AS total_charges, monthly_charges,
       round(0.15 * monthly_charges, 2)::DECIMAL(12,2) AS monthly_discount
FROM {_ACTIVE_ACCOUNTS} WHERE score > 0.5 AND {CLEAN_TOTAL} > 1000
"""

TOP_RISK_QUARTILE = f"""
SELECT customer_id, rank() OVER by_risk AS risk_rank, score, monthly_charges,
       coalesce(sum(monthly_charges) OVER by_risk, 0)::DECIMAL(22,2) AS running_mrr
FROM {_ACTIVE_ACCOUNTS} WINDOW by_risk AS (ORDER BY score DESC, customer_id)
QUALIFY ntile(4) OVER by_risk = 1
"""

THRESHOLD_ROI = f"""
SELECT threshold, count(score) AS flagged, count(*) FILTER (churn = 'Yes') AS caught,
       (0.15 * {MRR})::DECIMAL(26,4) AS discount_cost, {LOST_MRR} AS revenue_saved,
       (revenue_saved - discount_cost)::DECIMAL(26,4) AS net_gain
FROM (VALUES (0.30), (0.55), (0.80)) cuts(threshold)
LEFT JOIN {SCORED_ACCOUNTS} ON score > threshold::DOUBLE GROUP BY threshold
"""

BEST_THRESHOLD = f"""
SELECT score AS min_score, count(*) OVER downwards AS flagged,
       count(*) FILTER (churn = 'Yes') OVER downwards AS caught,
       (0.15 * coalesce(sum(monthly_charges) OVER downwards, 0))::DECIMAL(26,4) AS discount_cost,
       coalesce(sum(monthly_charges) FILTER (churn = 'Yes') OVER downwards, 0)::DECIMAL(22,2)
           AS revenue_saved,
       (revenue_saved - discount_cost)::DECIMAL(26,4) AS net_gain
FROM {SCORED_ACCOUNTS} WINDOW downwards AS (ORDER BY score DESC)
ORDER BY net_gain DESC, score DESC LIMIT 1
"""

DASHBOARD_TOTALS = f"""
SELECT CASE WHEN grouping(contract) = 0
            THEN if(grouping(internet_service) = 0, 'both', 'contract')
            ELSE if(grouping(internet_service) = 0, 'internet_service', 'none') END AS grouped_by,
       contract, internet_service, count(*) AS accounts, count(*) FILTER (score > 0.5) AS flagged,
       avg(score) AS mean_score, {MRR} AS mrr,
       coalesce(sum(score * monthly_charges), 0) AS expected_loss
FROM {_ACTIVE_ACCOUNTS} GROUP BY CUBE (contract, internet_service)
"""

HIT_LIST_TURNOVER = f"""
WITH runs AS (SELECT DATE '2024-01-01' + range::INT AS run_date FROM range(31)),
versions AS (FROM subscribers UNION ALL BY NAME FROM ({VALID_UPDATES})),
states AS (
    SELECT run_date, customer_id, churn, monthly_charges
    FROM versions JOIN risk_scores USING (customer_id)
    JOIN runs ON coalesce(arrived_at, TIMESTAMP '-infinity') < run_date + INTERVAL 2 HOUR
    WHERE score > 0.5 AND score <= 1 AND NOT isnan(score)
    QUALIFY 1 = rank() OVER (PARTITION BY run_date, customer_id
                             ORDER BY changed_at DESC NULLS LAST, update_id DESC)),
lists AS (
    SELECT *, lag(run_date) OVER (PARTITION BY customer_id ORDER BY run_date) AS last_listed
    FROM states WHERE churn = 'No'),
days AS (
    SELECT run_date, count(customer_id) AS listed,
           count(*) FILTER (last_listed = run_date - 1) AS kept, {MRR} AS mrr
    FROM runs LEFT JOIN lists USING (run_date) GROUP BY run_date)
SELECT run_date, listed, listed - kept AS entered,
       lag(listed, 1, 0) OVER (ORDER BY run_date) - kept AS dropped, mrr
FROM days
"""
