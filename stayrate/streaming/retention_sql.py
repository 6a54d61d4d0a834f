"""DuckDB reference queries for the final output of the retention streams."""

from stayrate.plans.features_sql import CLEAN_TOTAL, SIGNUP_MONTH

ENRICHED_CHANGES = f"""
SELECT update_id, customer_id, {CLEAN_TOTAL} AS total_charges, avg_contract_monthly,
       monthly_charges - avg_contract_monthly AS charge_diff_from_avg, cpi_value AS cpi_at_signup,
       (308.417 - cpi_value)::DECIMAL(10,3) AS inflation_point_increase
FROM (SELECT DISTINCT * FROM subscriber_updates) changes
LEFT JOIN (SELECT contract, avg(monthly_charges) AS avg_contract_monthly
           FROM subscribers GROUP BY contract) means
       ON changes.contract IS NOT DISTINCT FROM means.contract
LEFT JOIN price_index ON observation_date = {SIGNUP_MONTH}
"""

CAMPAIGN_OFFERS = f"""
SELECT customer_id, update_id, score,
       round(0.15 * monthly_charges, 2)::DECIMAL(12,2) AS monthly_discount
FROM subscriber_updates JOIN risk_scores USING (customer_id)
WHERE churn = 'No' AND {CLEAN_TOTAL} > 1000 AND score > 0.5 AND score <= 1 AND NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id) = 1
"""
