"""DuckDB SQL equivalents of the feature queries."""

from stayrate.schema import FEATURES, TEXT

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLEAN_TOTAL = f"""
CASE WHEN coalesce(trim(total_charges, ' '), '') = '' THEN 0::DECIMAL(12,2)
     WHEN regexp_full_match(trim(total_charges, ' '), '{NUMBER_PATTERN}')
     THEN try_cast(trim(total_charges, ' ') AS DECIMAL(12,2)) END
"""

SIGNUP_MONTH = """
(DATE '2024-01-01'
 - to_months(CASE WHEN tenure BETWEEN -95711 AND 24276 THEN tenure END))::DATE
"""

INDEX_AT_SIGNUP = f"""
SELECT customer_id, tenure, {SIGNUP_MONTH} AS signup_month, cpi_value AS cpi_at_signup,
       (308.417 - cpi_value)::DECIMAL(10,3) AS inflation_point_increase
FROM subscribers LEFT JOIN price_index ON observation_date = {SIGNUP_MONTH}
"""

PEER_CHARGE_DEVIATION = """
SELECT customer_id, contract, monthly_charges,
       avg(monthly_charges) OVER peers AS avg_contract_monthly,
       monthly_charges - avg(monthly_charges) OVER peers AS charge_diff_from_avg
FROM subscribers WINDOW peers AS (PARTITION BY contract)
"""

FEATURE_VIEW = f"""
SELECT s.* EXCLUDE (total_charges, churn), {CLEAN_TOTAL} AS total_charges,
       avg_contract_monthly, charge_diff_from_avg, cpi_at_signup, inflation_point_increase, churn
FROM subscribers s
JOIN ({PEER_CHARGE_DEVIATION}) USING (customer_id)
JOIN ({INDEX_AT_SIGNUP}) USING (customer_id)
"""

_TEXT_WITHOUT_NA = ", ".join(
    f"nullif({field.name}, 'NA') AS {field.name}"
    for field in FEATURES
    if field.dataType == TEXT
)

FROZEN_SNAPSHOT = f"SELECT * REPLACE ({_TEXT_WITHOUT_NA}) FROM ({FEATURE_VIEW})"

FEATURE_PREVIEW = f"{FEATURE_VIEW} ORDER BY customer_id LIMIT 100"
