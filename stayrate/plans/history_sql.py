"""DuckDB SQL equivalents of the historical analysis queries."""

from stayrate.plans.features_sql import CLEAN_TOTAL, SIGNUP_MONTH
from stayrate.plans.ingestion_sql import MERGED_ACCOUNTS
from stayrate.schema import NUMERIC_PREDICTORS, PREDICTORS

CORRECTED_HISTORY = """
FROM subscriber_history WHERE customer_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, customer_id)
"""

_PERIODS = """
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM (SELECT DISTINCT snapshot_date FROM subscriber_history) QUALIFY previous_date IS NOT NULL
"""

PRICED_HISTORY = f"""
SELECT h.*, signup.cpi_value AS cpi_at_signup,
       taken.cpi_value - signup.cpi_value AS inflation_point_increase
FROM ({CORRECTED_HISTORY}) h
LEFT JOIN price_index taken ON taken.observation_date = date_trunc('month', snapshot_date)
LEFT JOIN price_index signup
       ON signup.observation_date = date_trunc('month', snapshot_date) - to_months(tenure)
"""

FORECAST_CASES = f"""
FROM (SELECT earlier.* REPLACE (later.churn AS churn), p.snapshot_date AS next_date
      FROM (SELECT * REPLACE ({CLEAN_TOTAL} AS total_charges),
                   avg(monthly_charges) OVER (PARTITION BY snapshot_date, contract)
                       AS avg_contract_monthly
            FROM ({PRICED_HISTORY})) earlier
      JOIN ({_PERIODS}) p ON p.previous_date = earlier.snapshot_date
      JOIN ({CORRECTED_HISTORY}) later
        ON later.snapshot_date = p.snapshot_date AND later.customer_id = earlier.customer_id
      WHERE earlier.churn = 'No' AND later.churn IN ('Yes', 'No'))
WHERE COLUMNS(*) IS NOT NULL
"""

_MRR_AGGREGATES = {
    "opening_mrr": "sum(was)",
    "gained_mrr": "sum(now) FILTER (was IS NULL)",
    "raised_mrr": "sum(now - was) FILTER (now > was)",
    "lowered_mrr": "sum(was - now) FILTER (now < was)",
    "cancelled_mrr": "sum(was) FILTER (has_left)",
    "unexplained_mrr": "sum(was) FILTER (now IS NULL AND NOT has_left)",
    "closing_mrr": "sum(now)",
}
_MRR_SELECT_LIST = ", ".join(
    f"coalesce({sql}, 0)::DECIMAL(22,2) AS {name}"
    for name, sql in _MRR_AGGREGATES.items()
)

REVENUE_BRIDGE = f"""
SELECT snapshot_date, previous_date, count(now) FILTER (was IS NULL) AS gained,
       count(was) FILTER (has_left) AS cancelled,
       count(was) FILTER (now IS NULL AND NOT has_left) AS unexplained, {_MRR_SELECT_LIST}
FROM (SELECT p.*, customer_id,
             max(bill) FILTER (h.snapshot_date = previous_date AND churn = 'No') AS was,
             max(bill) FILTER (h.snapshot_date = p.snapshot_date AND churn = 'No') AS now,
             count(*) FILTER (h.snapshot_date = p.snapshot_date AND churn = 'Yes') > 0 AS has_left
      FROM ({_PERIODS}) p
      LEFT JOIN (SELECT *, coalesce(monthly_charges, 0) AS bill FROM ({CORRECTED_HISTORY})) h
             ON h.snapshot_date BETWEEN previous_date AND p.snapshot_date
      GROUP BY ALL)
GROUP BY 1, 2
"""


def _build_active_features_sql(accounts_sql: str) -> str:
    return f"""
    SELECT a.* REPLACE ({CLEAN_TOTAL} AS total_charges), mean AS avg_contract_monthly,
           monthly_charges - mean AS charge_diff_from_avg, cpi_value AS cpi_at_signup,
           308.417 - cpi_value AS inflation_point_increase
    FROM {accounts_sql} a
    LEFT JOIN (SELECT contract, sum(monthly_charges)::DOUBLE / count(monthly_charges) AS mean
               FROM subscribers GROUP BY 1) m ON a.contract IS NOT DISTINCT FROM m.contract
    LEFT JOIN price_index ON observation_date = {SIGNUP_MONTH}
    WHERE churn = 'No'
    """


def _build_drift_sql(name: str) -> str:
    if name in NUMERIC_PREDICTORS:
        window_spec = f"ORDER BY {name}"
        distance_expr = "max(gap)"
        in_baseline = (
            f"BETWEEN (SELECT min({name}) FROM old) AND (SELECT max({name}) FROM old)"
        )
    else:
        window_spec = f"PARTITION BY {name}"
        distance_expr = "sum(gap) / 2"
        in_baseline = f"IN (SELECT {name} FROM old WHERE {name} IS NOT NULL)"
    return f"""
    SELECT '{name}' AS predictor,
           (SELECT count({name}) FROM old) AS baseline_values,
           (SELECT count({name}) FROM new) AS current_values,
           (SELECT count(*) - count({name}) FROM old) AS baseline_nulls,
           (SELECT count(*) - count({name}) FROM new) AS current_nulls,
           (SELECT {distance_expr} FROM (
                SELECT abs(sum(a) OVER ({window_spec}) / nullif(sum(a) OVER (), 0)
                           - sum(b) OVER ({window_spec}) / nullif(sum(b) OVER (), 0)) AS gap
                FROM (SELECT {name}, sum(a) AS a, sum(1 - a) AS b
                      FROM (SELECT {name}, 1 AS a FROM old UNION ALL SELECT {name}, 0 FROM new)
                      WHERE {name} IS NOT NULL GROUP BY 1))) AS distance,
           (SELECT count(*) FROM new WHERE {name} NOT {in_baseline}) AS unseen
    """


PREDICTOR_DRIFT = f"""
WITH old AS MATERIALIZED ({_build_active_features_sql("subscribers")}),
     new AS MATERIALIZED ({_build_active_features_sql(f"({MERGED_ACCOUNTS})")})
SELECT * REPLACE (if(distance IS NULL, NULL, unseen) AS unseen)
FROM ({" UNION ALL ".join(map(_build_drift_sql, PREDICTORS))})
"""
