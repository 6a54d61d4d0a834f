"""DuckDB SQL equivalents of the exploratory analysis queries."""

from stayrate.plans.features_sql import SIGNUP_MONTH
from stayrate.schema import CATEGORICAL_ATTRIBUTES

_LABELLED_ACCOUNTS = "(FROM subscribers WHERE churn IN ('Yes', 'No'))"

CHURN_COUNTS = """
count(*) AS accounts, count(*) FILTER (churn = 'Yes') AS churned,
100 * avg((churn = 'Yes')::INT) AS churn_pct
"""
MRR = "coalesce(sum(monthly_charges), 0)::DECIMAL(22,2)"
LOST_MRR = "coalesce(sum(monthly_charges) FILTER (churn = 'Yes'), 0)::DECIMAL(22,2)"

CHURN_RATE_BY_CONTRACT = (
    f"SELECT contract, {CHURN_COUNTS} FROM {_LABELLED_ACCOUNTS} GROUP BY contract"
)

SEGMENT_EXTRACT = """
SELECT customer_id, tenure, internet_service, payment_method, monthly_charges, churn
FROM subscribers WHERE contract = 'Month-to-month'
"""

_SEGMENTS = """(
SELECT 'contract' AS segment_column, contract AS segment, 'Two year' AS baseline, churn
FROM subscribers
UNION ALL
SELECT 'internet_service', internet_service, 'DSL', churn FROM subscribers)
"""

SEGMENT_MIX = f"""
SELECT segment_column, segment, churn, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY segment_column, segment) AS share
FROM {_SEGMENTS} GROUP BY 1, 2, 3
"""

RELATIVE_RISK = f"""
SELECT segment_column, segment, accounts, churn_pct,
       churn_pct / nullif(
           max(churn_pct) FILTER (segment = baseline) OVER (PARTITION BY segment_column), 0
       ) AS relative_risk
FROM (SELECT segment_column, segment, baseline, {CHURN_COUNTS}
      FROM {_SEGMENTS} WHERE churn IN ('Yes', 'No') GROUP BY 1, 2, 3)
"""

RISKIEST_SEGMENTS = f"""
SELECT (row_number() OVER (
           ORDER BY churned / accounts DESC, accounts DESC, contract, payment_method
       ))::INT AS risk_rank, *
FROM (SELECT contract, payment_method, {CHURN_COUNTS}, {LOST_MRR} AS lost_mrr FROM {_LABELLED_ACCOUNTS}
      WHERE contract IS NOT NULL AND payment_method IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) >= 30)
QUALIFY risk_rank <= 10
"""

TENURE_COHORT_RATES = f"""
SELECT *, 100 * churned / nullif(sum(churned) OVER (), 0) AS share_of_churn_pct
FROM (SELECT contract,
             CASE WHEN tenure BETWEEN 0 AND 6 THEN 'early' WHEN tenure BETWEEN 7 AND 24
                  THEN 'middle' WHEN tenure > 24 THEN 'loyal' ELSE 'unknown' END AS cohort,
             {CHURN_COUNTS}
      FROM {_LABELLED_ACCOUNTS} GROUP BY 1, 2)
"""

TENURE_SURVIVAL = f"""
SELECT *, churned / at_risk AS hazard,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM (SELECT DISTINCT contract, tenure,
             count(*) OVER (PARTITION BY contract ORDER BY tenure DESC) AS at_risk,
             count(*) FILTER (churn = 'Yes') OVER (PARTITION BY contract, tenure) AS churned
      FROM {_LABELLED_ACCOUNTS} WHERE tenure >= 0)
"""

INFLATION_COHORT_RATES = f"""
SELECT CASE WHEN cpi_value > 300 THEN 'high' WHEN cpi_value <= 300 THEN 'normal'
            ELSE 'unknown' END AS cohort,
       {CHURN_COUNTS}, avg(tenure) AS mean_tenure
FROM {_LABELLED_ACCOUNTS} LEFT JOIN price_index ON observation_date = {SIGNUP_MONTH} GROUP BY 1
"""

OVERPAYER_CHURN = f"""
SELECT contract, monthly_charges * peers > peer_total AS overpays, {CHURN_COUNTS},
       avg((monthly_charges * peers - peer_total) / peers) AS mean_charge_diff
FROM (SELECT *, sum(monthly_charges) OVER (PARTITION BY contract) AS peer_total,
             count(*) OVER (PARTITION BY contract) AS peers
      FROM subscribers WHERE monthly_charges IS NOT NULL)
WHERE churn IN ('Yes', 'No') GROUP BY 1, 2
"""

FIBER_PRICE_AUDIT = f"""
SELECT contract, count(*) FILTER (fiber) AS fiber_accounts,
       count(*) FILTER (NOT fiber) AS dsl_accounts,
       100 * avg((churn = 'Yes')::INT) FILTER (fiber) AS fiber_churn_pct,
       100 * avg((churn = 'Yes')::INT) FILTER (NOT fiber) AS dsl_churn_pct,
       median(monthly_charges::DOUBLE) FILTER (fiber) AS fiber_median_bill,
       median(monthly_charges::DOUBLE) FILTER (NOT fiber) AS dsl_median_bill,
       fiber_median_bill - dsl_median_bill AS price_gap,
       fiber_churn_pct / nullif(dsl_churn_pct, 0) AS churn_ratio
FROM (SELECT *, internet_service = 'Fiber optic' AS fiber FROM {_LABELLED_ACCOUNTS}
      WHERE internet_service IN ('Fiber optic', 'DSL') AND monthly_charges IS NOT NULL)
GROUP BY contract
"""

REVENUE_SUMMARY = f"""
SELECT *, (12 * amount)::DECIMAL(24,2) AS annual_amount,
       100 * amount::DOUBLE / nullif(max(amount) FILTER (status = 'Total') OVER (), 0) AS share_pct
FROM (SELECT status, category, count(churn) AS accounts, {MRR} AS amount
      FROM (VALUES ('Total', 'Total Potential MRR', 'Yes'), ('Total', 'Total Potential MRR', 'No'),
                   ('Retained', 'Retained MRR', 'No'), ('Lost', 'Lost MRR (Churn)', 'Yes')
           ) parts(status, category, class)
      LEFT JOIN subscribers ON churn = class GROUP BY 1, 2)
"""

REVENUE_LOSS_BY_SEGMENT = " UNION ALL ".join(f"""
    SELECT *, 100 * lost_mrr::DOUBLE / nullif(sum(lost_mrr) OVER (), 0) AS lost_share_pct
    FROM (SELECT '{name}' AS driver, {name}::VARCHAR AS segment, count(*) AS accounts,
                 count(*) FILTER (churn = 'Yes') AS churned, {MRR} AS mrr, {LOST_MRR} AS lost_mrr
          FROM {_LABELLED_ACCOUNTS} GROUP BY {name})
    """ for name in CATEGORICAL_ATTRIBUTES)

# Use integer operands so floating-point division yields a rounding tie only for an exact tie.
HEADLINE_LABELS = f"""
SELECT contract, (permille * 0.1)::VARCHAR || '%' AS churn_label,
       if(cents < 0, '-$', '$') || (abs(cents) * 0.01)::VARCHAR AS mean_bill_label,
       if(dollars < 0, '-$', '$') || format('{{:,}}', abs(dollars)) AS mrr_label,
       if(lost < 0, '-$', '$') || format('{{:,}}', abs(lost)) AS lost_mrr_label
FROM (SELECT contract,
             round_even(1000 * count(*) FILTER (churn = 'Yes') / count(*), 0)::BIGINT AS permille,
             round_even((100 * sum(monthly_charges))::BIGINT / count(monthly_charges), 0)::BIGINT
                 AS cents,
             round_even((100 * {MRR})::BIGINT / 100, 0)::BIGINT AS dollars,
             round_even((100 * {LOST_MRR})::BIGINT / 100, 0)::BIGINT AS lost
      FROM {_LABELLED_ACCOUNTS} GROUP BY contract)
"""

# Quartiles and IQR fences of integer cents are multiples of 1/8, so they are exact as doubles.
_CHARGES_WITH_FENCES = f"""(
SELECT *, quantile_cont(cents, [0.25, 0.5, 0.75]) OVER (PARTITION BY churn) AS q,
       q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
FROM (SELECT *, (100 * monthly_charges)::BIGINT AS cents FROM {_LABELLED_ACCOUNTS})
WHERE cents IS NOT NULL)
"""

CHARGES_BOX_STATS = f"""
SELECT churn, count(*) AS accounts, max(q[1]) / 100 AS q1, max(q[2]) / 100 AS median_bill,
       max(q[3]) / 100 AS q3, min(monthly_charges) FILTER (cents >= low) AS lower_whisker,
       max(monthly_charges) FILTER (cents <= high) AS upper_whisker,
       count(*) FILTER (cents NOT BETWEEN low AND high) AS outliers
FROM {_CHARGES_WITH_FENCES} GROUP BY churn
"""

CHARGES_OUTLIERS = f"""
SELECT customer_id, churn, monthly_charges, if(cents < low, 'low', 'high') AS side,
       if(cents < low, low, high) / 100 AS fence
FROM {_CHARGES_WITH_FENCES} WHERE cents NOT BETWEEN low AND high
"""

TENURE_HISTOGRAM = f"""
WITH binned AS (
    SELECT 5 * round(tenure / 5)::BIGINT AS bin_center, churn, tenure FROM {_LABELLED_ACCOUNTS}),
bins AS (SELECT unnest(generate_series(min(bin_center), max(bin_center), 5)) AS bin_center
         FROM binned)
SELECT bin_center, churn, count(tenure) AS accounts
FROM (SELECT bin_center, unnest(['Yes', 'No']) AS churn FROM bins)
LEFT JOIN binned USING (bin_center, churn) GROUP BY 1, 2
"""

REVENUE_RISK_GRID = f"""
SELECT 5 * floor(tenure / 5)::BIGINT AS tenure_from,
       10 * floor(monthly_charges / 10)::BIGINT AS charges_from,
       {CHURN_COUNTS}, {MRR} AS mrr, {LOST_MRR} AS lost_mrr
FROM {_LABELLED_ACCOUNTS} WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL GROUP BY 1, 2
"""
