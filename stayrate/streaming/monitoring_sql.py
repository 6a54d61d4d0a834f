"""DuckDB reference queries for the final output of the monitoring streams."""

from stayrate.plans.exploration_sql import CHURN_COUNTS, LOST_MRR, MRR
from stayrate.plans.ingestion_sql import MERGED_ACCOUNTS, VALID_UPDATES

CONTRACT_CHURN = f"""
SELECT contract, {CHURN_COUNTS}, ({MRR} - {LOST_MRR})::DECIMAL(22,2) AS retained_mrr,
       {LOST_MRR} AS lost_mrr
FROM ({MERGED_ACCOUNTS}) WHERE churn IN ('Yes', 'No') GROUP BY contract
"""

DAILY_CANCELLATIONS = f"""
SELECT changed_at::DATE AS change_date, count(*) AS updates,
       count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOUR) AS late_updates,
       count(DISTINCT customer_id) AS accounts, count(*) FILTER (ends_cancelled) AS cancelled,
       coalesce(sum(monthly_charges) FILTER (ends_cancelled), 0)::DECIMAL(22,2) AS cancelled_mrr
FROM (SELECT *, churn = 'Yes' AND 1 = rank() OVER (
                    PARTITION BY customer_id, changed_at::DATE
                    ORDER BY changed_at DESC, update_id DESC) AS ends_cancelled
      FROM ({VALID_UPDATES}))
GROUP BY 1
"""
