"""DuckDB reference queries for the final output of the staging streams."""

from stayrate.plans.ingestion_sql import VALIDATED_LINES, LATEST_INDEX_VALUES

FILE_LEDGER = f"""
SELECT file_name, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'rejected') AS rejected,
       count(*) FILTER (status = 'staged') AS staged,
       coalesce(sum(monthly_charges) FILTER (status = 'staged'), 0)::DECIMAL(22,2) AS staged_mrr
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

CURRENT_INDEX_VALUES = LATEST_INDEX_VALUES
