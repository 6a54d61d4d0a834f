"""DuckDB SQL equivalent of the shared feature view, before and after the updates."""

from stayrate.plans.features_sql import FEATURE_VIEW
from stayrate.plans.ingestion_sql import MERGED_ACCOUNTS, MERGED_PRICE_INDEX

_UPDATED_VIEW = FEATURE_VIEW.replace("subscribers", "updated").replace(
    "price_index", "revised"
)

FEATURES_BEFORE_AND_AFTER = f"""
WITH updated AS (SELECT * EXCLUDE (update_id) FROM ({MERGED_ACCOUNTS})),
     revised AS ({MERGED_PRICE_INDEX})
SELECT 'before' AS reading, * FROM ({FEATURE_VIEW})
UNION ALL
SELECT 'after', * FROM ({_UPDATED_VIEW})
"""
