"""DuckDB SQL equivalents of the model preprocessing queries."""

from stayrate.plans.features_sql import FEATURE_VIEW
from stayrate.schema import NUMERIC_PREDICTORS, TEXT_PREDICTORS

COMPLETE_CASES = f"""
SELECT * FROM (SELECT * EXCLUDE (customer_id) FROM ({FEATURE_VIEW})) WHERE COLUMNS(*) IS NOT NULL
"""

MODEL_ROWS = f"""
SELECT * FROM (FROM ({FEATURE_VIEW}) WHERE churn IN ('Yes', 'No')) WHERE COLUMNS(*) IS NOT NULL
"""

FACTOR_LEVELS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS level_name,
           (rank() OVER (ORDER BY {name}))::INT AS level_no, count(*) AS accounts
    FROM subscribers WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in (*TEXT_PREDICTORS, "churn"))

_NUMERIC_SELECTS = [
    f"SELECT customer_id, '{name}' AS feature, {name}::DOUBLE AS feature_value FROM model_rows"
    for name in NUMERIC_PREDICTORS
]
_DUMMY_SELECTS = [f"""
    SELECT customer_id, '{name}=' || {name}, 1 FROM model_rows
    WHERE {name} > (SELECT min({name}) FROM model_rows)
    """ for name in TEXT_PREDICTORS]

DESIGN_MATRIX = f"WITH model_rows AS ({MODEL_ROWS}) " + " UNION ALL ".join(
    _NUMERIC_SELECTS + _DUMMY_SELECTS
)

HOLDOUT_COMPLEMENT = """
SELECT customer_id, churn,
       if(customer_id IN (SELECT customer_id FROM cv_scores), 'train', 'holdout') AS split
FROM subscribers
"""
