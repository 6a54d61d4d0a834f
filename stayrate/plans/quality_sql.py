"""DuckDB SQL equivalents of the data quality checks."""

from stayrate.plans.features_sql import CLEAN_TOTAL, SIGNUP_MONTH
from stayrate.schema import DATA_DICTIONARY, PRICE_INDEX, SUBSCRIBERS

INPUT_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {ordinal} AS ordinal, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, {len(columns)} AS column_count,
           coalesce(string_agg(coalesce({field.name}::VARCHAR, 'NA'), '|'
                               ORDER BY {columns.names[0]}), '') AS first_values
    FROM (FROM {table} ORDER BY 1 LIMIT 10)
    """
    for table, columns in (("subscribers", SUBSCRIBERS), ("price_index", PRICE_INDEX))
    for ordinal, field in enumerate(columns, start=1)
)

MISSING_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(customer_id) AS valid_ids,
           sum(regexp_full_match(coalesce(total_charges, ''), ' *')::INT)::BIGINT
               AS empty_total_charges
    FROM {table}
    """ for table in ("subscribers", "subscriber_updates"))

CLASS_BALANCE = """
SELECT churn, count(*) AS accounts,
       ((20000 * count(*) + any_value(total)) // (2 * any_value(total)) * 0.01)::DECIMAL(5,2)
           AS percentage
FROM (SELECT churn, count(*) OVER () AS total FROM subscribers) GROUP BY churn
"""

_VALIDATION_RULES = {
    name: f"IN {allowed}" for name, allowed in DATA_DICTIONARY.items()
} | {"tenure": ">= 0"}

DICTIONARY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS found_value, count(*) AS accounts
    FROM subscribers WHERE ({name} {rule}) IS NOT TRUE GROUP BY {name}
    """ for name, rule in _VALIDATION_RULES.items())

CLEAN_TOTAL_CHARGES = f"""
SELECT customer_id, raw_total, total_charges,
       CASE WHEN regexp_full_match(coalesce(raw_total, ''), ' *') THEN 'blank'
            WHEN total_charges IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM (SELECT customer_id, total_charges AS raw_total, {CLEAN_TOTAL} AS total_charges
      FROM subscribers)
"""

INDEX_GAPS = f"""
SELECT tenure,
       CASE WHEN tenure IS NULL THEN 'no_tenure' WHEN observation_date IS NULL THEN 'month_absent'
            ELSE 'value_missing' END AS reason,
       count(*) AS accounts, count(*) FILTER (churn = 'Yes') AS churned,
       coalesce(sum(monthly_charges), 0)::DECIMAL(22,2) AS mrr
FROM subscribers LEFT JOIN price_index ON observation_date = {SIGNUP_MONTH}
WHERE cpi_value IS NULL GROUP BY 1, 2
"""
