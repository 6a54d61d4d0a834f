"""DuckDB SQL equivalents of the ingestion queries."""

from stayrate.plans.features_sql import NUMBER_PATTERN
from stayrate.schema import SUBSCRIBERS

_SPLIT_LINES = r"""
SELECT *, line_no = 1 OR trim(content, ' ') = '' AS is_skipped,
       regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),){21}') AS is_well_shaped,
       list_transform(
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda f: trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
       ) AS fields,
       list_transform(fields, lambda f: nullif(nullif(f, ''), 'NA')) AS v
FROM (
    SELECT *, regexp_replace(
        CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END,
        '\r$', '') AS content
    FROM subscriber_csv)
"""

VALIDATED_LINES = f"""
SELECT *,
       CASE WHEN regexp_full_match(v[3], '[+-]?[0-9]+') THEN try_cast(v[3] AS INT) END
           AS senior_citizen,
       CASE WHEN regexp_full_match(v[6], '[+-]?[0-9]+') THEN try_cast(v[6] AS INT) END AS tenure,
       CASE WHEN regexp_full_match(v[19], '{NUMBER_PATTERN}')
            THEN try_cast(v[19] AS DECIMAL(12,2)) END AS monthly_charges,
       CASE WHEN NOT is_well_shaped THEN NULL
            WHEN v[3] IS NOT NULL AND senior_citizen IS NULL THEN 'senior_citizen'
            WHEN v[6] IS NOT NULL AND tenure IS NULL THEN 'tenure'
            WHEN v[19] IS NOT NULL AND monthly_charges IS NULL THEN 'monthly_charges'
       END AS bad_column,
       CASE WHEN is_skipped THEN 'skipped'
            WHEN is_well_shaped AND bad_column IS NULL THEN 'staged' ELSE 'rejected' END AS status
FROM ({_SPLIT_LINES})
"""

_TYPED_COLUMNS = ("senior_citizen", "tenure", "monthly_charges")
_ACCOUNT_FIELDS = ", ".join(
    name if name in _TYPED_COLUMNS else f"v[{position}] AS {name}"
    for position, name in enumerate(SUBSCRIBERS.names, start=1)
)

STAGED_ACCOUNTS = (
    f"SELECT {_ACCOUNT_FIELDS} FROM ({VALIDATED_LINES}) WHERE status = 'staged'"
)

CSV_REJECTED_LINES = f"""
SELECT line_id, file_name, line_no,
       CASE WHEN is_well_shaped THEN 'number' ELSE 'shape' END AS reason, bad_column, line_text
FROM ({VALIDATED_LINES}) WHERE status = 'rejected'
"""

CSV_TYPE_INFERENCE = f"""
SELECT file_name, field_no::INT AS field_no,
       count(*) - count(value) AS n_null,
       count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) AS n_whole,
       count(*) FILTER (regexp_full_match(value, '{NUMBER_PATTERN}')) - n_whole AS n_fraction,
       count(value) - n_whole - n_fraction AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN n_fraction > 0 THEN 'fraction'
            WHEN n_whole > 0 THEN 'whole' ELSE 'empty' END AS inferred_type
FROM (SELECT file_name, generate_subscripts(v, 1) AS field_no, unnest(v) AS value
      FROM ({_SPLIT_LINES}) WHERE is_well_shaped AND NOT is_skipped)
GROUP BY 1, 2
"""

NORMALIZED_COLUMN_NAMES = rf"""
SELECT file_name, field_no::INT AS field_no, raw_name,
       lower(trim(regexp_replace(regexp_replace(regexp_replace(raw_name,
           '([a-z0-9])([A-Z])', '\1_\2', 'g'),
           '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
           '[^A-Za-z0-9]+', '_', 'g'), '_')) AS clean_name,
       clean_name IS NOT DISTINCT FROM {SUBSCRIBERS.names}[field_no] AS expected
FROM (SELECT file_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS raw_name
      FROM ({_SPLIT_LINES}) WHERE line_no = 1)
"""

_PARSED_RESPONSES = """
SELECT *, CASE WHEN json_type(sound_body, '$.observations') = 'ARRAY'
               THEN json_extract(sound_body, '$.observations[*]') END AS elements
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS sound_body
      FROM index_responses)
"""

_OBSERVATIONS = f"""
SELECT fetch_id, element_no::INT AS element_no, series_id,
       CASE WHEN regexp_full_match(element ->> 'date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(element ->> 'date' AS DATE) END AS observation_date,
       CASE WHEN regexp_full_match(element ->> 'value', ' *{NUMBER_PATTERN} *')
            THEN try_cast(element ->> 'value' AS DECIMAL(9,3)) END AS cpi_value,
       fetched_at
FROM (SELECT fetch_id, series_id, fetched_at,
             generate_subscripts(elements, 1) AS element_no, unnest(elements) AS element
      FROM ({_PARSED_RESPONSES}))
"""

FLAT_INDEX_RESPONSES = f"SELECT * EXCLUDE (fetched_at) FROM ({_OBSERVATIONS})"

INDEX_RESPONSE_AUDIT = f"""
SELECT series_id,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN elements IS NULL THEN 'bad_body' WHEN len(elements) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       http_status, count(*) AS responses, coalesce(sum(len(elements)), 0)::BIGINT AS observations,
       last(fetch_id ORDER BY fetched_at, fetch_id) AS last_fetch_id
FROM ({_PARSED_RESPONSES}) GROUP BY 1, 2, 3
"""

LANDED_PRICE_INDEX = f"""
SELECT observation_date, cpi_value FROM ({_OBSERVATIONS})
WHERE observation_date IS NOT NULL AND fetch_id = (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM ({_PARSED_RESPONSES})
    WHERE series_id = 'PRICE_ALL' AND len(elements) > 0)
QUALIFY row_number() OVER (PARTITION BY observation_date ORDER BY element_no DESC) = 1
"""

LATEST_INDEX_VALUES = f"""
SELECT series_id, observation_date, cpi_value, fetch_id FROM ({_OBSERVATIONS})
WHERE observation_date IS NOT NULL AND cpi_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                           ORDER BY fetched_at DESC, fetch_id DESC, element_no DESC) = 1
"""

MERGED_PRICE_INDEX = f"""
SELECT observation_date, coalesce(revised.cpi_value, staged.cpi_value) AS cpi_value,
       staged.cpi_value AS previous_value,
       CASE WHEN staged.observation_date IS NULL THEN 'inserted'
            WHEN revised.cpi_value IS NULL OR revised.cpi_value = staged.cpi_value THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM price_index staged
FULL JOIN (FROM ({LATEST_INDEX_VALUES}) WHERE series_id = 'PRICE_ALL') revised
USING (observation_date)
"""

VALID_UPDATES = """
SELECT DISTINCT * FROM subscriber_updates WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
"""

MERGED_ACCOUNTS = f"""
WITH winners AS (
    SELECT * EXCLUDE (update_id, changed_at, arrived_at), update_id FROM ({VALID_UPDATES})
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM subscribers WHERE customer_id NOT IN (SELECT customer_id FROM winners)
"""

DATABASE_ACCOUNTS = "SELECT * FROM subscribers"
