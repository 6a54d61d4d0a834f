"""End-to-end pipeline tests, from landed files to the roster."""

import math
from fractions import Fraction

import pytest

from stayrate.models.learners import GradientBoosting, Forest, short_search
from stayrate.operators.sampling import SplitConfig
from stayrate.plans import ingestion_sql, stages
from stayrate.plans.features_sql import CLEAN_TOTAL, SIGNUP_MONTH
from stayrate.schema import ROSTER
from tests import tables
from tests.comparing import run_sql

_CLASS_SIZES_SQL = f"""
SELECT count(*) FROM (
    SELECT s.* EXCLUDE (customer_id, total_charges), {CLEAN_TOTAL}, cpi_value
    FROM ({ingestion_sql.STAGED_ACCOUNTS}) s
    JOIN ({ingestion_sql.LANDED_PRICE_INDEX}) ON observation_date = {SIGNUP_MONTH}
    WHERE churn IN ('Yes', 'No'))
WHERE COLUMNS(*) IS NOT NULL GROUP BY churn
"""


def expected_counts(data_dir: str) -> tuple[int, ...]:
    n_index, n_staged, n_rejected = (
        len(run_sql(sql, data_dir)[1])
        for sql in (
            ingestion_sql.LANDED_PRICE_INDEX,
            ingestion_sql.STAGED_ACCOUNTS,
            ingestion_sql.CSV_REJECTED_LINES,
        )
    )
    class_sizes = [size for (size,) in run_sql(_CLASS_SIZES_SQL, data_dir)[1]]
    n_train = sum(math.ceil(Fraction(7 * size, 10)) for size in class_sizes)
    return (
        n_index,
        n_staged,
        n_rejected,
        n_staged,
        sum(class_sizes),
        n_train,
        sum(class_sizes) - n_train,
    )


def write_landing_files(data_dir: str, landing_dir) -> tuple[str, str]:
    """Write the account lines as CSV files and the latest price index as a single JSON file."""
    files_sql = "SELECT file_name, list(line_text ORDER BY line_no) FROM subscriber_csv GROUP BY 1"
    (landing_dir / "accounts").mkdir()
    for file_name, lines in run_sql(files_sql, data_dir)[1]:
        (landing_dir / "accounts" / file_name).write_bytes("\n".join(lines).encode())
    index_rows = run_sql(ingestion_sql.LANDED_PRICE_INDEX, data_dir)[1]
    (landing_dir / "index.json").write_text(
        tables.make_response_body(*((str(d), str(v)) for d, v in index_rows))
    )
    return str(landing_dir / "accounts"), str(landing_dir / "index.json")


def test_standalone_stages_produce_expected_row_counts(spark, small_dir):
    n_index, n_staged, n_rejected, n_snapshot, _, _, n_roster = expected_counts(
        small_dir
    )
    active_accounts_sql = f"FROM ({ingestion_sql.STAGED_ACCOUNTS}) WHERE churn = 'No'"
    actual = {
        row[:2]: row[2] for row in stages.stage_by_stage_run(spark, small_dir).collect()
    }
    charts = ["contract_mix", "internet_mix", "box_stats", "histogram", "grid"]
    assert all(actual.pop(("report", chart)) >= 2 for chart in charts)
    assert actual == {
        ("land", "index"): n_index,
        ("stage", "accounts"): n_staged,
        ("stage", "index"): n_index,
        ("stage", "rejected"): n_rejected,
        ("freeze", "snapshot"): n_snapshot,
        ("model", "confusion"): 4,
        ("model", "importance"): 10,
        ("model", "roster"): n_roster,
        ("rescore", "scores"): len(run_sql(active_accounts_sql, small_dir)[1]),
    }
