"""Tests that streaming results match batch results, including after a mid-batch failure."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stayrate.models.churn_model import ChurnModel
from stayrate.sources import incremental
from stayrate.sources.tables import load
from stayrate.streaming import (
    monitoring,
    monitoring_sql,
    retention,
    retention_sql,
    staging,
    staging_sql,
)
from stayrate.streaming.job import replay
from tests import tables
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.tables import update


class Outage(Exception):
    """Simulated crash of the whole Spark application."""


def write_batch_files(directory, source: str, *batches: list[dict]) -> str:
    """Write one file per batch, backdating each mtime two more weeks to mimic a restored backup."""
    start = len(list(directory.glob("*.parquet")))
    for file_index, rows in enumerate(batches, start):
        path = directory / f"{file_index}.parquet"
        tables.write_parquet_file(path, source, rows)
        os.utime(path, (0, 1_700_000_000 - file_index * 14 * 86_400))
    return str(directory)


@pytest.fixture(params=["rewritten", "appended"])
def small_and_large_tables(request, monkeypatch) -> None:
    """Run a test in both keyed table write modes: rewrite (small) and append (cluster scale)."""
    if request.param == "appended":
        append_mode_table = partial(
            incremental.KeyedTable, rewrite_bytes=0, max_pending=2
        )
        for module in (monitoring, retention, staging):
            monkeypatch.setattr(module, "KeyedTable", append_mode_table)


def inject_failure_after_writes(monkeypatch, num_writes: int) -> None:
    """Make the job fail once, immediately after it completes `num_writes` writes."""
    original_write = incremental.write_parquet
    completed_writes = []

    def write_then_fail(*args) -> None:
        original_write(*args)
        completed_writes.append(args)
        if len(completed_writes) == num_writes:
            raise Outage

    monkeypatch.setattr(incremental, "write_parquet", write_then_fail)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (staging.stream_csv_ingest, staging_sql.FILE_LEDGER),
        (staging.stream_index_refresh, staging_sql.CURRENT_INDEX_VALUES),
        (monitoring.stream_contract_churn, monitoring_sql.CONTRACT_CHURN),
        (monitoring.stream_daily_cancellations, monitoring_sql.DAILY_CANCELLATIONS),
        (retention.stream_feature_enrichment, retention_sql.ENRICHED_CHANGES),
        (retention.stream_campaign_offers, retention_sql.CAMPAIGN_OFFERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replay_matches_batch_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(
    ("job_type", "sql", "writes"),
    [
        (staging.CsvIngest, staging_sql.FILE_LEDGER, 6),
        (staging.IndexRefresh, staging_sql.CURRENT_INDEX_VALUES, 3),
        (monitoring.ContractChurn, monitoring_sql.CONTRACT_CHURN, 3),
        (monitoring.ContractChurn, monitoring_sql.CONTRACT_CHURN, 4),
        (monitoring.DailyCancellations, monitoring_sql.DAILY_CANCELLATIONS, 3),
        (monitoring.DailyCancellations, monitoring_sql.DAILY_CANCELLATIONS, 4),
        (retention.FeatureEnrichment, retention_sql.ENRICHED_CHANGES, 2),
        (retention.CampaignOffers, retention_sql.CAMPAIGN_OFFERS, 2),
    ],
    ids=lambda value: "" if isinstance(value, str) else None,
)
@pytest.mark.usefixtures("small_and_large_tables")
def test_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, sql, writes
):
    rows = tables.make_edge_case_tables()[job_type.source]
    landing_dir = write_batch_files(
        tmp_path / "landing", job_type.source, rows[::2], rows[1::2]
    )
    inject_failure_after_writes(monkeypatch, writes)
    with pytest.raises(StreamingQueryException, match="Outage"):
        job_type(spark, awkward_dir, str(tmp_path)).start(
            landing_dir, 1
        ).awaitTermination()

    job = job_type(spark, awkward_dir, str(tmp_path))
    job.start(landing_dir, 1).awaitTermination()
    assert_matches_sql(job.result(), sql, awkward_dir)
    if job_type is staging.CsvIngest:
        _, expected_counts = run_sql(
            f"SELECT sum(staged), sum(rejected) FROM ({sql})", awkward_dir
        )
        assert [
            (job.staged.read().count(), job.quarantine.read().count())
        ] == expected_counts
    if job_type is staging.IndexRefresh:
        assert {row.http_status for row in job.failures.read().collect()} == {
            None,
            200,
            429,
            503,
        }


def test_replay_streams_multi_file_table_in_place(spark, tmp_path):
    batches = [
        [update(n, "A", hour=n, churn="Yes" if n == 2 else "No")] for n in range(3)
    ]
    write_batch_files(
        tmp_path / "subscriber_updates.parquet", "subscriber_updates", *batches
    )
    daily_df = replay(monitoring.DailyCancellations, spark, str(tmp_path))
    assert_rows_equal(daily_df.drop("change_date"), [(3, 0, 1, 1, 50)])


def test_late_update_does_not_reactivate_cancelled_account(
    spark, small_dir, model_location, tmp_path
):
    def process_updates(*updates: dict):
        landing_dir = write_batch_files(
            tmp_path / "landing", "subscriber_updates", list(updates)
        )
        job = retention.RiskScoring(spark, small_dir, str(tmp_path), model_location)
        job.start(landing_dir).awaitTermination()
        return job.result()

    process_updates(
        update(1, "gone", 1), update(2, "back", 1, churn="Yes"), update(3, None, 1)
    )
    latest_updates = [
        update(5, "back", 5, tenure=30),
        update(6, "odd", 5, contract="Ten year"),
    ]
    process_updates(update(4, "gone", 5, churn="Yes"), *latest_updates)
    scores_df = process_updates(
        update(7, "gone", 2, delay=200), update(8, "back", 2, delay=200)
    )

    batch_scores_df = ChurnModel.load(spark, model_location).score_accounts(
        tables.table(spark, "subscriber_updates", latest_updates),
        load(spark, small_dir, "price_index"),
    )
    assert_rows_equal(scores_df, batch_scores_df.select(*scores_df.columns).collect())
    assert dict(scores_df.select("customer_id", "scored").collect()) == {
        "back": True,
        "odd": False,
    }
