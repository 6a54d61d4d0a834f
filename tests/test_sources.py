"""Tests for landing files, CSV exports, the catalog, the database and the scratch directory."""

import datetime as dt
import itertools
import os
from types import SimpleNamespace

import pytest

from stayrate.operators import features, price_index
from stayrate.plans.features import publish
from stayrate.plans.sharing import SharedFeatures
from stayrate.schema import FEATURES, PRICE_INDEX
from stayrate.sources import storage
from stayrate.sources.tables import write_parquet
from tests import tables
from tests.comparing import assert_rows_equal
from tests.tables import make_account, make_response_body, make_response, table

JANUARY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("write", [write_parquet])
def test_write_refuses_to_overwrite_non_table_paths(spark, tmp_path, write):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert notes_file.read_text() == "keep"


def test_publish_replaces_existing_view_and_reports_malformed_totals(spark, caplog):
    spark.range(1).createOrReplaceTempView("published")
    rows = [
        make_account("A", total_charges="n/a"),
        make_account("B", total_charges=" "),
    ]
    publish(
        table(spark, "subscribers", rows), table(spark, "price_index", []), "published"
    )
    assert spark.table("published").columns == FEATURES.names
    malformed_df = spark.table("published_malformed_totals")
    assert_rows_equal(malformed_df.select("customer_id", "raw_total"), [("A", "n/a")])
    assert "1 lifetime totals are not numbers" in caplog.text


def test_duplicate_index_month_raises(spark):
    index_df = table(
        spark,
        "price_index",
        tables.make_price_index_rows(2) + tables.make_price_index_rows(1),
    )
    with pytest.raises(ValueError, match="repeats the month 2024-01-01"):
        price_index.require_unique_months(index_df)
    with pytest.raises(Exception, match="repeats the month 2024-01-01"):
        features.with_signup_index(
            table(spark, "subscribers", [make_account("A")]), index_df
        ).collect()


def make_stub_session(
    master: str, checkpoint_dir: str | None = None
) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_uses_configured_checkpoint_dir_or_local_fallback():
    cluster_session = make_stub_session("yarn", "hdfs:///scratch")
    assert storage.new_run_folder(cluster_session, "job").startswith(
        "hdfs:///scratch/job-"
    )
    local_session = make_stub_session("local[2]")
    assert os.path.isdir(storage.get_scratch_root(local_session))
    assert storage.get_scratch_root(local_session) == storage.get_scratch_root(
        local_session
    )
