"""Tests for incrementally loaded tables, including replays and interrupted writes."""

import datetime as dt
import random
import re

import pytest

from stayrate.plans import campaigns, ingestion, ingestion_sql
from stayrate.schema import INT, LONG, SUBSCRIBERS, TEXT, build_schema
from stayrate.sources.incremental import (
    BatchTable,
    ProcessedFileTracker,
    KeyedTable,
    TotalsTable,
)
from stayrate.sources.tables import create_dataframe, load
from tests import tables
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.tables import make_account, update

VERSIONED_SCHEMA = build_schema(key=TEXT, version=INT, value=TEXT)


def make_keyed_table(spark, tmp_path, **options) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"], **options
    )


def simulate_partial_write(output_dir) -> None:
    # Fake a truncated Parquet file left by an interrupted writer.
    output_dir.mkdir()
    (output_dir / "part-0.parquet").write_text("PAR1 cut off")


@pytest.mark.parametrize(
    "options", [{}, {"rewrite_bytes": 0, "max_pending": 2}], ids=str
)
def test_upsert_keeps_highest_version_regardless_of_load_order(
    spark, tmp_path, options
):
    rng = random.Random(2)
    table = make_keyed_table(spark, tmp_path, **options)
    expected = {}
    for load_no in range(5):
        rows = [
            (rng.choice("aaabcdef"), rng.randrange(4), f"load {load_no}")
            for _ in range(9)
        ]
        table.upsert(create_dataframe(spark, VERSIONED_SCHEMA, rows))
        for row in rows:
            expected[row[0]] = max(row, expected.get(row[0], row))
        assert_rows_equal(table.read(), expected.values())


def test_large_table_is_rewritten_only_after_max_pending_loads(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, rewrite_bytes=0, max_pending=2)
    for version in range(4):
        table.upsert(create_dataframe(spark, VERSIONED_SCHEMA, [("a", version, "x")]))
    superseded_dirs = {"full-1", "changes-2", "changes-3"}
    assert {path.name for path in tmp_path.iterdir()} == superseded_dirs | {"full-4"}
    assert set(table.superseded()) == {str(tmp_path / name) for name in superseded_dirs}


def test_small_loads_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, rewrite_bytes=0, max_pending=2)
    table.seed(spark.range(20_000).selectExpr("md5(string(id)) AS key"))
    for version in range(6):
        table.upsert(
            create_dataframe(
                spark, VERSIONED_SCHEMA, [("a", version, "x"), (f"b{version}", 0, "x")]
            )
        )
    active_dirs = set(map(str, tmp_path.iterdir())) - set(table.superseded())
    assert active_dirs == {
        str(tmp_path / name) for name in ("full-0", "merged-5", "changes-6")
    }
    upserted_df = table.read().dropna().drop("value")
    assert_rows_equal(
        upserted_df, [("a", 5), *((f"b{version}", 0) for version in range(6))]
    )


def test_small_batch_lookup_pushes_down_part_filter(spark, tmp_path, capsys):
    table = make_keyed_table(spark, tmp_path)
    table.seed(spark.range(1_000).selectExpr("string(id) AS key"))
    batch_df = create_dataframe(
        spark, VERSIONED_SCHEMA, [("7", 1, "x"), ("unknown", 1, "x")]
    )
    table.effect_of(batch_df).explain()
    assert re.search(
        r"PushedFilters: \[In\(part_no, \[\d+,\d+\]\)", capsys.readouterr().out
    )
    assert_rows_equal(table.look_up(batch_df), [("7", None, None)])


def test_file_is_retried_until_processed_successfully(spark, tmp_path):
    tracker = ProcessedFileTracker(spark, str(tmp_path / "ledger"), SUBSCRIBERS)
    feed_dir = tmp_path / "feed"
    tables.write_parquet_file(
        feed_dir / "1.parquet", "subscribers", [make_account("A")]
    )
    with pytest.raises(InterruptedError), tracker.new_rows(str(feed_dir)):
        raise InterruptedError
    for name, expected in [("2", "AB"), ("3", "B")]:
        tables.write_parquet_file(
            feed_dir / f"{name}.parquet", "subscribers", [make_account("B")]
        )
        with tracker.new_rows(str(feed_dir)) as new_df:
            assert_rows_equal(new_df.select("customer_id"), zip(expected))


def test_partial_write_is_ignored_then_overwritten(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.seed(
        create_dataframe(spark, VERSIONED_SCHEMA, [("a", 1, "first")]).drop("version")
    )
    simulate_partial_write(tmp_path / "full-1")
    assert_rows_equal(table.read(), [("a", None, "first")])
    table.upsert(create_dataframe(spark, VERSIONED_SCHEMA, [("a", -5, "second")]))
    table.seed(create_dataframe(spark, VERSIONED_SCHEMA, [("b", 1, "too late")]))
    assert_rows_equal(table.read(), [("a", -5, "second")])


def test_effect_of_returns_retractions_and_additions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, rewrite_bytes=0)
    table.upsert(
        create_dataframe(
            spark,
            VERSIONED_SCHEMA,
            [("a", 1, "-"), ("b", 5, "-"), ("untouched", 1, "-")],
        )
    )
    table.upsert(create_dataframe(spark, VERSIONED_SCHEMA, [("a", 2, "-")]))
    batch_rows = [("a", 3, "-"), ("a", 4, "-"), ("b", 1, "late"), ("c", 1, "-")]
    changelog_df = table.effect_of(
        create_dataframe(spark, VERSIONED_SCHEMA, batch_rows)
    ).drop("value")
    assert_rows_equal(
        changelog_df,
        [("a", 2, -1), ("a", 4, 1), ("b", 5, -1), ("b", 5, 1), ("c", 1, 1)],
    )


def test_batch_append_is_idempotent_and_deduplicates_ids(spark, tmp_path):
    schema = build_schema(id=LONG)
    table = BatchTable(spark, str(tmp_path), schema)
    simulate_partial_write(tmp_path / "batch-1")
    for batch_id, ids in [
        (0, [1, 5, 5]),
        (1, [5, 3]),
        (1, [5, 3]),
        (2, []),
        (10, [3, 9, 1]),
    ]:
        batch_df = create_dataframe(spark, schema, zip(ids))
        table.append(table.unseen(batch_df, "id", batch_id), batch_id)
    assert_rows_equal(table.read(), zip([1, 3, 5, 9]))
    assert_rows_equal(table.read_last(), [(9,)])


def append_unseen_ids(table: BatchTable, batch_id: int, ids: list[int]) -> set[str]:
    """Append the unseen ids and return the names of the batches scanned for duplicates."""
    unseen_df = table.unseen(
        create_dataframe(table.spark, table.columns, zip(ids)), "id", batch_id
    )
    table.append(unseen_df, batch_id)
    return {path.split("/")[-2] for path in unseen_df.inputFiles()}


def test_only_batches_with_overlapping_id_ranges_are_scanned(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), build_schema(id=LONG))
    for batch_id in range(4):
        assert (
            append_unseen_ids(table, batch_id, [100 * batch_id, 100 * batch_id + 9])
            == set()
        )
    assert append_unseen_ids(table, 4, [105, 109, 400]) == {"batch-1"}
    assert_rows_equal(table.read_batch(4), zip([105, 400]))


def test_deduplicates_with_truncated_or_missing_id_range_metadata(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), build_schema(id=LONG))
    append_unseen_ids(table, 0, [1])
    # Fake a truncated id range metadata file left by an interrupted writer.
    (tmp_path / "_id_spans" / "1.json").write_text("[[0, 1")
    append_unseen_ids(table, 1, [1, 2])
    append_unseen_ids(table, 1, [70])
    append_unseen_ids(table, 2, [2, 3])
    table.append(create_dataframe(spark, table.columns, [(50,)]), 3)
    append_unseen_ids(table, 4, [1, 50, 60])
    assert_rows_equal(table.read(), zip([1, 2, 3, 50, 60]))


def test_replayed_batch_updates_totals_once(spark, tmp_path):
    schema = build_schema(key=TEXT, amount=LONG)
    totals = TotalsTable(spark, str(tmp_path), schema, ["key"])
    for batch_id, rows in [
        (0, [("a", 2), (None, 3)]),
        (1, [(None, -1)]),
        (1, [(None, -1)]),
    ]:
        totals.add(create_dataframe(spark, schema, rows), batch_id)
    assert_rows_equal(totals.read(), [("a", 2), (None, 2)])


def test_merging_updates_is_idempotent(spark, awkward_dir, tmp_path):
    updates_df = load(spark, awkward_dir, "subscriber_updates")
    for num_loads in (3, 1):
        store = ingestion.AccountStore(spark, str(tmp_path))
        store.accounts.seed(load(spark, awkward_dir, "subscribers"))
        store.catch_up(updates_df, num_loads)
        assert_matches_sql(store.read(), ingestion_sql.MERGED_ACCOUNTS, awkward_dir)
        invalid_updates_sql = (
            f"FROM subscriber_updates EXCEPT {ingestion_sql.VALID_UPDATES}"
        )
        assert_matches_sql(store.quarantine.read(), invalid_updates_sql, awkward_dir)


def test_stale_response_does_not_overwrite_merged_month(spark, tmp_path):
    index_table = ingestion.get_index_table(spark, str(tmp_path))
    for fetch_id, hour, value in [(1, 9, "2"), (2, 1, "1"), (1, 9, "2"), (3, 10, ".")]:
        response = tables.make_response(
            fetch_id, hour, tables.make_response_body(("2024-01-01", value))
        )
        ingestion.merge_index(
            index_table, tables.table(spark, "index_responses", [response])
        )
    assert_rows_equal(index_table.read().select("cpi_value"), [(2,)])


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def run_backfill(
        dir_name: str, start_day: int, end_day: int, updates: list[dict]
    ) -> None:
        data_dir = tables.write(
            tmp_path / dir_name,
            subscribers=[make_account("A")],
            subscriber_updates=updates,
            risk_scores=[{"customer_id": "A", "score": 0.9}],
        )
        date_range = dt.date(2024, 1, start_day), dt.date(2024, 1, end_day)
        campaigns.backfill_hit_lists(
            spark, data_dir, *date_range, str(tmp_path / "lists")
        )

    run_backfill("before", 1, 4, [])
    run_backfill("after", 2, 3, [update(1, "A", hour=26, churn="Yes")])
    hit_lists_df = spark.read.parquet(str(tmp_path / "lists"))
    assert sorted(row.run_date.day for row in hit_lists_df.collect()) == [1, 2, 4]


def test_partial_backfill_matches_full_backfill(spark, small_dir, tmp_path):
    def backfill_and_collect(start_day: int, end_day: int) -> list:
        date_range = dt.date(2024, 1, start_day), dt.date(2024, 1, end_day)
        campaigns.backfill_hit_lists(spark, small_dir, *date_range, str(tmp_path))
        return spark.read.parquet(str(tmp_path)).collect()

    full_backfill_rows = backfill_and_collect(8, 13)
    assert_rows_equal(backfill_and_collect(10, 12), full_backfill_rows)
