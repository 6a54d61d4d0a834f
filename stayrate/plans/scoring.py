"""Batch scoring with a saved model, for nightly runs and uploaded account lists."""

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrate.functions.labels import is_active, is_flagged
from stayrate.models.churn_model import ChurnModel
from stayrate.models.offers import price_annual_offers
from stayrate.operators import changes
from stayrate.plans.ingestion import AccountStore
from stayrate.plans.training import train
from stayrate.schema import (
    DATE,
    DOUBLE,
    BOOLEAN,
    LONG,
    SUBSCRIBER_UPDATES,
    TEXT,
    build_schema,
)
from stayrate.sources import account_csv, storage
from stayrate.sources.incremental import ProcessedFileTracker, KeyedTable
from stayrate.sources.storage import join_path, new_run_folder
from stayrate.sources.tables import (
    create_dataframe,
    load,
    read_parquet,
    stored,
    get_table_path,
    resolve_table_source,
    write_parquet,
)

RESCORE_DATES = (dt.date(2024, 1, 15), dt.date(2024, 1, 16))

NIGHTLY_SCORES = build_schema(
    run_date=DATE,
    customer_id=TEXT,
    update_id=LONG,
    scored=BOOLEAN,
    churn_risk_score=DOUBLE,
    on_hit_list=BOOLEAN,
)


def read_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores of all nightly runs that ``rescore`` has written to ``folder``."""
    history = read_parquet(spark, NIGHTLY_SCORES, join_path(folder, "history"))
    return history.select(*NIGHTLY_SCORES.names)


def _get_latest_scores_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the last-write-wins table of scores. A null ``run_date`` marks a deleted score."""
    return KeyedTable(
        spark, join_path(folder, "newest"), NIGHTLY_SCORES, ["customer_id"], order=[]
    )


def read_latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read each account's score from the latest nightly run in which it was active."""
    return (
        _get_latest_scores_table(spark, folder).read().filter(F.isnotnull("run_date"))
    )


def load_accounts_as_of(
    spark: SparkSession, data_dir: str, moment: dt.datetime, folder: str
) -> DataFrame:
    """Return each account as known at ``moment``, with the ``update_id`` of that version.

    Account state is maintained incrementally in ``folder``: only changes that arrived or were
    stored since the previous run are merged. The state is rebuilt if ``moment`` is not later than
    the previous run's, the snapshot has changed, or the previous run was interrupted, so a rerun
    always reflects the current inputs.
    """
    fingerprint = storage.fingerprint(
        spark, resolve_table_source(spark, data_dir, "subscribers")
    )
    state_path = join_path(folder, "carried.json")
    state_json = (
        storage.read_text(spark, state_path)
        if storage.exists(spark, state_path)
        else ""
    )
    state = json.loads(state_json or "{}")
    if state.get("snapshot") != fingerprint or state["until"] >= moment.isoformat():
        state = {"snapshot": fingerprint, "name": uuid.uuid4().hex}
    storage.write_text(spark, state_path, "")

    store_path = join_path(folder, state["name"])
    updates_path = get_table_path(data_dir, "subscriber_updates")
    store = AccountStore(spark, store_path)
    store.accounts.seed(
        load(spark, data_dir, "subscribers").dropna(subset="customer_id")
    )
    if storage.exists(spark, updates_path):
        tracker = ProcessedFileTracker(
            spark, join_path(store_path, "merged_files"), SUBSCRIBER_UPDATES
        )
        with tracker.new_rows(updates_path) as updates:
            if "until" in state:
                was_known = changes.arrived_before(
                    dt.datetime.fromisoformat(state["until"])
                )
                pending_updates = load(spark, data_dir, "subscriber_updates").filter(
                    ~was_known
                )
                updates = updates.union(pending_updates)
            is_eligible = changes.is_valid_change() & changes.arrived_before(moment)
            store.accounts.upsert(updates.filter(is_eligible))
    else:
        store.accounts.upsert(create_dataframe(spark, SUBSCRIBER_UPDATES))
    storage.write_text(
        spark, state_path, json.dumps(state | {"until": moment.isoformat()})
    )
    return store.read()


def rescore(
    spark: SparkSession,
    data_dir: str,
    model_location: str,
    run_date: dt.date,
    folder: str,
) -> None:
    """Score the accounts known to be active as of the nightly run on ``run_date``.

    Rerunning a date overwrites only that partition and retracts the scores it no longer contains.
    Backfilling an earlier date never overwrites an account's newer score.
    """
    model = ChurnModel.load(spark, model_location)
    cutoff = dt.datetime.combine(run_date, changes.NIGHTLY_RUN_TIME)
    accounts = load_accounts_as_of(
        spark, data_dir, cutoff, join_path(folder, "accounts")
    )
    scores = model.score_accounts(
        accounts.filter(is_active()), load(spark, data_dir, "price_index")
    )
    on_hit_list = is_flagged("churn_risk_score").eqNullSafe(True).alias("on_hit_list")

    history_path = join_path(folder, "history")
    partition = f"run_date={run_date}"
    is_after_last_run = all(
        entry < partition for entry in storage.list_dir(spark, history_path)
    )
    run_scores = stored(
        scores.select(
            "customer_id", "update_id", "scored", "churn_risk_score", on_hit_list
        ),
        join_path(history_path, partition),
    )
    date = F.lit(run_date.isoformat()).cast(DATE)
    latest_table = _get_latest_scores_table(spark, folder)
    if is_after_last_run:
        latest_table.upsert(run_scores.withColumn("run_date", date))
        return
    key = ["customer_id"]
    affected_ids = (
        latest_table.read()
        .filter(F.col("run_date") == date)
        .select(key)
        .union(run_scores.select(key))
    )
    affected_history = affected_ids.distinct().join(
        read_score_history(spark, folder), key, "left"
    )
    latest_table.upsert(changes.latest_per_key(affected_history, key, ["run_date"]))


def score_lists(
    lines: DataFrame, price_index: DataFrame, model_location: str, folder: str
) -> DataFrame:
    """Score uploaded CSV lines, write ``scored_lists`` and ``rejected_lines``, and return the scores."""
    model = ChurnModel.load(lines.sparkSession, model_location)
    checked_lines = stored(
        account_csv.check_lines(lines), new_run_folder(lines.sparkSession, "lines")
    )
    write_parquet(
        account_csv.rejected(checked_lines), join_path(folder, "rejected_lines")
    )
    scores = model.score_accounts(
        account_csv.accepted(checked_lines, "line_id", "file_name", "line_no"),
        price_index,
    ).select(
        *("line_id", "file_name", "line_no", "customer_id", "churn"),
        *("scored", "churn_risk_score", "predicted_churn"),
    )
    return stored(scores, join_path(folder, "scored_lists"))


def nightly_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active accounts on two consecutive run dates with the same saved model."""
    folder = new_run_folder(spark, "nightly-scores")
    model_location = join_path(folder, "model")
    train(spark, data_dir, model_location)
    for run_date in RESCORE_DATES:
        rescore(spark, data_dir, model_location, run_date, folder)
    return read_score_history(spark, folder)


def score_uploaded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed account CSV lines with a model trained on the snapshot."""
    folder = new_run_folder(spark, "scored-lists")
    model_location = join_path(folder, "model")
    train(spark, data_dir, model_location)
    lines = load(spark, data_dir, "subscriber_csv")
    price_index = load(spark, data_dir, "price_index")
    return score_lists(lines, price_index, model_location, folder).drop(
        "file_name", "line_no"
    )


def annual_contract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gain from a discounted annual contract for each active month-to-month account."""
    model_location = new_run_folder(spark, "model")
    train(spark, data_dir, model_location)
    accounts = load(spark, data_dir, "subscribers")
    price_index = load(spark, data_dir, "price_index")
    return price_annual_offers(
        ChurnModel.load(spark, model_location), accounts, price_index
    )
