"""Pipeline stages from landed files to scores, each runnable as a standalone job.

A stage depends only on the paths passed to it. It fails fast if an input is missing, overwrites
only its own outputs, and returns their paths. The ``tables`` argument is a staging folder or any
folder containing ``subscribers`` and ``price_index``.
"""

from pyspark.sql import DataFrame, SparkSession

from stayrate import schema
from stayrate.concurrency import side_by_side
from stayrate.functions.labels import is_active
from stayrate.models.churn_model import ChurnModel
from stayrate.models.learners import PRODUCTION_LEARNER, Learner
from stayrate.models.study import Study
from stayrate.operators.features import DEFAULT_ANCHOR, SnapshotAnchor
from stayrate.plans import exploration, features, ingestion, training
from stayrate.sources import landing, storage
from stayrate.sources.csv_files import read_csv
from stayrate.sources.storage import join_path
from stayrate.sources.tables import (
    create_dataframe,
    load,
    get_table_path,
    resolve_table_source,
    write_parquet,
)

Outputs = dict[str, str]

_REPORT_TABLES = {
    "findings": "findings",
    "contract_mix": "churn_by_contract",
    "internet_mix": "churn_by_internet_service",
    "box_stats": "bill_box_stats",
    "histogram": "tenure_histogram",
    "grid": "tenure_bill_grid",
}
_DIAGNOSTIC_TABLES = {
    "outcome": "outcome",
    "confusion": "confusion_matrix",
    "importance": "feature_importance",
    "density": "score_density",
    "roc": "roc_curve",
}


def _require_inputs(spark: SparkSession, *locations: str) -> None:
    for location in locations:
        if not storage.exists(spark, location):
            raise FileNotFoundError(
                f"this stage needs {location}, which does not exist"
            )


def _load_accounts_and_index(spark: SparkSession, tables: str) -> list[DataFrame]:
    table_names = ("subscribers", "price_index")
    _require_inputs(
        spark, *(resolve_table_source(spark, tables, name) for name in table_names)
    )
    return [load(spark, tables, name) for name in table_names]


def _build_output_paths(folder: str, table_names: dict[str, str]) -> Outputs:
    return {name: join_path(folder, table) for name, table in table_names.items()}


def land(spark: SparkSession, responses: str, output: str) -> Outputs:
    """Write the latest valid response for the headline price index as CSV."""
    _require_inputs(spark, responses)
    outputs = _build_output_paths(
        output, {"index": "price_index", "failures": "failed_responses"}
    )
    if not ingestion.land_index(
        landing.index_responses(spark, responses), *outputs.values()
    ):
        raise ValueError(f"{responses} holds no usable answer for the headline index")
    return outputs


def stage(spark: SparkSession, accounts: str, index: str, output: str) -> Outputs:
    """Parse the account lines and landed index into typed tables, and quarantine rejected lines."""
    _require_inputs(spark, accounts, index)
    lines = landing.account_lines(spark, accounts)
    staged_paths = ingestion.stage(lines, index, ingestion.STAGING_NAMESPACE, output)
    table_names = {
        "accounts": "accounts",
        "index": "price_index",
        "rejected": "rejected_lines",
    }
    return {name: staged_paths[table] for name, table in table_names.items()}


def freeze(
    spark: SparkSession,
    tables: str,
    output: str,
    anchor: SnapshotAnchor = DEFAULT_ANCHOR,
) -> Outputs:
    """Export the feature view as the CSV snapshot that the ``model`` stage reads."""
    features.freeze(
        features.publish(*_load_accounts_and_index(spark, tables), anchor=anchor),
        output,
    )
    return {"snapshot": output}


def report(
    spark: SparkSession,
    tables: str,
    output: str,
    anchor: SnapshotAnchor = DEFAULT_ANCHOR,
) -> Outputs:
    """Write the key findings and the chart tables."""
    view = features.publish(*_load_accounts_and_index(spark, tables), anchor=anchor)
    exploration.write_report(view, output)
    return _build_output_paths(output, _REPORT_TABLES)


def model(
    spark: SparkSession,
    snapshot: str,
    output: str,
    anchor: SnapshotAnchor = DEFAULT_ANCHOR,
    learner: Learner = PRODUCTION_LEARNER,
) -> Outputs:
    """Fit and save one model, and write its holdout diagnostics and the scored roster."""
    _require_inputs(spark, snapshot)
    outputs = _build_output_paths(
        output, {"model": "model", "roster": "roster"} | _DIAGNOSTIC_TABLES
    )
    study = Study.of_features(features.read_snapshot(spark, snapshot), anchor=anchor)
    study.fit(learner).save(outputs["model"])
    saved_model = ChurnModel.load(spark, outputs["model"])
    training.evaluate_holdout(study, saved_model, output)
    training.export_roster(study, saved_model, outputs["roster"])
    return outputs


def rescore(
    spark: SparkSession, tables: str, model_location: str, output: str
) -> Outputs:
    """Score all active accounts with a saved model."""
    accounts, price_index = _load_accounts_and_index(spark, tables)
    saved_model = ChurnModel.load(spark, model_location)
    scores = saved_model.score_accounts(accounts.filter(is_active()), price_index)
    columns = ["customer_id", "scored", "churn_risk_score", "predicted_churn"]
    write_parquet(scores.select(columns), output)
    return {"scores": output}


def stage_by_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six stages in sequence and return the row counts of their main outputs."""
    folder = storage.new_run_folder(spark, "stages")
    csv_path = get_table_path(data_dir, "subscriber_csv")
    staging_dir = join_path(folder, "staged")
    outputs = {"land": land(spark, get_table_path(data_dir, "index_responses"), folder)}
    outputs["stage"] = stage(spark, csv_path, outputs["land"]["index"], staging_dir)
    outputs["freeze"] = freeze(spark, staging_dir, join_path(folder, "snapshot"))
    outputs["report"] = report(spark, staging_dir, join_path(folder, "report"))
    outputs["model"] = model(
        spark, outputs["freeze"]["snapshot"], join_path(folder, "modelling")
    )
    outputs["rescore"] = rescore(
        spark, staging_dir, outputs["model"]["model"], join_path(folder, "scores")
    )

    csv_schemas = {
        outputs["land"]["index"]: schema.PRICE_INDEX,
        outputs["freeze"]["snapshot"]: schema.FEATURES,
        outputs["model"]["roster"]: schema.ROSTER,
    }
    excluded = {"failures", "findings", "model", "outcome", "density", "roc"}
    output_keys = [
        (step, name)
        for step in outputs
        for name in outputs[step]
        if name not in excluded
    ]

    def count_rows(output_key: tuple[str, str]) -> tuple[str, str, int]:
        location = outputs[output_key[0]][output_key[1]]
        if location in csv_schemas:
            return *output_key, read_csv(spark, csv_schemas[location], location).count()
        return *output_key, spark.read.parquet(location).count()

    output_schema = schema.build_schema(
        stage=schema.TEXT, output_name=schema.TEXT, row_count=schema.LONG
    )
    return create_dataframe(
        spark, output_schema, side_by_side(spark, count_rows, output_keys)
    )
