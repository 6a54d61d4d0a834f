"""Command-line interface with one subcommand per ad hoc or scheduled job."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from stayrate.models import learners
from stayrate.operators import profiling, sampling
from stayrate.operators.features import DEFAULT_ANCHOR, SnapshotAnchor
from stayrate.plans import (
    campaigns,
    evaluation,
    exploration,
    features,
    full_run,
    history,
    inference,
    ingestion,
    preparation,
    quality,
    scoring,
    sharing,
    stages,
    training,
)
from stayrate.session import build_session
from stayrate.sources import csv_files, landing
from stayrate.sources.database import Database
from stayrate.sources.storage import join_path
from stayrate.sources.tables import load, write_parquet
from stayrate.streaming import job, monitoring, retention, staging

Arguments = argparse.Namespace

QUERY_MODULES = (
    *(
        ingestion,
        quality,
        features,
        exploration,
        inference,
        preparation,
        training,
        evaluation,
    ),
    *(
        campaigns,
        scoring,
        history,
        sharing,
        stages,
        full_run,
        staging,
        monitoring,
        retention,
    ),
)
STREAMS = {
    "csv-ingest": staging.CsvIngest,
    "index-refresh": staging.IndexRefresh,
    "contract-churn": monitoring.ContractChurn,
    "daily-cancellations": monitoring.DailyCancellations,
    "feature-enrichment": retention.FeatureEnrichment,
    "campaign-offers": retention.CampaignOffers,
    "risk-scoring": retention.RiskScoring,
}
SEARCHES = {"short": learners.short_search, "full": learners.full_search}
# Standalone stages: command name -> (stage function, *path argument names).
STAGES = {
    "land": (stages.land, "responses", "output"),
    "stage": (stages.stage, "accounts", "index", "output"),
    "freeze": (stages.freeze, "tables", "output"),
    "report": (stages.report, "tables", "output"),
    "model": (stages.model, "snapshot", "output"),
    "score-active": (stages.rescore, "tables", "model", "output"),
}
WRITERS = {"parquet": write_parquet, "csv": csv_files.write_csv}

_MAX_DISPLAY_ROWS = 50
_PATH_ARG_HELP = {
    "tables": "folder that holds the input tables as NAME.parquet, or the output of 'stage'",
    "accounts": "landed account CSV files, or a *.parquet table of their lines",
    "responses": "landed index JSON files, or a *.parquet table of the requests",
    "index": "the index CSV that 'land' wrote",
    "snapshot": "the feature snapshot that 'freeze' wrote",
    "model": "location of the saved model",
    "landing": "folder in which the stream's Parquet files land",
    "output": "folder for everything that the command writes",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir)`` functions by name, excluding shared loaders."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith(("_", "load"))
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _anchor_from_args(args: Arguments) -> SnapshotAnchor:
    return SnapshotAnchor(args.snapshot_date, args.index_level)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named query and show its first rows or write the full result."""
    result_df = discover_queries()[args.name](spark, args.tables)
    if not args.output:
        return result_df
    WRITERS[args.format](result_df, join_path(args.output, args.name))
    return None


def _inspect_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the shape, columns, inferred types and first values of any CSV files."""
    return profiling.describe_columns(csv_files.explore_csv(spark, args.files))


def _run_pipeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline from landed files to the scored roster, or resume a stopped run."""
    split_config = sampling.SplitConfig(args.train_share, args.folds, args.seed)
    paths = args.accounts, args.responses, args.output
    return full_run.RosterRun(
        spark, *paths, SEARCHES[args.search], split_config, _anchor_from_args(args)
    ).run()


def _run_stage(spark: SparkSession, args: Arguments) -> None:
    stage, *path_args = STAGES[args.command]
    options = {"anchor": _anchor_from_args(args)} if "snapshot_date" in args else {}
    outputs = stage(
        spark, *(getattr(args, path_arg) for path_arg in path_args), **options
    )
    for name, path in outputs.items():
        print(f"{name:14}{path}")


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Save the accounts and price index as catalog tables and create a persistent feature view."""
    tables = (load(spark, args.tables, name) for name in ("subscribers", "price_index"))
    sharing.SharedFeatures(args.namespace, args.view).publish(
        *tables, args.output, _anchor_from_args(args)
    )


def _write_database_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Snapshot the features and write the report directly from a relational database."""
    database = Database.from_environment(spark)
    tables = (args.accounts_table, args.index_table)
    return exploration.write_report_from_database(spark, database, args.output, *tables)


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on earlier snapshots, then write and evaluate predictions for later ones."""
    tables = (
        load(spark, args.tables, name) for name in ("subscriber_history", "price_index")
    )
    return history.backtest(*tables, args.output, args.test_from)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the gradient boosting model on the snapshot and save it as a new version."""
    learner = learners.GradientBoosting(args.trees, args.depth)
    training.train(spark, args.tables, args.model, learner, _anchor_from_args(args))


def _merge_updates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the change feed into a stored copy of the snapshot."""
    return ingestion.merge_updates(spark, args.tables, args.output, args.loads)


def _rescore(spark: SparkSession, args: Arguments) -> None:
    """Use the saved model to score accounts that are active as of a date's nightly run."""
    scoring.rescore(spark, args.tables, args.model, args.run_date, args.output)


def _score_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score delivered account lists with the saved model."""
    lines_df = landing.account_lines(spark, args.accounts)
    price_index_df = load(spark, args.tables, "price_index")
    return scoring.score_lists(lines_df, price_index_df, args.model, args.output)


def _write_hit_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the daily hit lists for a date range using each night's point-in-time data."""
    return campaigns.backfill_hit_lists(
        spark, args.tables, args.first, args.last, args.output
    )


def _run_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process files that landed since the last run, or monitor the directory continuously."""
    options = {"model_location": args.model} if args.model else {}
    stream_job = STREAMS[args.job](spark, args.tables, args.output, **options)
    stream_job.start(args.landing, args.files_per_batch, args.every).awaitTermination()
    return stream_job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="stayrate", description="Subscriber churn analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=_run_stage if name in STAGES else action)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    query = add_command("query", _run_query, "tables")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'stayrate list'"
    )
    query.add_argument(
        "--output", help="folder to write the whole result in, under its name"
    )
    query.add_argument("--format", choices=WRITERS, default="parquet")

    add_command("inspect", _inspect_csv).add_argument(
        "files", help="a CSV file or a folder of them"
    )

    run = add_command("run", _run_pipeline, "accounts", "responses", "output")
    split = sampling.DEFAULT_SPLIT
    run.add_argument(
        "--search", choices=SEARCHES, default="full", help="settings to compare"
    )
    run.add_argument("--train-share", type=Fraction, default=split.train_share)
    run.add_argument("--folds", type=int, default=split.folds)
    run.add_argument("--seed", type=int, default=split.seed)

    train = add_command("train", _train, "tables", "model")
    train.add_argument("--trees", type=int, default=learners.PRODUCTION_LEARNER.trees)
    train.add_argument("--depth", type=int, default=learners.PRODUCTION_LEARNER.depth)

    stage_parsers = {name: add_command(name, *stage) for name, stage in STAGES.items()}

    publish = add_command("publish", _publish, "tables", "output")
    publish.add_argument("--namespace", default=sharing.SHARED_NAMESPACE)
    publish.add_argument("--view", default=features.FEATURE_VIEW)

    database_report = add_command("database-report", _write_database_report, "output")
    database_report.add_argument("--accounts-table", default="subscribers")
    database_report.add_argument("--index-table", default="price_index")

    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    backtest = add_command("backtest", _backtest, "tables", "output")
    backtest.add_argument(
        "--test-from", default=history.BACKTEST_START_DATE, **date_kwargs
    )

    for subparser in (
        run,
        train,
        publish,
        stage_parsers["freeze"],
        stage_parsers["report"],
        stage_parsers["model"],
    ):
        subparser.add_argument(
            "--snapshot-date", default=DEFAULT_ANCHOR.month, **date_kwargs
        )
        subparser.add_argument(
            "--index-level", type=Decimal, default=DEFAULT_ANCHOR.index_level
        )

    merge = add_command("merge-updates", _merge_updates, "tables", "output")
    merge.add_argument(
        "--loads", type=int, default=1, help="spans of arrival time to merge in"
    )

    rescore = add_command("rescore", _rescore, "tables", "model", "output")
    rescore.add_argument("--run-date", required=True, **date_kwargs)

    add_command("score-lists", _score_lists, "accounts", "tables", "model", "output")

    hit_lists = add_command("hit-lists", _write_hit_lists, "tables", "output")
    hit_lists.add_argument("--first", required=True, **date_kwargs)
    hit_lists.add_argument("--last", required=True, **date_kwargs)

    stream = add_command("stream", _run_stream, "landing", "tables", "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--model", help="location of the saved model, for risk-scoring")
    stream.add_argument("--files-per-batch", type=int, default=job.FILES_PER_BATCH)
    stream.add_argument(
        "--every", help="keep running, and look this often, as in '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32}{function.__doc__}")
        return
    if args.command == "stream" and bool(args.model) != (args.job == "risk-scoring"):
        parser.error("--model goes with the risk-scoring stream, and with no other")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayrate").setLevel(logging.INFO)
    result_df = args.action(build_session(f"stayrate {args.command}"), args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
