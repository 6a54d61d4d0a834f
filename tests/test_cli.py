"""Tests for the command-line interface."""

import pytest

from stayrate.cli import STAGES, main
from stayrate.models.churn_model import ChurnModel
from tests import tables
from tests.tables import CSV_HEADER, make_account, make_csv_line, update

pytestmark = pytest.mark.usefixtures("spark")


def run(capsys, command: str, **options) -> str:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags])
    return capsys.readouterr().out


def test_query_prints_or_writes_results(capsys, small_dir, tmp_path):
    assert "Retained MRR" in run(capsys, "query revenue_summary", tables=small_dir)
    run(
        capsys, "query revenue_summary", tables=small_dir, output=tmp_path, format="csv"
    )
    [output_file] = tmp_path.glob("revenue_summary/*.csv")
    assert output_file.read_text().startswith("status,category,accounts,")


def test_inspect_profiles_arbitrary_csv(capsys, tmp_path):
    (tmp_path / "a.csv").write_text("id,Monthly.Charges\n1, 2.5\n2,NA\n")
    stdout = run(capsys, f"inspect {tmp_path}").replace(" ", "")
    assert "|Monthly.Charges|double|2|2|2.5|NA|" in stdout


def test_train_then_score(spark, capsys, small_dir, tmp_path):
    common_options = {"tables": small_dir, "model": tmp_path / "model"}
    run(capsys, "train", trees=2, depth=1, index_level="310.5", **common_options)
    assert (
        ChurnModel.load(spark, str(common_options["model"])).anchor.index_level == 310.5
    )
    run(
        capsys,
        "rescore",
        run_date="2024-01-20",
        output=tmp_path / "nightly",
        **common_options,
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "nightly/history/run_date=2024-01-20")
        ).count()
        > 400
    )

    (tmp_path / "list.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line(customer_id='B-7')}\n"
    )
    scoring_options = {"accounts": tmp_path / "list.csv", "output": tmp_path / "lists"}
    assert "B-7" in run(capsys, "score-lists", **scoring_options, **common_options)


def test_downstream_commands_read_staged_tables(spark, capsys, small_dir, tmp_path):
    def run_stage(command: str, **options) -> dict[str, str]:
        stdout = run(capsys, command, output=tmp_path / command, **options)
        return dict(line.split() for line in stdout.splitlines())

    index_path = run_stage("land", responses=f"{small_dir}/index_responses.parquet")[
        "index"
    ]
    run_stage("stage", accounts=f"{small_dir}/subscriber_csv.parquet", index=index_path)
    staged_dir = tmp_path / "stage"
    model_dir = tmp_path / "model"
    assert "Two year" in run(capsys, "query churn_rate_by_contract", tables=staged_dir)
    assert (
        spark.read.parquet(run_stage("report", tables=staged_dir)["box_stats"]).count()
        == 2
    )
    run(capsys, "train", tables=staged_dir, model=model_dir, trees=2)
    run_stage("rescore", tables=staged_dir, model=model_dir, run_date="2024-01-20")
    assert spark.read.parquet(str(tmp_path / "rescore" / "history")).count() > 100


@pytest.mark.parametrize("command", STAGES)
def test_stage_with_missing_input_raises_and_writes_nothing(capsys, tmp_path, command):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        run(capsys, command, **{name: tmp_path / name for name in STAGES[command][1:]})
    assert not list(tmp_path.iterdir())


def test_updates_are_merged_into_snapshot(capsys, tmp_path):
    rows = {
        "subscribers": [make_account("OLD-1")],
        "subscriber_updates": [update(1, "NEW-1", hour=1)],
    }
    data_dir = tables.write(tmp_path / "tables", **rows)
    stdout = run(capsys, "merge-updates", tables=data_dir, output=tmp_path / "store")
    assert "OLD-1" in stdout and "NEW-1" in stdout


def test_hit_lists_for_single_date(capsys, small_dir, tmp_path):
    date_range = {"first": "2024-01-09", "last": "2024-01-09"}
    assert "2024-01-09" in run(
        capsys, "hit-lists", tables=small_dir, output=tmp_path, **date_range
    )


def test_stream_resumes_after_restart(capsys, empty_dir, tmp_path):
    paths = {
        "landing": tmp_path / "in",
        "tables": empty_dir,
        "output": tmp_path / "out",
    }
    for run_no in (1, 2):
        rows = [update(run_no, "A", hour=run_no)]
        tables.write_parquet_file(
            tmp_path / "in" / f"{run_no}.parquet", "subscriber_updates", rows
        )
        stdout = run(capsys, "stream daily-cancellations", **paths).replace(" ", "")
        assert f"|2024-01-01|{run_no}|0|1|0|" in stdout


def test_scoring_stream_requires_model(capsys):
    with pytest.raises(SystemExit):
        run(capsys, "stream risk-scoring", landing="a", tables="b", output="c")
    assert "--model goes with" in capsys.readouterr().err
