import pytest

from tests.support.awkward import random_rides
from tests.support.rows import append_parquet_file, write_csv
from tests.support.session import data_folder
from tripflow.cli import COMMANDS, main
from tripflow.plans.taxi import FARES, TRIPS


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_and_capture(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_and_capture


def test_prepare_train_and_score_end_to_end(run, tmp_path):
    rides = random_rides(60, seed=1)
    source_dir = tmp_path / "tree"
    feed_paths = write_csv(source_dir / "trips" / "a.csv", rides, TRIPS), write_csv(
        source_dir / "fares" / "a.csv", rides, FARES
    )
    assert (
        run("prepare", *feed_paths, tmp_path / "joined", "--no-success-marker")
        == "60\n"
    )
    assert (
        run("prepare-tree", source_dir, tmp_path / "joined", tmp_path / "quarantine")
        == "60\n"
    )
    assert "payment_type=CASH" in run("train", tmp_path / "joined", tmp_path / "models")
    run(
        "score",
        tmp_path / "joined",
        tmp_path / "models",
        tmp_path / "out",
        "--unseen",
        "error",
    )
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in (tmp_path / "out").glob("part-*")
        )
        == 60
    )


def test_monthly_and_streaming_training_commands(run, tmp_path):
    data_path = append_parquet_file(tmp_path, "train_rides", random_rides(60, seed=2))
    stdout = run(
        "train-monthly",
        data_path,
        tmp_path / "monthly",
        "--period",
        "2016-02-01..2016-03-01",
    )
    assert "2016-02-01" in stdout and "2016-03-01" not in stdout
    run("stream-train", data_path, tmp_path / "streamed", "--files-per-batch", 1)
    assert (tmp_path / "streamed" / "versions").exists()


def test_report_is_written_to_output_path(run, spark, tmp_path):
    assert "rows_used" in run(
        "report",
        "fit_summary",
        data_folder("awkward"),
        "--output",
        tmp_path / "summary",
    )
    assert spark.read.parquet(f"{tmp_path}/summary").count() == 1


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help_and_requires_paths(command, capsys):
    for args, exit_code, expected in (
        ([command, "--help"], 0, "usage"),
        ([command], 2, "required"),
    ):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == exit_code
        assert expected in "".join(capsys.readouterr())


def test_invalid_recipe_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["train", "data", "models", "--recipe", "absent.toml"])
    assert "absent.toml is not a usable recipe" in capsys.readouterr().err
