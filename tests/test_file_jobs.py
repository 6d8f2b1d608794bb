"""Tests for jobs that read text files, using a deliberately dirty dataset exported as text."""

from itertools import groupby
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.session import data_folder
from tripflow.jobs import end_to_end
from tripflow.jobs.landing import copy_tree
from tripflow.jobs.prepare import prepare
from tripflow.jobs.score import score
from tripflow.jobs.train import train
from tripflow.models.linear import build_coefficient_table
from tripflow.plans import Feed
from tripflow.plans.taxi import FARES, RIDE_KEY, RIDES_FEED, TAXI_RECIPE, TRIPS
from tripflow.queries.common_sql import (
    CLEAN_SCORE_RIDES,
    JOINED_COLUMNS,
    trip_fare_join_sql,
    scored_rides_sql,
)
from tripflow.queries.deliveries_sql import (
    MALFORMED_LINES,
    RIDES_JOINED_FROM_LINES,
    IS_VISIBLE_FILE,
)
from tripflow.sources.delimited import (
    read_headerless_lines,
    read_by_position,
    write_csv_with_header,
)
from tripflow.sources.formats import LANDED

# One file's rows start at line 2. A file on disk always starts at line 1, so pad it with a blank line.
WHOLE_FILES_SQL = """SELECT file_path, line_no, line_text FROM csv_lines
                 UNION ALL SELECT file_path, 1, '' FROM csv_lines GROUP BY file_path HAVING min(line_no) > 1"""


@pytest.fixture
def dirty():
    return data_folder("awkward")


@pytest.fixture
def as_files(spark, dirty, tmp_path):
    def export_csv(table: str, feed: Feed) -> str:
        write_csv_with_header(
            spark.read.parquet(f"{dirty}/{table}.parquet").select(*feed.names),
            f"{tmp_path}/{table}",
        )
        return f"{tmp_path}/{table}"

    return export_csv


@pytest.fixture
def tree(dirty, tmp_path) -> Path:
    lines = collect_rows(
        run_sql(
            dirty,
            f"SELECT file_path, line_text FROM ({WHOLE_FILES_SQL}) ORDER BY file_path, line_no",
        )
    )
    for file_path, file_lines in groupby(lines, key=lambda line: line[0]):
        (tmp_path / "tree" / file_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / file_path).write_bytes(
            "".join(f"{text}\n" for _, text in file_lines).encode()
        )
    return tmp_path / "tree"


def test_prepare(spark, dirty, as_files, tmp_path):
    prepare(
        spark, as_files("trips", TRIPS), as_files("fares", FARES), f"{tmp_path}/out"
    )
    assert_matches_sql(
        read_by_position(spark, f"{tmp_path}/out", TAXI_RECIPE.joined),
        dirty,
        f"SELECT {JOINED_COLUMNS} FROM {trip_fare_join_sql()}",
    )


def test_train(spark, dirty, as_files, tmp_path):
    model = train(spark, as_files("train_rides", RIDES_FEED), f"{tmp_path}/models")
    assert_same_rows(
        build_coefficient_table(spark, model),
        brute_force.terms(brute_force.load_usable_rides(dirty)),
        rel=1e-7,
        abs=1e-8,
    )


def test_score(spark, dirty, as_files, tmp_path):
    key_columns = ", ".join(f"nullif({name}, '') AS {name}" for name in RIDE_KEY)
    scored_df = score(
        spark, as_files("score_rides", RIDES_FEED), dirty, f"{tmp_path}/out"
    )
    assert_matches_sql(
        scored_df,
        dirty,
        f"SELECT {key_columns}, prediction FROM {scored_rides_sql(CLEAN_SCORE_RIDES)}",
    )


def test_copy_tree_lands_all_non_hidden_files_as_input_for_prepare(
    spark, dirty, tree, tmp_path
):
    landed_df = copy_tree(spark, str(tree), f"{tmp_path}/landed").select(
        "file_path", "line_text"
    )
    assert_matches_sql(
        landed_df,
        dirty,
        f"SELECT file_path, line_text FROM ({WHOLE_FILES_SQL}) WHERE {IS_VISIBLE_FILE}",
    )
    joined_count = prepare(
        spark,
        f"{tmp_path}/landed",
        f"{tmp_path}/landed",
        f"{tmp_path}/out",
        data_format=LANDED,
    )
    assert joined_count == len(run_sql(dirty, RIDES_JOINED_FROM_LINES)) > 0


def test_pipeline_resumes_from_landed_data_in_new_session(
    spark, dirty, tree, tmp_path, monkeypatch
):
    paths = [
        str(tree),
        *(f"{tmp_path}/{name}" for name in ("landed", "quarantine", "models", "out")),
    ]

    def run_with_failing_stages(*stages: str):
        with monkeypatch.context() as patch:
            for stage in stages:
                patch.setattr(
                    end_to_end,
                    stage,
                    lambda *_, stage=stage: pytest.fail(f"stopped in {stage}"),
                )
            return end_to_end.copy_prepare_train_score(spark.newSession(), *paths)

    with pytest.raises(pytest.fail.Exception, match="fit_and_publish"):
        run_with_failing_stages("fit_and_publish")
    expected = brute_force.predict_from_lines(dirty)
    assert_same_rows(
        run_with_failing_stages("copy_tree", "join_lines"), expected, rel=1e-7, abs=1e-8
    )
    assert read_headerless_lines(spark, paths[-1]).count() == len(expected) > 0
    assert spark.read.parquet(paths[2]).count() == len(run_sql(dirty, MALFORMED_LINES))
