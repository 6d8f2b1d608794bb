"""Tests that a malformed input line never affects other records. All files are synthetic; most are deliberately corrupt."""

import gzip
import logging
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import plain_csv
from tests.support.awkward import random_rides
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import format_csv_line, write_model_version, make_ride
from tests.test_physical_plans import get_query_plan
from tripflow.jobs.accounting import account_for_tree
from tripflow.jobs.landing import backfill_tree, copy_tree
from tripflow.jobs.prepare import prepare
from tripflow.jobs.score import score
from tripflow.jobs.train import train
from tripflow.operators import records
from tripflow.plans import Feed
from tripflow.plans.taxi import FARES, RIDES_FEED, TRIPS
from tripflow.sources import storage, text_import
from tripflow.sources.delimited import read_by_header, read_by_position
from tripflow.sources.formats import LANDED, read_feed
from tripflow.sources.line_tree import TextFiles, read_landed, read_lines
from tripflow.sources.text_import import import_text

NOTES_FEED = Feed("notes", {"name": "string", "size": "int", "note": "string"})
TRUNCATED_LINE = '"mX","h","V","2016-01'
LINES = [
    *(
        "a,1,x",
        "b,,",
        '"c","2","y,""z"""',
        "d,2147483647,",
        "e,2147483648,",
        "f,n/a,x",
        "g,3",
        "h,4,x,y",
        "",
        "  ",
    ),
    *(
        'i,5,"opens',
        '"opens',
        'closes"',
        'closes",6,x',
        '",7,"',
        '"',
        'j,8,"',
        '""',
        'st"ray,9,x',
        TRUNCATED_LINE,
    ),
    "name,size,note",
]


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_csv_with_truncated_line(path: Path, rides: list[dict], feed: Feed) -> str:
    lines = [format_csv_line(row, feed) for row in rides]
    return write_lines(
        path, [",".join(feed.names), *lines[:10], TRUNCATED_LINE, *lines[10:]]
    )


@pytest.mark.parametrize("by_header", [False, True])
def test_parallel_block_parsing_matches_sequential_parsing(
    spark, tmp_path, settings, monkeypatch, by_header
):
    settings(files_maxPartitionBytes=900, files_openCostInBytes=0)
    monkeypatch.setattr(records, "BLOCK_LINES", 3)
    rng, expected = random.Random(1), {}
    headers = ["name,size,note"] * 7 + [
        '\ufeff"note",size,name',
        "size,name",
        "note",
        "name,1,size",
        "",
    ]
    for i, header in enumerate(headers):
        choices = LINES if i % 2 else LINES[3:]
        lines = [
            line + "\r" * (i % 3 == 0)
            for line in (header, *rng.choices(choices, k=250 * (i != 5)))
        ]
        write_lines(tmp_path / f"in {i % 2}%" / f"{i}.csv", lines)
        expected[f"in {i % 2}%/{i}.csv"] = list(
            plain_csv.parse_records(lines, NOTES_FEED, by_header)
        )
    all_records = [
        (name, record)
        for name, file_records in expected.items()
        for record in file_records
    ]
    assert sum("\n" in record.text for _, record in all_records) > 40

    def cast_fields(name: str = "", size: str = "", note: str = "", **_) -> tuple:
        return (
            name or None,
            int(size) if plain_csv.is_plain_number(size, "int") else None,
            note or None,
        )

    df, report = import_text(
        TextFiles(spark, str(tmp_path)), NOTES_FEED, by_header=by_header
    )
    assert_same_rows(
        report.account,
        [
            (name, *plain_csv.counts(file_records))
            for name, file_records in expected.items()
        ],
    )
    assert_same_rows(
        report.quarantine,
        [(name, r.line_no, r.reason, r.text) for name, r in all_records if r.reason],
    )
    expected_rows = [
        (*cast_fields(**record.fields), name)
        for name, record in all_records
        if record.reason != "bad_quotes"
    ]
    assert_same_rows(df.drop("arrived_at"), expected_rows)


@pytest.mark.parametrize("read", [read_by_position, read_by_header])
def test_file_with_truncated_and_multiline_records_is_split_and_read_once(
    spark, tmp_path, settings, monkeypatch, read
):
    settings(files_maxPartitionBytes=1000, files_openCostInBytes=0)
    monkeypatch.setattr(
        text_import, "read_lines", lambda *_: pytest.fail("a file was read again")
    )
    valid_rows = [
        (f"n{i}", i, "two\n\nlines" if i % 100 == 50 else "x") for i in range(1000)
    ]
    lines = [
        format_csv_line(dict(zip(NOTES_FEED.names, row)), NOTES_FEED)
        for row in valid_rows
    ]
    path = write_lines(
        tmp_path / "a.csv",
        [
            "name,size,note",
            *lines[:10],
            TRUNCATED_LINE,
            *lines[10:700],
            TRUNCATED_LINE,
            *lines[700:],
        ],
    )
    df = read(spark, path, NOTES_FEED)
    Path(path).write_text("gone")
    assert_same_rows(df, valid_rows)
    assert len(df.inputFiles()) > 10


@pytest.mark.parametrize("by_header", [False, True])
def test_detects_line_endings_per_file(spark, tmp_path, settings, by_header):
    settings(files_maxPartitionBytes=700, files_openCostInBytes=0)
    valid_rows = [
        (f"n{i}", i, "two\nlines" if i % 40 == 7 else "x") for i in range(120)
    ]
    lines = [
        format_csv_line(dict(zip(NOTES_FEED.names, row)), NOTES_FEED)
        for row in valid_rows
    ]
    line_endings = {"feed.csv": "\n", "both.csv": "\r\n", "return.csv": "\r"}
    for name, ending in line_endings.items():
        (tmp_path / name).write_bytes(
            ending.join(
                ['"name",size,note', *lines[:5], TRUNCATED_LINE, *lines[5:], ""]
            ).encode()
        )
    write_lines(tmp_path / "stray.csv", ["name,size,note", "a\rb,1,x"])

    df, report = import_text(
        TextFiles(spark, str(tmp_path)), NOTES_FEED, by_header=by_header
    )
    expected = [
        ("a\rb", 1, "x", "stray.csv"),
        *((*row, name) for name in line_endings for row in valid_rows),
    ]
    assert_same_rows(df.drop("arrived_at"), expected)
    assert_same_rows(
        report.quarantine,
        [(name, 7, "bad_quotes", TRUNCATED_LINE) for name in line_endings],
    )


def test_reads_gzip_file_matched_by_glob(spark, tmp_path):
    write_lines(tmp_path / "other.csv", ["name,size,note", "b,2,y"])
    (tmp_path / "part.csv.gz").write_bytes(gzip.compress(b"name,size,note\na,1,x"))
    df = import_text(TextFiles(spark, f"{tmp_path}/part*"), NOTES_FEED).rows
    assert collect_rows(df.drop("arrived_at")) == [("a", 1, "x", "part.csv.gz")]


def test_prepare_train_and_score_quarantine_and_log_only_the_truncated_line(
    spark, tmp_path, caplog
):
    rides = random_rides(120, seed=1)
    staging = f"{tmp_path}/staging"
    trips, fares, joined = (
        write_csv_with_truncated_line(tmp_path / f.name / "a.csv", rides, f)
        for f in (TRIPS, FARES, RIDES_FEED)
    )
    models = write_model_version(tmp_path / "given", 1, datetime(2016, 1, 1), 0.5)
    with caplog.at_level(logging.WARNING, "tripflow"):
        assert (
            prepare(
                spark, trips, fares, f"{tmp_path}/out", staging=f"{staging}/prepare"
            )
            == 120
        )
        assert (
            train(
                spark, joined, f"{tmp_path}/models", staging=f"{staging}/train"
            ).rows_used
            == 120
        )
        assert (
            score(
                spark, joined, models, f"{tmp_path}/scores", staging=f"{staging}/score"
            ).count()
            == 120
        )
    assert caplog.text.count("121 records, 120 sound_records, 1 bad_quotes") == 4
    for folder in (
        "prepare/trips",
        "prepare/fares",
        "train/imported",
        "score/imported",
    ):
        assert collect_rows(spark.read.parquet(f"{staging}/{folder}/account")) == [
            ("a.csv", 121, 121, 120, 1, 0, 0)
        ]
        assert collect_rows(spark.read.parquet(f"{staging}/{folder}/quarantine")) == [
            ("a.csv", 12, "bad_quotes", TRUNCATED_LINE)
        ]


def test_rerun_overwrites_account_and_quarantine_tables(spark, tmp_path):
    source = tmp_path / "tree"
    output = f"{tmp_path}/out"
    write_csv_with_truncated_line(source / "fares" / "a.csv", [make_ride()], FARES)
    for name in ("notes.txt", "_run=1/b.csv"):
        write_lines(source / "fares" / name, ["not", "data"])
    assert collect_rows(account_for_tree(spark, str(source), output)) == [
        ("fares/a.csv", "fares", 2, 2, 1, 1, 0, 0)
    ]
    assert collect_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("fares/a.csv", 3, "bad_quotes", TRUNCATED_LINE)
    ]
    write_lines(source / "fares" / "a.csv", ["only a header"])
    assert collect_rows(account_for_tree(spark, str(source), output)) == [
        ("fares/a.csv", "fares", 0, 0, 0, 0, 0, 0)
    ]
    assert spark.read.parquet(f"{output}/quarantine").isEmpty()


def test_copy_tree_does_not_stage_intermediate_data(
    spark, tmp_path, settings, monkeypatch
):
    settings(files_maxPartitionBytes=300)
    monkeypatch.setattr(
        storage, "scratch_folder", lambda *_: pytest.fail("the lines were stored twice")
    )
    lines = ["\ufeffhead", *(f"line {i}" for i in range(200))]
    write_lines(tmp_path / "source" / "a.csv", lines)
    landed_df = copy_tree(spark, f"{tmp_path}/source", f"{tmp_path}/target")
    assert_same_rows(
        landed_df.select("line_no", "line_text"), enumerate(lines, start=1)
    )


@pytest.mark.parametrize("land", [copy_tree, backfill_tree])
def test_landing_preserves_rows_with_carriage_return_line_endings(
    spark, tmp_path, settings, land
):
    settings(files_maxPartitionBytes=900, files_openCostInBytes=0)
    lines = [
        "\ufeff" + ",".join(FARES.names),
        *(format_csv_line(row, FARES) for row in random_rides(14, seed=1)),
    ]
    line_endings = {
        "return": ["\r"],
        "both": ["\r\n"],
        "mixed": ["\r", "\r", "\n", "\r\n"],
    }
    folder = tmp_path / "source" / "fares"
    target = f"{tmp_path}/target"
    write_lines(folder / "stray.txt", ["head", "a\rb"])
    expected = [("fares/stray.txt", 1, "head"), ("fares/stray.txt", 2, "a\rb")]
    for name, endings in line_endings.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(
                line + endings[i % len(endings)] for i, line in enumerate(lines)
            ).encode()
        )
        expected += [(f"fares/{name}.csv", *line) for line in enumerate(lines, start=1)]

    land(spark, str(folder.parent), target)
    assert_same_rows(
        read_landed(spark, target, keep_carriage_returns=False).drop("arrived_at"),
        expected,
    )
    assert read_feed(spark, target, FARES, LANDED).count() == 3 * 14


def test_vectorized_fast_path_matches_full_parser(spark, tmp_path):
    feed = Feed(
        "sizes",
        {
            "name": "string",
            "count": "int",
            "id": "bigint",
            "size": "double",
            "day": "date",
        },
    )
    fast_path_lines = [
        *(
            "\ufeffa,007,-0,5.,2016-02-29",
            "NULL,-5,123456789012345678,+.5e-3,no day",
            '"b,""c""","1","","-0.0",""\r',
        ),
        *(
            ",,,,",
            " é ,1,2,0.1234567890123456789012345,",
            f"NaN,1,2,{'9' * 400},",
            f"d,1,2,0.{'0' * 400}1,",
        ),
    ]
    fallback_lines = [
        "e,+5,+6,1e999,",
        "f,2147483648,1,NaN,",
        "g,0x1,1, 7,",
        "h\ri,1,2,3,",
        "j,1,2,3",
        "  ",
    ]
    path = write_lines(
        tmp_path / "a.csv", [",".join(feed.names), *fast_path_lines, *fallback_lines]
    )
    with open(path, "ab") as file:
        file.write(b"not \xff text,1,2,3,\n")

    imported = import_text(TextFiles(spark, path), feed, f"{tmp_path}/staged")
    expected_df = records.parse_records(read_lines(TextFiles(spark, path)), feed)
    assert_same_rows(imported.rows.select(feed.names), expected_df.select(feed.names))
    assert collect_rows(imported.findings.account) == [("a.csv", 13, 13, 10, 0, 1, 2)]
    assert spark.read.parquet(f"{tmp_path}/staged/lines").filter(
        "record IS NOT NULL"
    ).count() == len(fast_path_lines)
    plan = get_query_plan(
        text_import._parse_valid_lines(
            spark.read.text(path).toDF("line_text"), feed, "", feed.names
        )
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "split(" not in plan
        and "RLIKE" not in plan
    )
