"""Tests for readers and writers using files on disk. All test data, including malformed input, is synthetic."""

import gzip
from datetime import datetime
from math import inf, nan
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import append_parquet_file, month, make_ride, write_csv
from tripflow.plans import Feed
from tripflow.plans.taxi import TRIPS
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_slices
from tripflow.sources.delimited import (
    read_headerless_lines,
    read_by_header,
    read_by_position,
    write_headerless_csv,
    write_csv_with_header,
)
from tripflow.sources.formats import PARQUET, read_feed
from tripflow.sources.line_tree import read_lines_recursive
from tripflow.sources.run_log import CompletedSlice, RunLog
from tripflow.sources.upsert_table import UpsertTable

PAIR_FEED = Feed("pair", {"name": "string", "size": "double"})


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        " padded ",
        'a "quote"',
        "a,b",
        "line\nbreak",
        "\r\n",
        "back\\",
        "#hash",
        "ü\U0001f695",
        "\x00",
        None,
    ]
    rows = list(zip(names, [nan, inf, -inf, -0.0, 1e-300, 0.1, 1e22, None, 5.0, None]))
    assert write_csv_with_header(
        create_local_df(spark, rows, PAIR_FEED.schema), str(tmp_path / "out")
    ) == len(rows)
    assert_same_rows(
        read_by_position(spark, str(tmp_path / "out"), PAIR_FEED), rows, rel=0, abs=0
    )


def test_read_by_position_ignores_header_and_nulls_unparseable_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("size,name\nk,1\nm,oops\nn\n,2\np,2,3\n")
    expected = [("k", 1.0), ("m", None), ("n", None), (None, 2.0), ("p", 2.0)]
    assert_same_rows(read_by_position(spark, str(tmp_path), PAIR_FEED), expected)


def test_read_by_header_resolves_columns_per_file(spark, tmp_path):
    files = {
        "plain.csv": "name,size\na,1\n",
        "same [2].csv": "name,size\nb,2\n",
        "sub/swapped+.csv": '\ufeff"size",extra,name\n3,x,c\n',
        "lacking 100%.csv": "name\nd\n",
        "twice.csv": "size,name,size\n5,e,6\n",
        "empty.csv": "",
        "_SUCCESS": "not,data\nat,all\n",
    }
    (tmp_path / "sub").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    expected = [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", None), ("e", 5.0)]
    assert_same_rows(read_by_header(spark, str(tmp_path), PAIR_FEED), expected)


def test_read_by_header_handles_many_distinct_headers(spark, tmp_path):
    for index in range(257):
        (tmp_path / f"{index}.csv").write_text(
            f"{',' * (index % 5)}size,extra {index},name\n{',' * (index % 5)}{index},x,n{index}\n"
        )
    assert_same_rows(
        read_by_header(spark, str(tmp_path), PAIR_FEED),
        [(f"n{index}", float(index)) for index in range(257)],
    )


@pytest.mark.parametrize("read", [read_by_position, read_by_header])
def test_multiline_values_are_preserved_and_other_files_remain_splittable(
    spark, tmp_path, settings, read
):
    settings(files_maxPartitionBytes=200, files_openCostInBytes=0)
    plain_rows = [
        {"name": f'n{index}, "q"', "size": float(index)} for index in range(100)
    ]
    multiline_rows = [*plain_rows, {"name": 'two\n"lines",7', "size": 0.5}]
    write_csv(tmp_path / "plain.csv", plain_rows, PAIR_FEED)
    write_csv(tmp_path / "broken 100%.csv", multiline_rows, PAIR_FEED)
    df = read(spark, str(tmp_path), PAIR_FEED)
    assert_same_rows(df, [tuple(row.values()) for row in plain_rows + multiline_rows])
    assert (
        df.selectExpr("spark_partition_id()", "name")
        .filter("name LIKE 'n%'")
        .drop("name")
        .distinct()
        .count()
        > 5
    )


def test_header_is_skipped_only_in_first_file_split(spark, tmp_path, settings):
    settings(files_maxPartitionBytes=200)
    rows = [{"name": f"n{index}", "size": float(index)} for index in range(100)]
    write_csv(tmp_path / "a.csv", rows, ["size", "name"])
    assert_same_rows(
        read_by_header(spark, str(tmp_path), PAIR_FEED),
        [tuple(row.values()) for row in rows],
    )


def test_read_feed_rejects_table_missing_schema_column(spark, tmp_path):
    with pytest.raises(ValueError, match="rate_code"):
        read_feed(
            spark, append_parquet_file(tmp_path, "fares", [make_ride()]), TRIPS, PARQUET
        )


def test_headerless_csv_writes_null_as_empty_line(spark, tmp_path):
    df = create_local_df(spark, [(1.5,), (None,), (2.0,)], "value double").coalesce(1)
    assert write_headerless_csv(df, str(tmp_path / "out")) == 0
    assert [file.read_text() for file in (tmp_path / "out").glob("part-*")] == [
        "1.5\n\n2.0\n"
    ]


def test_headerless_csv_skips_and_counts_rows_containing_delimiters(spark, tmp_path):
    rows = [(' "a" ', 1.0), (None, None), ("a,b", 2.0), ("a\nb", 3.0), ("a\rb", 4.0)]
    assert (
        write_headerless_csv(
            create_local_df(spark, rows, PAIR_FEED.schema), str(tmp_path / "out")
        )
        == 3
    )
    assert_same_rows(
        read_headerless_lines(spark, str(tmp_path / "out")), [(' "a" ,1.0',), (",",)]
    )


def test_line_numbers_and_byte_order_marks_are_preserved_across_file_splits(
    spark, tmp_path, settings
):
    settings(files_maxPartitionBytes=256)
    long_file_lines = [
        "\ufeffhead",
        *(
            f"line {index} " + "é" * (index % 40) if index % 7 else ""
            for index in range(120)
        ),
    ]
    files = {
        "a/long.csv": long_file_lines,
        "b +%41 é/x=1/short[1].txt": ["\ufeffonly"],
        "plain.txt": ["", "", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n" * name.endswith(".csv"))
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"one\r\ntwo\r\n"))
    files["packed.txt.gz"] = ["one", "two"]
    expected = [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    assert_same_rows(
        read_lines_recursive(spark, str(tmp_path)).drop("arrived_at"), expected
    )


def test_overwrite_slices_replaces_only_listed_partitions_and_clears_empty_ones(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    schema = "value int, slice_start date"
    initial_df = create_local_df(
        spark, [(1, month(1)), (2, month(2)), (3, month(3))], schema
    )
    overwrite_slices(initial_df, path, [month(1), month(2), month(3)])
    replacement_df = create_local_df(
        spark, [(10, month(1)), (20, month(2)), (21, month(2))], schema
    )
    for _ in range(2):
        counts = overwrite_slices(
            replacement_df, path, [month(2), month(3)], tallies={"odd": "value % 2 = 1"}
        )
        assert counts == {
            month(2): {"rows": 2, "odd": 1},
            month(3): {"rows": 0, "odd": 0},
        }
        assert_same_rows(
            read_table(spark, path, schema),
            [(1, month(1)), (20, month(2)), (21, month(2))],
        )


def test_coverage_uses_latest_logged_or_successful_scheduled_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "target"), "copy")
    assert log.coverage() == {}
    log.record(
        {
            month(1): CompletedSlice(datetime(2016, 1, 9)),
            month(2): CompletedSlice(datetime(2016, 2, 9)),
        }
    )
    log.record({month(1): CompletedSlice(datetime(2016, 1, 20), {"rows": 4})})
    attempts = [
        ("copy", 2, "Succeeded"),
        ("copy", 3, "Failed"),
        ("train", 1, "Succeeded"),
    ]
    scheduled_runs = [
        {
            "activity": activity,
            "slice_start": month(month_number),
            "run_status": status,
            "started_at": datetime(2016, 6, 1),
        }
        for activity, month_number, status in attempts
    ]
    coverage = log.coverage(append_parquet_file(tmp_path, "slice_runs", scheduled_runs))
    assert coverage == {month(1): datetime(2016, 1, 20), month(2): datetime(2016, 6, 1)}
    assert log.finished()[month(1)].counts == {"rows": 4}


def test_upsert_table_keeps_max_row_per_key_across_replays_failed_writes_and_compaction(
    spark, tmp_path
):
    schema = "key string, version int, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=3)
    assert collect_rows(table.read()) == []
    initial_df = create_local_df(
        spark, [("a", 1, "old"), ("b", 1, "kept"), (None, 1, "no key")], schema
    )
    table.merge(initial_df)
    table.merge(
        create_local_df(
            spark, [("a", 2, "new"), ("a", 2, None), ("c", 1, "added")], schema
        )
    )
    expected = [
        ("a", 2, "new"),
        ("b", 1, "kept"),
        ("c", 1, "added"),
        (None, 1, "no key"),
    ]

    uncommitted_writer = create_local_df(
        spark, [("a", 9, "half written")], schema
    ).write
    uncommitted_writer = uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "00000003-changes"))
    assert_same_rows(table.read(), expected)
    for _ in range(2):
        table.merge(initial_df)
        assert_same_rows(table.read(), expected)
    assert len(table.obsolete_folders()) == 5
    assert all("snapshot" in file for file in table.read().inputFiles())


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (storage.scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(storage.shared_folder(spark))


def test_default_staging_folder_depends_on_target_not_session(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _self, _key, default=None: default
    )
    folder = storage.get_staging_folder(spark, "job", f"{tmp_path}/out")
    assert folder == storage.get_staging_folder(
        spark.newSession(), "job", f"{tmp_path}/x/../out/"
    )
    assert folder.startswith(f"file:{tmp_path}/_staging/")
    assert folder != storage.get_staging_folder(spark, "job", f"{tmp_path}/other")


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)


@pytest.mark.parametrize(
    "target", ["data", "data/", ".", "data/inner", "other/../data"]
)
def test_target_path_overlapping_input_is_rejected(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps"):
        storage.require_disjoint_paths(
            spark, f"{tmp_path}/{target}", f"{tmp_path}/data"
        )
    storage.require_disjoint_paths(spark, f"{tmp_path}/data_2", f"{tmp_path}/data")


def test_repartitions_only_inputs_with_few_mid_sized_files(spark, tmp_path):
    def is_repartitioned(name: str, num_rows: int, num_files: int) -> bool:
        path = f"{tmp_path}/{name} 100%"
        spark.range(num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id)"
        ).write.parquet(path)
        df = spark.read.parquet(path)
        return storage.spread(df) is not df

    assert is_repartitioned("mid-sized", 1_000_000, num_files=1) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert not is_repartitioned("tiny", 10, num_files=1)
    assert not is_repartitioned("many", 1_000_000, num_files=20)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped = storage.scratch_folder(spark, "test")
    with storage.scratch_scope(spark):
        outer = storage.scratch_folder(spark, "test")
        with storage.scratch_scope(spark):
            inner = storage.scratch_folder(spark, "test")
        assert [
            storage.exists(spark, folder) for folder in (unscoped, outer, inner)
        ] == [True, True, False]
    assert [storage.exists(spark, folder) for folder in (unscoped, outer)] == [
        True,
        False,
    ]
