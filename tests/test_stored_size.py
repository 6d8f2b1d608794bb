"""Tests that monthly refresh output size grows at most linearly with ride count. All test data is synthetic."""

from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import append_parquet_file, make_ride
from tests.test_join_sizing import write_feeds
from tripflow.jobs.end_to_end import refresh_monthly

RIDES_PER_CAB = 4


def make_interleaved_rides(num_cabs: int) -> list[dict]:
    """Generate rides in round-robin cab order, so rows for the same cab are far apart."""
    ids = [md5(str(index).encode()).hexdigest() for index in range(2 * num_cabs)]
    return [
        make_ride(medallion=cab, hack_license=licence)
        for cab, licence in zip(ids[:num_cabs], ids[num_cabs:])
    ] * RIDES_PER_CAB


def run_monthly_refresh(spark, base_dir: Path, num_cabs: int):
    input_paths = *write_feeds(base_dir, 5), append_parquet_file(
        base_dir, "score_rides", make_interleaved_rides(num_cabs)
    )
    return refresh_monthly(
        spark,
        *input_paths,
        *(f"{base_dir}/{name}" for name in ("joined", "models", "scores")),
    )


def list_data_files(table_path: Path) -> list[Path]:
    return list(table_path.glob("slice_start=*/**/part-*.parquet"))


def test_bytes_per_prediction_do_not_grow_with_fleet_size(spark, tmp_path):
    bytes_per_ride = []
    for num_cabs in (4_000, 40_000):
        base_dir = tmp_path / str(num_cabs)
        counts_df = (
            run_monthly_refresh(spark, base_dir, num_cabs)
            .groupBy("medallion", "hack_license", "rows_used", "prediction")
            .count()
        )
        assert_same_rows(
            counts_df.groupBy("rows_used", "prediction", "count").count(),
            [(5, 2.0, RIDES_PER_CAB, num_cabs)],
        )
        total_bytes = sum(
            file.stat().st_size for file in list_data_files(base_dir / "scores")
        )
        bytes_per_ride.append(total_bytes / (num_cabs * RIDES_PER_CAB))
    assert bytes_per_ride[1] < 1.1 * bytes_per_ride[0]


@pytest.mark.parametrize(
    ("chosen", "codec"), [({}, "ZSTD"), ({"parquet_compression_codec": "gzip"}, "GZIP")]
)
def test_monthly_tables_use_zstd_unless_session_sets_codec(
    spark, tmp_path, settings, chosen, codec
):
    settings(**chosen)
    assert_same_rows(
        run_monthly_refresh(spark, tmp_path, 1).select("rows_used", "prediction"),
        [(5, 2.0)] * RIDES_PER_CAB,
    )
    for table in ("joined", "scores"):
        footers = map(pq.read_metadata, list_data_files(tmp_path / table))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {codec}
