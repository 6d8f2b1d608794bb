"""Builders for small test tables. All rides, cabs and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import Feed
from tripflow.plans.taxi import FARES, RIDES_FEED, TRIPS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ARRIVAL_COLUMNS = {"arrived_at": "timestamp_ntz"}
TABLE_SCHEMAS = {
    "trips": {**TRIPS.columns, **_ARRIVAL_COLUMNS},
    "fares": {**FARES.columns, **_ARRIVAL_COLUMNS},
    "train_rides": {**RIDES_FEED.columns, **_ARRIVAL_COLUMNS},
    "score_rides": {**RIDES_FEED.columns, **_ARRIVAL_COLUMNS},
    "csv_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        **_ARRIVAL_COLUMNS,
    },
    "tip_models": {
        "model_id": "bigint",
        "published_at": "timestamp_ntz",
        "intercept": "double",
    },
    "tip_model_terms": {
        "model_id": "bigint",
        "predictor": "string",
        "factor_level": "string",
        "estimate": "double",
    },
    "slice_runs": {
        "activity": "string",
        "slice_start": "date",
        "run_status": "string",
        "started_at": "timestamp_ntz",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_returnflag": "string",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
}

DEFAULT_RIDE = {
    "medallion": "CAB1",
    "hack_license": "LIC1",
    "vendor_id": "ARO",
    "rate_code": "1",
    "store_and_fwd_flag": "N",
    "pickup_datetime": "2016-01-05 10:00:00",
    "dropoff_datetime": "2016-01-05 10:10:00",
    "pickup_hour": 10.0,
    "pickup_week": 1.0,
    "pickup_weekday": 2.0,
    "passenger_count": 1,
    "trip_time_in_secs": 600.0,
    "trip_distance": 2.5,
    "pickup_longitude": -41.3,
    "pickup_latitude": 36.5,
    "dropoff_longitude": -41.2,
    "dropoff_latitude": 36.6,
    "payment_type": "CARD",
    "fare_amount": 10.0,
    "surcharge": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "total_amount": 12.5,
    "arrived_at": datetime(2016, 1, 6, 7),
}


def make_ride(**overrides) -> dict:
    """Return a valid ride with all trip, fare and joined ride columns, applying any overrides."""
    return DEFAULT_RIDE | overrides


def month(month_number: int, year: int = 2016) -> date:
    return date(year, month_number, 1)


def create_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()),
    )


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items()
    )
    return spark.createDataFrame(create_arrow_table(rows, TABLE_SCHEMAS[table]), schema)


def append_parquet_file(base_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Add one Parquet file to `base_dir/<table>.parquet` and return that table's path."""
    path = base_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, TABLE_SCHEMAS[table]),
        path / f"part-{len(list(path.iterdir())):04d}.parquet",
    )
    return str(path)


def write_model_version(
    model_dir: Path,
    model_id: int,
    published_at: datetime,
    intercept: float,
    terms: Mapping = {},
) -> str:
    """Add a model version to `model_dir`, writing its terms first. Terms are named `column` or `column=level`."""
    rows = []
    for name, estimate in terms.items():
        predictor, _, level = name.partition("=")
        rows.append(
            {
                "model_id": model_id,
                "predictor": predictor,
                "factor_level": level or None,
                "estimate": estimate,
            }
        )
    append_parquet_file(model_dir, "tip_model_terms", rows)
    append_parquet_file(
        model_dir,
        "tip_models",
        [{"model_id": model_id, "published_at": published_at, "intercept": intercept}],
    )
    return str(model_dir)


def format_csv_line(row: Mapping, columns: Feed | Iterable[str]) -> str:
    fields = (
        "" if row[name] is None else str(row[name])
        for name in getattr(columns, "names", columns)
    )
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field
        for field in fields
    )


def write_csv(
    path: Path, rows: Iterable[Mapping], columns: Feed | Iterable[str]
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    header = ",".join(getattr(columns, "names", columns))
    path.write_bytes(
        "".join(
            f"{line}\n"
            for line in [header, *(format_csv_line(row, columns) for row in rows)]
        ).encode()
    )
    return str(path)


def make_file_lines(
    path: str,
    lines: Iterable[str],
    arrived_at: datetime = datetime(2016, 1, 6),
    first: int = 1,
) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "arrived_at": arrived_at,
        }
        for line_no, text in enumerate(lines, start=first)
    ]
