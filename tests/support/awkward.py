"""Build a small dataset of edge cases and invalid records. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.support.rows import (
    TABLE_SCHEMAS,
    format_csv_line,
    append_parquet_file,
    write_model_version,
    make_file_lines,
    month,
    make_ride,
)
from tripflow.plans.taxi import FARES, RIDES_FEED, TRIPS

EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "junk",
        "2016-02-30 10:00:00",
        "2016-03-01 24:00:00",
        "2016-03-01 10:00:60",
        "2016-03-01",
    ),
    *(
        "2016-03-01T10:00:00",
        " 2016-03-01 10:00:00",
        "2016-03-01 10:00:00\n",
        "2016-03-01 10:00:00.0",
    ),
    *("2016-3-1 10:00:00", "0000-01-01 00:00:00", "２０１６-03-01 10:00:00"),
    *(
        "2016-03-13 02:30:00",
        "2015-11-01 01:30:00",
        "2016-01-01 00:00:00",
        "2016-04-01 00:00:00",
    ),
    *(
        "2016-03-31 23:59:59",
        "2016-04-02 00:00:00",
        "2000-01-01 00:00:07",
        "2036-02-07 06:28:16",
    ),
    *("0001-01-01 00:00:00", "1582-10-10 12:00:00"),
]
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "cab1",
    " CAB1 ",
    "CAB,1",
    'CAB"1',
    "CAB\n1",
    "CAB\r\n1",
    "ÇAB",
    "çAB",
    "K" * 400,
]
EDGE_CASE_LEVELS = [
    None,
    "",
    "CASH ",
    "card",
    "CHÈQUE",
    "CHE\u0300QUE",
    "O'PAY",
    "a=b",
    "${x}",
    "\U0001f695",
    "\uffee",
    "!",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -1.0, 1e9]
BOUNDARY_VALUES = {
    "passenger_count": [0, 1, 7, 8, None],
    "tip_amount": [-0.01, 0.0, 40.0, 40.01, *EDGE_CASE_NUMBERS],
    "fare_amount": [0.01, 200.0, 200.01, *EDGE_CASE_NUMBERS],
    "trip_distance": [0.01, 100.0, 100.01, *EDGE_CASE_NUMBERS],
    "trip_time_in_secs": [10.0, 11.0, 7200.0, 7201.0, *EDGE_CASE_NUMBERS],
    "pickup_hour": [None, nan, inf, 7.5, 24.0, -0.0],
    "pickup_week": [None, nan, 0.0, 54.0],
    "pickup_datetime": EDGE_CASE_TIMESTAMPS,
    "medallion": EDGE_CASE_KEYS,
    "hack_license": EDGE_CASE_KEYS,
    "vendor_id": EDGE_CASE_LEVELS,
    "payment_type": EDGE_CASE_LEVELS,
    "rate_code": [None, "", "01"],
    "store_and_fwd_flag": [None, "", ' Y, "held" \\ \n back '],
}


def random_rides(count: int, seed: int, dirt: float = 0.0) -> list[dict]:
    """Generate rides from December 2015 to April 2016, skewed so that about a third share one medallion.

    `dirt` is the probability that each column in `BOUNDARY_VALUES` is replaced with an edge-case value.
    """
    rng = random.Random(seed)
    rides = []
    for _ in range(count):
        pickup = datetime(2015, 12, 1) + timedelta(seconds=rng.randrange(150 * 86400))
        distance = round(rng.uniform(0.3, 15), 2)
        fare = round(2 * (3 + 2.5 * distance + rng.uniform(0, 5))) / 2
        payment = rng.choice(["CARD", "CARD", "CASH", "DISP"])
        row = make_ride(
            medallion=rng.choice(
                ["CAB1", f"CAB{rng.randrange(2, 9)}", f"CAB{rng.randrange(9, 70)}"]
            ),
            hack_license=f"LIC{rng.randrange(30)}",
            vendor_id=rng.choice(
                ["ARO", "BRV", "KST" if pickup.year == 2016 else "BRV"]
            ),
            rate_code=rng.choice("1112"),
            pickup_datetime=str(pickup),
            pickup_hour=float(pickup.hour),
            pickup_week=float(pickup.isocalendar().week),
            pickup_weekday=float(pickup.isoweekday()),
            passenger_count=rng.randint(1, 5),
            trip_time_in_secs=float(round(200 * distance + rng.uniform(20, 600))),
            trip_distance=distance,
            payment_type=payment,
            fare_amount=fare,
            tip_amount=(
                round(fare * rng.uniform(0.12, 0.28), 2)
                if payment == "CARD" and rng.random() < 0.95
                else 0.0
            ),
            arrived_at=(pickup + timedelta(days=rng.choice([1] * 9 + [40]))).replace(
                hour=7, minute=0, second=0
            ),
        )
        rides.append(
            row
            | {
                name: rng.choice(values)
                for name, values in BOUNDARY_VALUES.items()
                if rng.random() < dirt
            }
        )
    return rides


def _with_duplicates(rides: list[dict], seed: int) -> list[dict]:
    """Add duplicates, corrections and refunds, with arrival delays from zero to 31 days plus one second."""
    rng = random.Random(seed)
    delays = [
        timedelta(0),
        timedelta(days=3),
        timedelta(days=31),
        timedelta(days=31, seconds=1),
    ]
    overrides = [
        {},
        {},
        {"tip_amount": 9.0},
        {"fare_amount": -5.0},
        {"vendor_id": "NEW"},
        {"pickup_hour": None},
    ]
    duplicates = [
        row
        | rng.choice(overrides)
        | {"arrived_at": row["arrived_at"] + rng.choice(delays)}
        for row in rides[::6]
    ]
    return [*rides, *duplicates, *[make_ride(tip_amount=39.0)] * 30]


def _build_landing_tree() -> list[dict]:
    rides = [
        row
        for row in random_rides(60, seed=4, dirt=0.03)
        if not set(format_csv_line(row, RIDES_FEED)) & set("\r\n")
    ]
    # Invalid numeric strings, followed by numbers in unusual formats or at the int32 boundaries.
    numeric_strings = [
        "n/a",
        "$7",
        "4.5.0",
        " 7",
        "7 ",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1_000",
        "-",
        ".",
        "1e",
        "٣",
    ]
    numeric_strings += [
        "+7",
        "007",
        "7.",
        ".5",
        "1e2",
        "1E-2",
        "2147483648",
        "-2147483648",
    ]
    lines = []
    for feed, numeric_column in (
        (TRIPS, "passenger_count"),
        (FARES, "tip_amount"),
        (RIDES_FEED, "fare_amount"),
    ):
        header, body = ",".join(feed.names), [
            format_csv_line(row, feed) for row in rides
        ]
        valid_line = format_csv_line(make_ride(), feed)
        edge_cases = [
            "",
            "   ",
            "\t",
            ",",
            header,
            valid_line + ",extra",
            valid_line + ",",
        ]
        edge_cases += [valid_line.rpartition(",")[0], "," * (len(feed.names) - 1)]
        edge_cases += [
            '"' + valid_line.replace(",", '","') + '"',
            format_csv_line(make_ride(hack_license='x,""' * 3000, vendor_id='"'), feed),
        ]
        edge_cases += [
            format_csv_line(make_ride(**{numeric_column: text}), feed)
            for text in numeric_strings
        ]
        reversed_columns = feed.names[::-1]
        files = {
            "2016/01/a.csv": [header, *body[:30], *edge_cases],
            "dépôt 100%/run=2/b+[1].csv": ["\ufeff" + header, *body[30:]],
            "padded.csv": [header.upper().replace(",", ' , "') + '"', *body[:3]],
            "quoted.csv": ['"' + header.replace(",", '","') + '"', *body[:3]],
            "backwards.csv": [
                ",".join(reversed_columns),
                *(format_csv_line(row, reversed_columns) for row in rides[:5]),
            ],
            "twice.csv": [
                f"fare_amount,{header},note",
                *(f"1.5,{line},x" for line in body[:3]),
            ],
            "no_header.csv": body[:4],
            "only_header.csv": [header],
            "blank_header.csv": ["", *body[:2]],
            "notes.txt": ["", " a note "],
            "_uploading/c.csv": [header, *body[:2]],
            "_run=3/c.csv": [header, *body[:2]],
            "2016/.d.csv": [header, *body[:2]],
        }
        for index, (name, file_lines) in enumerate(files.items()):
            lines += make_file_lines(
                f"{feed.name}/{name}",
                file_lines,
                datetime(2016, 1 + index % 3, 10 + index, 7),
            )
        lines += make_file_lines(f"{feed.name}/from_line_two.csv", body[:2], first=2)
    return (
        lines
        + make_file_lines("index.txt", ["trips", "trips"])
        + make_file_lines("trips_old/e.csv", ["h", "x"])
    )


def write_awkward_folder(folder: Path) -> None:
    rides = random_rides(500, seed=1, dirt=0.03)
    tables = {
        "trips": _with_duplicates(rides[20:], seed=1),
        "fares": _with_duplicates(
            rides[:-20] + [row | {"medallion": " cab1"} for row in rides[-20:]], seed=2
        ),
        "train_rides": _with_duplicates(random_rides(900, seed=2, dirt=0.02), seed=3),
        "score_rides": _with_duplicates(random_rides(600, seed=3, dirt=0.03), seed=4),
        "csv_lines": _build_landing_tree(),
    }
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])

    terms = {
        "fare_amount": 0.1937,
        "trip_distance": -0.0211,
        "pickup_hour": 0.00313,
        "vendor_id=ARO": 0.0,
    }
    terms |= {
        "vendor_id=BRV": -0.0717,
        "payment_type=CARD": 0.0,
        "payment_type=CASH": -4.513,
    }
    terms |= {"payment_type=O'PAY": 39.1}
    terms_with_unknowns = {"fare_amount": 0.151, "vendor_id": 5.0, "other": 1.0}
    write_model_version(folder, 7, datetime(2016, 1, 1), 0.41371, terms)
    write_model_version(folder, 3, datetime(2016, 2, 6, 7), 1.21137)
    write_model_version(
        folder, 9, datetime(2016, 3, 13, 2, 30), 0.91131, terms_with_unknowns
    )
    write_model_version(
        folder, 2, datetime(2016, 4, 1), 0.11317, terms | {"fare_amount": 0.17}
    )
    write_model_version(
        folder, 5, datetime(2016, 4, 1), 0.31113, terms | {"passenger_count=x": 0.0213}
    )
    append_parquet_file(
        folder,
        "tip_model_terms",
        [{"model_id": 11, "predictor": "fare_amount", "estimate": 99.0}],
    )

    attempts = [
        (month(1), "Succeeded", datetime(2016, 1, 16, 7)),
        (month(1), "Failed", datetime(2016, 9, 1)),
        (month(2), "succeeded", datetime(2016, 9, 1)),
        (month(3), "Succeeded", datetime(2016, 9, 1)),
        (month(3), "TimedOut", datetime(2016, 10, 1)),
    ]
    runs = [
        dict(zip(TABLE_SCHEMAS["slice_runs"], (activity, *run)))
        for activity in ("copy", "prepare")
        for run in attempts
    ]
    append_parquet_file(folder, "slice_runs", runs)

    rng = random.Random(5)
    dates = [
        None,
        datetime(2016, 3, 13, 2, 30),
        *(datetime(2016, 1, 1) + timedelta(days=3 * n) for n in range(40)),
    ]
    orders = [
        (order_key, rng.choice(dates), rng.choice(["HIGH", "LOW", "LOW", "", None]))
        for order_key in range(80)
    ]
    quantities = [0, 1, 7, 20, 50, 51]
    discounts = [0, 0.05, 0.1, nan]
    line_items = [
        (
            rng.randrange(90),
            rng.choice(quantities),
            rng.uniform(-50, 900),
            rng.choice(discounts),
            flag,
        )
        for flag in "ANR" * 200
    ]
    append_parquet_file(
        folder, "orders", (dict(zip(TABLE_SCHEMAS["orders"], row)) for row in orders)
    )
    append_parquet_file(
        folder,
        "lineitem",
        (dict(zip(TABLE_SCHEMAS["lineitem"], row)) for row in line_items),
    )


def write_empty_folder(folder: Path) -> None:
    """Write every table with no rows, then add one published model version."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(folder, name, [])
    write_model_version(folder, 1, datetime(2016, 1, 1), 1.0, {"fare_amount": 0.1})
