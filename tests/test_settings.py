from dataclasses import replace
from datetime import datetime

import pytest

from tests.support.rows import month
from tripflow.plans import Formula, Period, Range
from tripflow.plans.taxi import TAXI_RECIPE, TAXI_PICKUP_RECIPE, TIP_FORMULA


@pytest.mark.parametrize(
    "change",
    [
        {"left_key": ("medallion", "hack_license", "typo")},
        {"right_key": ("medallion", "hack_license", "typo")},
        {"time_column": "typo"},
        {"joined_columns": (*TAXI_RECIPE.joined_columns, "typo")},
        {"categorical": ("typo",)},
        {"dropped": ("surcharge ",)},
        {"ranges": (Range("typo", 0, 1),)},
        {"ranges": (Range("vendor_id", 0, 1),)},
        {"formula": Formula("typo", ("fare_amount",))},
        {"formula": Formula("tip_amount", ("vendor_id",))},
        {"formula": Formula("tip_amount", ("surcharge",))},
    ],
    ids=str,
)
def test_invalid_column_references_are_rejected(change):
    with pytest.raises(ValueError, match="Unknown column"):
        replace(TAXI_RECIPE, **change)


def test_malformed_settings_are_rejected():
    with pytest.raises(ValueError, match="twice"):
        Formula("y", ("x", "y"))
    with pytest.raises(ValueError, match="not predictors"):
        Formula("y", ("x",), ("g",))
    with pytest.raises(ValueError, match="empty"):
        Range("x", 2, 1)
    with pytest.raises(ValueError, match="empty"):
        Period(datetime(2016, 1, 1), datetime(2016, 1, 1))
    with pytest.raises(ValueError, match="same number"):
        replace(TAXI_RECIPE, right_key=("medallion",))


def test_cleaning_keeps_only_formula_columns():
    assert set(TAXI_RECIPE.joined_columns) - set(TAXI_RECIPE.dropped) == set(
        TIP_FORMULA.columns
    )
    assert "rate_code" not in TAXI_PICKUP_RECIPE.dropped


def test_unlabelled_rows_use_only_predictor_range_rules():
    assert {
        rule.column
        for rule in set(TAXI_RECIPE.ranges)
        - set(TAXI_RECIPE.for_unlabelled_rows().ranges)
    } == {"tip_amount"}
    assert [
        rule.column for rule in TAXI_PICKUP_RECIPE.for_unlabelled_rows().ranges
    ] == ["passenger_count"]


def test_period_overlaps_partially_and_fully_covered_months():
    period = Period(datetime(2016, 2, 29, 23), datetime(2016, 4, 1))
    assert [
        month_number
        for month_number in range(1, 6)
        if period.overlaps_month(month(month_number))
    ] == [2, 3]
    assert Period().overlaps_month(month(12, year=9999))
