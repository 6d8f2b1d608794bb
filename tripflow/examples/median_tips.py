"""Median tip per scheduled time slice, by payment type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripflow.operators.cleaning import filter_clean_rows
from tripflow.plans.period import SLICE_COLUMN
from tripflow.plans.taxi import VALID_RIDE_RANGES


def analyse(rides: DataFrame, by: str = "payment_type") -> DataFrame:
    groups = filter_clean_rows(rides, VALID_RIDE_RANGES).groupBy(SLICE_COLUMN, by)
    return groups.agg(
        expr("count(*) AS rides"),
        expr("median(tip_amount) AS median_tip"),
        expr("sum(tip_amount) / sum(fare_amount) AS tip_share"),
    )
