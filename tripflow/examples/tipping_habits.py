"""Monthly share of tipped rides and tip-to-fare ratio, by payment type."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripflow.operators.cleaning import filter_clean_rows
from tripflow.plans.taxi import VALID_RIDE_RANGES


def analyse(rides: DataFrame, month: date) -> DataFrame:
    by_payment = filter_clean_rows(rides, VALID_RIDE_RANGES).groupBy("payment_type")
    return by_payment.agg(
        expr("count(*) AS rides"),
        expr("count_if(tip_amount > 0) / count(*) AS tipped_share"),
        expr("sum(tip_amount) / sum(fare_amount) AS tip_rate"),
    )
