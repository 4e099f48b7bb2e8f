"""Queries that train models on earlier trips and evaluate them on later ones."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.demand import cluster_locations, forecast_demand
from tripmart.models.tariff import fit_tariff
from tripmart.models.trips import predict_durations, predict_tipping
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.meter import get_distinct_trips
from tripmart.sources.dataset import read_table
from tripmart.sources.literals import create_literal_df

# Default start dates of the training and test periods.
TRAIN_START_DATE = date(2024, 1, 1)
TEST_START_DATE = date(2024, 3, 18)

_FARE_MODEL_SCHEMA = {
    "train_rows": "bigint",
    "test_rows": "bigint",
    "base_fare": "double",
    "per_mile": "double",
    "per_minute": "double",
    "test_rmse": "double",
}


def fare_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Fit a fare model to the meter files, and return its coefficients and test RMSE."""
    return create_literal_df(
        spark,
        [asdict(fit_tariff(read_table(spark, data_dir, "meter_trips"), test_from))],
        _FARE_MODEL_SCHEMA,
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return actual and predicted durations, in minutes, for trips in the test period."""
    return predict_durations(
        clean_trips(read_table(spark, data_dir, "trip_feed")), test_from
    )


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the tip probability for trips in the test period and trips with a missing tip amount."""
    return predict_tipping(
        clean_trips(read_table(spark, data_dir, "trip_feed")), test_from
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = TRAIN_START_DATE,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Return two weeks of forecast and actual daily trip counts per pickup location."""
    return forecast_demand(
        get_distinct_trips(read_table(spark, data_dir, "meter_trips")),
        learn_from,
        test_from,
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pickup locations to four clusters by their time-of-day demand profile."""
    return cluster_locations(
        get_distinct_trips(read_table(spark, data_dir, "meter_trips"))
    )
