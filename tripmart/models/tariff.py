"""Estimate the tariff by least-squares regression of fare on distance and duration, to validate suspicious fares."""

from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmart.functions.features import trip_minutes
from tripmart.operators.meter import pickup_date, get_source_columns

# A row is plausible if each of these columns is positive and doesn't exceed its limit.
MAX_PLAUSIBLE_VALUES = {"trip_distance": 100, "trip_minutes": 180, "fare_amount": 500}

_VARIABLES = tuple(MAX_PLAUSIBLE_VALUES)
_PAIRS = tuple(combinations_with_replacement(range(len(_VARIABLES)), 2))


@dataclass(frozen=True)
class Tariff:
    """A fitted tariff and its holdout RMSE. Both are None without training rows; the RMSE also requires test rows."""

    train_rows: int
    test_rows: int
    base_fare: float | None = None
    per_mile: float | None = None
    per_minute: float | None = None
    test_rmse: float | None = None

    def expected_fare(self, distance: Column, minutes: Column) -> Column:
        """Return the fare this tariff predicts for a trip."""
        return distance * self.per_mile + minutes * self.per_minute + self.base_fare


def _covariance_matrix(moments: Row) -> np.ndarray:
    matrix = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    for (row, column), covariance in zip(_PAIRS, moments.covariances):
        matrix[row, column] = matrix[column, row] = covariance
    return matrix


def fit_tariff(meter_df: DataFrame, test_from: date) -> Tariff:
    """Fit on the deduplicated, plausible rows with a pickup before ``test_from``, and evaluate on the rest.

    Means and covariances determine both the coefficients and the RMSE, so a single aggregation is enough.
    """
    minutes = trip_minutes(
        F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    )
    deduplicated_df = (
        meter_df.select(*get_source_columns(meter_df))
        .distinct()
        .withColumn("trip_minutes", minutes)
    )
    plausible_df = deduplicated_df.filter(
        " AND ".join(
            f"{name} > 0 AND {name} <= {max_value}"
            for name, max_value in MAX_PLAUSIBLE_VALUES.items()
        )
    )
    moments_df = plausible_df.groupBy(
        (pickup_date() >= test_from).alias("is_test")
    ).agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, _VARIABLES)).alias("means"),
        F.array(
            *(
                F.covar_pop(_VARIABLES[row], _VARIABLES[column])
                for row, column in _PAIRS
            )
        ).alias("covariances"),
    )
    moments = {row.is_test: row for row in moments_df.collect()}
    train = moments.get(False)
    test = moments.get(True)
    if train is None:
        return Tariff(train_rows=0, test_rows=test.rows if test else 0)

    covariance = _covariance_matrix(train)
    rates = np.linalg.lstsq(covariance[:2, :2], covariance[:2, 2], rcond=None)[0]
    residual_weights = np.append(-rates, 1.0)
    base_fare = float(residual_weights @ train.means)
    if test is None:
        return Tariff(train.rows, 0, base_fare, *rates.tolist())
    test_mse = (
        residual_weights @ _covariance_matrix(test) @ residual_weights
        + (residual_weights @ test.means - base_fare) ** 2
    )
    return Tariff(
        train.rows,
        test.rows,
        base_fare,
        *rates.tolist(),
        float(np.sqrt(max(test_mse, 0.0))),
    )
