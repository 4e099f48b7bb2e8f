"""Trip-level models that predict duration and tip probability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.features import iso_weekday
from tripmart.models.effects import fit_effects
from tripmart.models.tariff import MAX_PLAUSIBLE_VALUES
from tripmart.scratch import materialize

# Shorter distances are clamped to this value, since they carry no extra information about duration.
_MIN_DISTANCE_MILES = 0.25


def predict_durations(trips: DataFrame, test_start_date: date) -> DataFrame:
    """Train on plausible trips before ``test_start_date`` and predict the duration in minutes of the later ones.

    The model is multiplicative: minutes per mile depend on distance, hour, weekday versus weekend, and both zones.
    """
    limits = (
        f"{name} <= {MAX_PLAUSIBLE_VALUES[name]}"
        for name in ("trip_distance", "trip_minutes")
    )
    plausible_df = trips.filter(" AND ".join(limits))
    columns = (
        "trip_id",
        "trip_minutes",
        "trip_distance",
        "pickup_zone",
        "dropoff_zone",
        "pickup_date",
        "pickup_hour",
    )
    dataset = materialize(plausible_df.select(*columns), "timed-trips")
    miles = F.greatest("trip_distance", F.lit(_MIN_DISTANCE_MILES))
    factors = {
        "length": F.floor(F.log2(miles) * 2),
        "time_of_week": F.col("pickup_hour")
        + F.when(iso_weekday("pickup_date") > 5, 24).otherwise(0),
        "origin": F.col("pickup_zone"),
        "destination": F.col("dropoff_zone"),
    }
    is_training = F.col("pickup_date") < test_start_date
    model = fit_effects(
        dataset.filter(is_training),
        F.log(F.col("trip_minutes") / miles),
        factors,
        prior_rows=5,
    )
    predicted_minutes = (miles * F.exp("prediction")).alias("predicted_minutes")
    return model.predict(dataset.filter(~is_training)).select(
        "trip_id", "trip_minutes", predicted_minutes
    )


def predict_tipping(trips: DataFrame, test_start_date: date) -> DataFrame:
    """Train on trips with a known tip before ``test_start_date`` and predict the tip probability of all other trips.

    The factors are the normalized payment type and its interaction with the bucketed fare amount.
    """
    columns = (
        "trip_id",
        "tip_amount > 0 AS tipped",
        "payment_type",
        "fare_amount",
        "pickup_date",
    )
    dataset = materialize(trips.selectExpr(*columns), "paid-trips")
    payment = F.lower(F.trim("payment_type"))
    factors = {
        "payment": payment,
        "payment_and_fare": F.concat_ws(":", payment, F.floor(F.log1p("fare_amount"))),
    }
    is_training = (F.col("pickup_date") < test_start_date) & F.col("tipped").isNotNull()
    model = fit_effects(
        dataset.filter(is_training),
        F.col("tipped").cast("double"),
        factors,
        prior_rows=5,
    )
    probability = F.expr("least(greatest(prediction, 0D), 1D) AS tip_probability")
    return model.predict(dataset.filter(~is_training)).select(
        "trip_id", "tipped", probability
    )
