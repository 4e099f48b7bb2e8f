"""Forecast daily trips per pickup location, and cluster locations by hourly demand profile."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.features import iso_weekday
from tripmart.operators.demand import LOCATION, count_daily_trips
from tripmart.scratch import truncate_lineage
from tripmart.session import run_in_parallel

_HOURS = range(24)
_WEEKDAYS = range(1, 8)

# K-means has converged once centroids move less than this. Non-zero because summation order may vary by iteration.
_CONVERGENCE_TOLERANCE = 1e-9

# A day is an outlier (e.g. a storm) if its citywide trips deviate from the weekday median by more than this fraction.
_TYPICAL_DEVIATION = 0.2

# Smoothing prior: the trips a location needs on a weekday for them to carry as much weight as its overall share.
_WEEKDAY_PRIOR_TRIPS = 10


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "pickup_date"
    )


def _aggregate_city_trips_by_weekday(
    history_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return total and typical daily citywide trips per weekday. Days without trips count as zero."""
    date_spine_df = history_df.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(start_date, end_date), F.lit(0)
    )
    daily_df = (
        history_df.select("pickup_date", "trip_count")
        .union(date_spine_df)
        .groupBy("pickup_date", iso_weekday("pickup_date").alias("weekday"))
        .agg(F.sum("trip_count").alias("trips"))
        .withColumn("median", F.median("trips").over(Window.partitionBy("weekday")))
    )
    is_typical = F.abs(F.col("trips") - F.col("median")) <= F.col(
        "median"
    ) * _TYPICAL_DEVIATION + 3 * F.sqrt("median")
    typical_trips = F.coalesce(
        F.avg(F.when(is_typical, F.col("trips"))), F.avg("trips")
    )
    return daily_df.groupBy("weekday").agg(
        F.sum("trips").alias("city_trips"), typical_trips.alias("typical_city_trips")
    )


def forecast_demand(
    trips: DataFrame, train_from: date, forecast_from: date, days: int = 14
) -> DataFrame:
    """Return forecast and actual daily trips over ``days`` days for each location with trips in the training period.

    The forecast is the typical citywide trip count for the weekday, times the location's share on that weekday. For
    low-volume locations, that share is shrunk towards their overall share.
    """
    train_to = forecast_from - timedelta(1)
    forecast_to = forecast_from + timedelta(days - 1)
    daily_df = truncate_lineage(
        count_daily_trips(
            trips.filter(F.col("pickup_date").between(train_from, forecast_to))
        )
    )
    history_df = daily_df.filter(F.col("pickup_date") <= train_to)
    weekday_totals = (
        F.sum(F.when(iso_weekday("pickup_date") == day, F.col("trip_count")))
        for day in _WEEKDAYS
    )
    location_totals_df = history_df.groupBy(LOCATION).agg(
        F.sum("trip_count").alias("all_trips"), F.array(*weekday_totals).alias("week")
    )
    overall_share = F.col("all_trips") / history_df.agg(F.sum("trip_count")).scalar()
    calendar_df = (
        location_totals_df.select(
            LOCATION,
            "week",
            overall_share.alias("share"),
            _explode_date_range(forecast_from, forecast_to),
        )
        .withColumn("weekday", iso_weekday("pickup_date"))
        .join(
            _aggregate_city_trips_by_weekday(history_df, train_from, train_to),
            "weekday",
        )
    )
    observed = F.zeroifnull(F.element_at("week", F.col("weekday")))
    expected = F.col("share") * F.col("city_trips")
    weekday_lift = (observed + _WEEKDAY_PRIOR_TRIPS) / (expected + _WEEKDAY_PRIOR_TRIPS)
    return calendar_df.join(daily_df, [LOCATION, "pickup_date"], "left").select(
        LOCATION,
        "pickup_date",
        F.zeroifnull("trip_count").alias("actual_trips"),
        (F.col("typical_city_trips") * F.col("share") * weekday_lift).alias(
            "forecast_trips"
        ),
    )


def _assign_clusters(profiles_df: DataFrame, n_clusters: int, n_init: int) -> DataFrame:
    """Fit k-means with ``n_init`` seeds and label rows by the lowest-cost model, preferring no empty clusters."""
    n_clusters = min(n_clusters, profiles_df.select("profile").distinct().count())
    if n_clusters < 2:
        return profiles_df.withColumn("label", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=1000,
            predictionCol="label",
        ).fit(features_df)

    models = run_in_parallel(
        profiles_df.sparkSession, *(partial(fit, seed) for seed in range(n_init))
    )
    models_by_cost = sorted(models, key=lambda model: model.summary.trainingCost)
    valid_models = (
        model
        for model in models_by_cost
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters
    )
    return next(valid_models, models_by_cost[0]).transform(features_df).drop("features")


def cluster_locations(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20, n_init: int = 6
) -> DataFrame:
    """Cluster locations with at least ``min_trips`` trips by their share of trips per pickup hour.

    Clusters are numbered from 1 in order of their smallest location id. ``centre_distance`` is the Euclidean distance
    from a location's hourly profile to its cluster centroid.
    """
    hourly_df = trips.groupBy(LOCATION, "pickup_hour").agg(F.count("*").alias("trips"))
    shares_sql = ", ".join(
        f"sum(if(pickup_hour = {hour}, trips, 0)) / sum(trips)" for hour in _HOURS
    )
    profiles_df = hourly_df.groupBy(LOCATION).agg(
        F.sum("trips").alias("trips"), F.expr(f"array({shares_sql}) AS profile")
    )
    eligible_df = truncate_lineage(
        profiles_df.filter(F.col("trips") >= min_trips).sortWithinPartitions(LOCATION)
    )
    clustered_df = _assign_clusters(eligible_df, n_clusters, n_init)
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids_df = clustered_df.groupBy("label").agg(
        F.min(LOCATION).alias("smallest"), F.expr(f"array({centroid_sql}) AS centre")
    )
    cluster_order = centroids_df.agg(F.sort_array(F.collect_list("smallest"))).scalar()
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    )
    return clustered_df.join(centroids_df, "label").select(
        LOCATION,
        "trips",
        F.array_position(cluster_order, F.col("smallest"))
        .cast("int")
        .alias("cluster_no"),
        F.expr(
            f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS centre_distance"
        ),
    )
