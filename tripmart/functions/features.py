"""Derived trip features. All time arithmetic uses ``timestamp_ntz``, so daylight saving time never affects results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import TRIP_FEATURES_SCHEMA

# Morning and evening peak hours, applied to every day of the week.
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values as ``decimal(18,6)``."""
    return (end - start).cast("decimal(18,6)")


def trip_minutes(pickup: Column, dropoff: Column) -> Column:
    """Return the trip duration in fractional minutes."""
    return elapsed_seconds(pickup, dropoff).cast("double") / 60


def revenue(fare: Column, tip: Column) -> Column:
    """Return fare plus tip. Null tips are treated as zero, and negative tips are included."""
    return fare + F.zeroifnull(tip)


def is_peak(hour: Column) -> Column:
    """Return 1 for peak hours and 0 otherwise, so averaging the flag gives the peak share."""
    return hour.isin(*PEAK_HOURS).cast("int")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def time_features() -> dict[str, Column]:
    """Return the columns derived from pickup and dropoff times, for ``withColumns``. Trips are dated by pickup."""
    pickup = F.col("pickup_datetime")
    hour = F.hour(pickup)
    return {
        "trip_minutes": trip_minutes(pickup, F.col("dropoff_datetime")),
        "pickup_date": pickup.cast("date"),
        "pickup_hour": hour,
        "is_peak": is_peak(hour),
    }


def trip_features() -> dict[str, Column]:
    """Return all derived Silver columns in schema order, for ``withColumns`` on typed trips."""
    features = time_features() | {
        "revenue": revenue(F.col("fare_amount"), F.col("tip_amount"))
    }
    return {name: features[name] for name in TRIP_FEATURES_SCHEMA}
