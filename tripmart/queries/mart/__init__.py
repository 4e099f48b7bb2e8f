"""Queries on the serving mart."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.mart import STAGING_SCHEMA, find_stale_rows
from tripmart.operators.revisions import silver_as_of, build_trip_version_history
from tripmart.plans.mart_build import Mart, create_staging_view
from tripmart.schemas import SILVER_SCHEMA
from tripmart.scratch import materialize, new_scratch_path
from tripmart.sources.dataset import read_table
from tripmart.sources.tables import PartitionedTable


def _build_mart_incrementally(
    spark: SparkSession, data_dir: str
) -> tuple[Mart, DataFrame]:
    """Build the mart from the Silver snapshot as of each batch, and return it with the final snapshot."""
    feed = read_table(spark, data_dir, "trip_feed")
    month_expr = "trunc(pickup_date, 'month') AS pickup_month"
    versions = build_trip_version_history(feed).selectExpr(
        *STAGING_SCHEMA, "batch_no", "replaced_in_batch", month_expr
    )
    table = PartitionedTable(
        spark,
        new_scratch_path(spark, "trip-versions"),
        dict(versions.dtypes),
        "pickup_month",
    )
    table.replace_partitions(versions)
    versions = table.read()
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    for (batch_no,) in sorted(feed.select("batch_no").distinct().collect()):
        mart.build(silver_as_of(versions, batch_no))
    return mart, versions.filter("replaced_in_batch IS NULL")


def staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``staging_trips`` view, which exposes thirteen typed Silver columns to SQL users."""
    return create_staging_view(clean_trips(read_table(spark, data_dir, "trip_feed")))


def mart_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and tested mart after a full build from the entire feed's Silver data."""
    mart = Mart(spark, new_scratch_path(spark, "mart"))
    mart.build(
        materialize(
            clean_trips(read_table(spark, data_dir, "trip_feed")).select(
                *SILVER_SCHEMA
            ),
            "silver",
        )
    )
    return mart.read()


def mart_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart after one incremental build per batch, using a 62-day lookback window."""
    mart, _ = _build_mart_incrementally(spark, data_dir)
    return mart.read()


def mart_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are missing, outdated or orphaned in the incremental mart because of the lookback window."""
    mart, silver = _build_mart_incrementally(spark, data_dir)
    return find_stale_rows(mart.read(), silver)
