"""Build the mart table from Silver and run its data tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.checks import (
    MART_TESTS,
    CheckScope,
    collect_checks,
    enforce_quality_gate,
)
from tripmart.operators.facts import compute_layer_facts
from tripmart.operators.mart import (
    LOOKBACK_DAYS,
    get_lookback_cutoff,
    build_staging_trips,
)
from tripmart.operators.merges import delete_and_insert
from tripmart.operators.metrics import GOLD_KEY, compute_rounded_daily_metrics
from tripmart.schemas import GOLD_SCHEMA
from tripmart.sources.staging import StagedWriter
from tripmart.sources.tables import PartitionedTable

STAGING_VIEW = "staging_trips"


def create_staging_view(silver: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Register Silver as a temporary SQL view with the staging columns, and return that view."""
    build_staging_trips(silver).createOrReplaceTempView(name)
    return silver.sparkSession.table(name)


class Mart:
    """The mart's daily fact table at ``path``. It is small, so it is partitioned by month rather than by day."""

    def __init__(
        self, spark: SparkSession, path: str, scope: CheckScope = CheckScope.ALL_DATES
    ):
        self.table = PartitionedTable(
            spark, path, GOLD_SCHEMA | {"pickup_month": "date"}, "pickup_month"
        )
        self.scope = scope
        self._writer = StagedWriter(self.table)

    def read(self) -> DataFrame:
        """Read the fact table."""
        return self.table.read().drop("pickup_month")

    def build(self, silver: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> None:
        """Build the full table on the first run, and upsert the keys within the lookback window on later runs.

        Other rows are retained even if their trips were updated or deleted; ``find_stale_rows`` detects those. Raises
        ``QualityGateError`` if a test fails on the stored mart, or on the staged trips within the mart's ``scope``.
        The lookback filter prunes ``silver`` whether it is partitioned by ``pickup_date`` or by ``pickup_month``.
        """
        self._writer.finish_stopped_run()
        staging = recent_trips = create_staging_view(silver)
        if self.table.location.exists():
            existing_facts = self.table.read()
            cutoff = get_lookback_cutoff(existing_facts, lookback_days)
            is_lookback_month = F.col("pickup_month") >= cutoff.replace(day=1)
            pruned_silver = (
                silver.filter(is_lookback_month)
                if "pickup_month" in silver.columns
                else silver
            )
            recent_trips = build_staging_trips(
                pruned_silver.filter(F.col("pickup_date") >= cutoff)
            )
            recent_facts = existing_facts.filter(is_lookback_month).drop("pickup_month")
            facts = delete_and_insert(
                recent_facts, compute_rounded_daily_metrics(recent_trips), GOLD_KEY
            )
        else:
            facts = compute_rounded_daily_metrics(staging)
        self._writer.replace_partitions(
            facts.withColumn("pickup_month", F.trunc("pickup_date", "month"))
        )
        scoped_trips = staging if self.scope is CheckScope.ALL_DATES else recent_trips
        enforce_quality_gate(
            collect_checks(
                scoped_trips,
                lambda ids: compute_layer_facts(
                    scoped_trips, self.read(), trip_ids=ids
                ),
                MART_TESTS,
            )
        )
