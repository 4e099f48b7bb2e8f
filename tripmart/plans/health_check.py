"""Write health reports for multiple sites or for the single site in a ``TripStore``."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.health import FAILED, REFUSED, SiteTables, build_health_reports
from tripmart.plans.trip_store import TripStore
from tripmart.schemas import SITE_LIMITS_SCHEMA
from tripmart.sources.extracts import export_json
from tripmart.sources.literals import create_literal_df


@dataclass(frozen=True)
class HealthCheckResult:
    """The written reports, and counts of the sites that failed validation or could not be reported on."""

    reports: DataFrame
    failed_sites: int
    refused_sites: int

    @property
    def is_healthy(self) -> bool:
        """Whether every site has a report without errors."""
        return self.failed_sites == self.refused_sites == 0


def write_health_reports(
    tables: SiteTables, now: datetime, path: str
) -> HealthCheckResult:
    """Write one JSON report per site to ``path``, including failing sites. The audited tables are not modified."""
    reports = build_health_reports(tables, now)
    export_json(reports, path)
    written_reports = reports.sparkSession.read.schema(reports.schema).json(path)
    counts = written_reports.agg(
        *(F.count_if(F.col("status") == status) for status in (FAILED, REFUSED))
    ).first()
    return HealthCheckResult(written_reports, *counts)


def read_site_tables(
    store: TripStore,
    max_data_age_days: float | None = None,
    max_run_age_hours: float | None = None,
    site_id: int = 1,
) -> SiteTables:
    """Read the tables in ``store`` as a single site with the given warning thresholds."""
    site = {
        "site_id": site_id,
        "max_data_age_days": max_data_age_days,
        "max_run_age_hours": max_run_age_hours,
    }
    sites = create_literal_df(store.spark, [site], SITE_LIMITS_SCHEMA)

    def add_site_id(df: DataFrame) -> DataFrame:
        # A literal id would be constant-folded, leaving downstream joins without a join key.
        return df.withColumn("site_id", sites.select("site_id").scalar())

    return SiteTables(
        sites=sites,
        silver=add_site_id(store.silver.read()),
        gold=add_site_id(store.gold.read()),
        history=add_site_id(_read_latest_summary(store)),
        attempts=add_site_id(store.journal.attempts.read()),
        check_results=add_site_id(store.journal.check_results.read()),
    )


def _read_latest_summary(store: TripStore) -> DataFrame:
    """Return the latest summary as unparsed text, so that the health report can validate it."""
    file = store.journal.latest_summary
    summary_df = create_literal_df(
        store.spark,
        [{"summary": file.read_text()}] if file.exists() else [],
        {"summary": "string"},
    )
    return summary_df.withColumn(
        "run_id",
        F.expr("zeroifnull(try_cast(get_json_object(summary, '$.run_id') AS bigint))"),
    )
