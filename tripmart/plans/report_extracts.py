"""CSV extracts for reporting tools: Gold metrics and the latest check results for all sites."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.check_history import get_latest_results
from tripmart.operators.drift import SITE_GOLD_KEY
from tripmart.schemas import CHECK_RESULTS_SCHEMA, GOLD_SCHEMA
from tripmart.session import run_in_parallel
from tripmart.sources.extracts import export_csv, read_csv_extract

GOLD_EXTRACT_SCHEMA = {"site_id": "bigint"} | GOLD_SCHEMA


class ReportExtracts:
    """Reads and writes the CSV extracts in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.gold_path = f"{folder}/daily_zone_metrics"
        self.checks_path = f"{folder}/latest_checks"

    def export(self, gold: DataFrame, check_results: DataFrame) -> None:
        """Write both extracts in sorted order, overwriting the previous ones."""
        run_in_parallel(
            self.spark,
            lambda: export_csv(
                gold.select(*GOLD_EXTRACT_SCHEMA), SITE_GOLD_KEY, self.gold_path
            ),
            lambda: export_csv(
                get_latest_results(check_results).select(*CHECK_RESULTS_SCHEMA),
                ["site_id", "check_name"],
                self.checks_path,
            ),
        )

    def read_gold(self) -> DataFrame:
        """Read the Gold extract with its declared schema."""
        return read_csv_extract(self.spark, self.gold_path, GOLD_EXTRACT_SCHEMA)

    def read_checks(self) -> DataFrame:
        """Read the check results extract with its declared schema."""
        return read_csv_extract(self.spark, self.checks_path, CHECK_RESULTS_SCHEMA)
