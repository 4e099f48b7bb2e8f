"""Streaming job that validates each inbox file exactly once."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.inbox import VERDICT_SCHEMA, daily_tally, validate_files
from tripmart.sources.tables import UnpartitionedTable
from tripmart.streaming.running import start_available_now


class InboxValidationLog:
    """Logs one result per inbox file under ``root``. Validation is stateless, and Spark's file sink is exactly-once."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.verdicts = UnpartitionedTable(spark, f"{root}/verdicts", VERDICT_SCHEMA)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Validate the files that have arrived since the last checkpoint."""
        writer = (
            validate_files(stream_df)
            .select(*VERDICT_SCHEMA)
            .writeStream.format("parquet")
            .option("path", self.verdicts.path)
        )
        start_available_now(writer, f"{self.root}/stream_progress").awaitTermination()

    def daily_tally(self) -> DataFrame:
        """Summarize the logged validation outcomes by arrival date."""
        return daily_tally(self.verdicts.read())
