"""Streaming job that tracks run attempts, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.run_records import get_valid_attempts
from tripmart.operators.run_trends import (
    summarize_recent_attempts,
    get_attempts_since_last_success,
)
from tripmart.sources.staging import StagedWriter
from tripmart.sources.tables import PartitionedTable
from tripmart.streaming.running import process_available_batches

_RECENT_ATTEMPTS_SCHEMA = {
    "site_id": "bigint",
    "attempt_id": "bigint",
    "status": "string",
    "attempt_utc": "timestamp_ntz",
}


class AttemptTracker:
    """Tracks each site's latest attempt and last success, storing state under ``root``.

    A late success can fall anywhere among a site's failures, so all failures since the last success must be retained.
    As a single value in Spark's state store that list would be unbounded, so the state is a table with one row per
    attempt. Sites are hashed into ``shards``, which defaults to the shuffle partition count, as in a state store. The
    count is persisted with the table, and each micro-batch reads and rewrites only the shards that contain its sites.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int | None = None):
        self.root = root
        self.recent = PartitionedTable(
            spark,
            f"{root}/recent",
            _RECENT_ATTEMPTS_SCHEMA | {"site_shard": "int"},
            "site_shard",
        )
        self._shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._writer = StagedWriter(self.recent)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the attempts that have arrived since the last checkpoint."""
        process_available_batches(
            stream_df,
            lambda batch_df, _: self.take_in(batch_df),
            f"{self.root}/stream_progress",
        )

    def take_in(self, attempts_df: DataFrame) -> None:
        """Idempotently merge attempts into the state table, ignoring invalid ones."""
        self._writer.finish_stopped_run()
        shard = F.pmod(
            F.hash("site_id"),
            F.lit(self.recent.fixed_shard_count(lambda: self._shards)),
        )
        incoming_df = get_valid_attempts(attempts_df).select(
            *_RECENT_ATTEMPTS_SCHEMA, shard.alias("site_shard")
        )
        (affected_shards,) = incoming_df.agg(F.collect_set("site_shard")).first()
        if affected_shards:
            combined_df = self.recent.read(affected_shards).unionByName(incoming_df)
            self._writer.replace_partitions(
                get_attempts_since_last_success(combined_df).distinct()
            )

    def standing(self) -> DataFrame:
        """Summarize each site's status from the attempts processed so far."""
        return summarize_recent_attempts(self.recent.read())
