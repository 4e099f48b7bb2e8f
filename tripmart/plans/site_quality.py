"""Data quality jobs that process many sites at once. Bad data in one site never affects another."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.clock import timestamp_id, utc_literal, utc_now
from tripmart.operators.checks import CROSS_LAYER_CHECKS, Check, run_checks
from tripmart.operators.drift import detect_drift, rebuild_drifted_dates
from tripmart.operators.facts import compute_site_facts
from tripmart.operators.skew import salted_join
from tripmart.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tripmart.scratch import write_and_reread
from tripmart.session import run_in_parallel
from tripmart.sources.filesystem import Location
from tripmart.sources.staging import StagingArea, mark_ready
from tripmart.sources.tables import UnpartitionedTable, PartitionedTable

SITE_CHECKS_SCHEMA = {
    "run_id": "bigint",
    "checked_at_utc": "timestamp_ntz",
    "site_id": "bigint",
    "check_name": "string",
    "passed": "boolean",
    "observed": "double",
}

# Target limits per shard, used to choose the shard count.
_SITES_PER_SHARD = 64
_TRIPS_PER_SHARD = 2_000_000


def check_sites(
    sites: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    checks: Iterable[Check],
    path: str,
) -> DataFrame:
    """Run ``checks`` on every site, append the results to the history at ``path`` and return this run's results."""
    now = utc_now()
    run_id = timestamp_id(now)
    audit_columns = {"run_id": F.lit(run_id), "checked_at_utc": utc_literal(now)}
    history = UnpartitionedTable(sites.sparkSession, path, SITE_CHECKS_SCHEMA)
    history.append(
        run_checks(
            compute_site_facts(sites, silver, gold), checks, keep=["site_id"]
        ).withColumns(audit_columns)
    )
    return history.read().filter(F.col("run_id") == run_id)


def repair_gold(silver: DataFrame, gold: DataFrame, folder: str) -> DataFrame:
    """Write the drift ``findings`` and a repaired ``gold`` into the new ``folder``, and return the findings."""
    findings = write_and_reread(detect_drift(silver, gold), f"{folder}/findings")
    rebuild_drifted_dates(silver, gold, findings).write.parquet(f"{folder}/gold")
    return findings


class PublishedLayers:
    """Silver and Gold tables for all sites under ``root``. A site's two layers are always published together.

    Partitioning by site would create small files, so sites are hashed into ``shards`` partitions, and publishing
    rewrites only the shards of the published sites. By default, the shard count is derived from the size of the first
    candidate data. It is stored with the tables. An interrupted publish is completed by the next run.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int | None = None):
        self.spark = spark
        self.root = root
        site_field = {"site_id": "bigint"}
        shard_field = {"site_shard": "int"}
        self.silver = PartitionedTable(
            spark,
            f"{root}/silver",
            site_field | SILVER_SCHEMA | shard_field,
            "site_shard",
        )
        self.gold = PartitionedTable(
            spark, f"{root}/gold", site_field | GOLD_SCHEMA | shard_field, "site_shard"
        )
        self._shards = shards
        self._staging = StagingArea(spark, f"{root}/staging")

    def gate_and_publish(
        self, sites: DataFrame, silver: DataFrame, gold: DataFrame
    ) -> DataFrame:
        """Stage the candidate data, and replace both layers of each site that passes the cross-layer checks.

        Failing sites keep their existing data. Returns ``site_id``, ``published`` and sorted ``failed_checks``.
        """
        self._staging.finish_stopped_run(lambda folder, _: self._publish(folder))
        with self._staging.new_folder() as folder:
            silver, gold = run_in_parallel(
                self.spark,
                partial(write_and_reread, silver, f"{folder.path}/candidate_silver"),
                partial(write_and_reread, gold, f"{folder.path}/candidate_gold"),
            )
            results = check_sites(
                sites, silver, gold, CROSS_LAYER_CHECKS, f"{self.root}/check_history"
            )
            gate_results = results.groupBy("site_id").agg(
                F.bool_and("passed").alias("published"),
                F.expr(
                    "sort_array(collect_list(if(passed, NULL, check_name))) AS failed_checks"
                ),
            )
            passing_sites = write_and_reread(
                gate_results.filter("published").select("site_id"),
                f"{folder.path}/passed",
            )
            num_shards = self.silver.fixed_shard_count(
                lambda: self._shards or _compute_shard_count(sites, silver)
            )
            stage_layer = partial(
                _stage_shards,
                folder,
                passing_sites,
                F.pmod(F.hash("site_id"), F.lit(num_shards)),
            )
            run_in_parallel(
                self.spark,
                partial(stage_layer, self.silver, silver),
                partial(stage_layer, self.gold, gold),
            )
            mark_ready(folder)
            self._publish(folder)
        return gate_results

    def _publish(self, folder: Location) -> None:
        def publish_table(table: PartitionedTable) -> None:
            table.overwrite_partitions(
                self.spark.read.parquet(f"{folder.path}/new_{table.location.name}")
            )

        run_in_parallel(
            self.spark,
            partial(publish_table, self.silver),
            partial(publish_table, self.gold),
        )


def _compute_shard_count(sites: DataFrame, silver: DataFrame) -> int:
    return math.ceil(
        max(sites.count() / _SITES_PER_SHARD, silver.count() / _TRIPS_PER_SHARD, 1)
    )


def _stage_shards(
    folder: Location,
    sites: DataFrame,
    shard: Column,
    table: PartitionedTable,
    candidates: DataFrame,
) -> None:
    """Stage a full replacement for each shard that contains any of ``sites``."""
    rows = salted_join(candidates, sites, ["site_id"], "semi").withColumn(
        "site_shard", shard
    )
    if table.exists():
        (affected_shards,) = sites.agg(F.collect_set(shard)).first()
        other_site_rows = salted_join(
            table.read_with_extras(affected_shards), sites, ["site_id"], "anti"
        )
        rows = rows.unionByName(other_site_rows, allowMissingColumns=True)
    table.rebalanced(rows).write.parquet(f"{folder.path}/new_{table.location.name}")
