"""Queries on data quality: checks on every site's stored layers, and the history of saved check results."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.labels import join_labels
from tripmart.functions.measures import total_trips
from tripmart.operators import check_history, checks
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.drift import SITE_GOLD_KEY
from tripmart.operators.facts import (
    duplicate_keys,
    join_facts_to_sites,
    compute_layer_totals,
    compute_site_facts,
)
from tripmart.operators.outliers import find_outlier_trips
from tripmart.plans.site_quality import PublishedLayers, check_sites, repair_gold
from tripmart.scratch import new_scratch_path
from tripmart.sources.dataset import read_table, read_tables


def _read_sites_and_layers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "sites", "stored_trips", "stored_metrics")


def cross_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch quality gate's Silver, Gold and reconciliation checks on every site and return the failures."""
    results = check_sites(
        *_read_sites_and_layers(spark, data_dir),
        checks.CROSS_LAYER_CHECKS,
        new_scratch_path(spark, "checks")
    )
    return results.filter("NOT passed").select("site_id", "check_name", "observed")


def stored_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load's table checks on every site and return the failures."""
    results = check_sites(
        *_read_sites_and_layers(spark, data_dir),
        checks.TABLE_CHECKS,
        new_scratch_path(spark, "checks")
    )
    return results.filter("NOT passed").selectExpr(
        "site_id", "check_name", "bigint(observed) AS observed"
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart's eight not-null, uniqueness and grain tests on every site."""
    facts = compute_site_facts(*_read_sites_and_layers(spark, data_dir))
    results = checks.run_checks(
        facts, checks.MART_TESTS, keep=["site_id"], observed_type="bigint"
    )
    return results.selectExpr(
        "site_id", "check_name AS test_name", "observed AS failures", "passed"
    )


def quality_gate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sites whose Silver and Gold both pass the gate, and return each site's result and published counts."""
    published = PublishedLayers(spark, new_scratch_path(spark, "published"))
    gate_results = published.gate_and_publish(*_read_sites_and_layers(spark, data_dir))
    totals = compute_layer_totals(
        published.silver.read(), published.gold.read(), by=["site_id"]
    )
    return join_facts_to_sites(gate_results, totals).select(
        "site_id",
        "published",
        join_labels("failed_checks").alias("failed_checks"),
        "silver_rows",
        "gold_rows",
    )


def gold_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, zone) keys in each site's Gold table."""
    gold = read_table(spark, data_dir, "stored_metrics")
    return duplicate_keys(gold, SITE_GOLD_KEY, total_trips().alias("trips"))


def gold_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's drift between Gold and Silver, and write a Gold table with only the affected dates rebuilt."""
    silver, gold = read_tables(spark, data_dir, "stored_trips", "stored_metrics")
    return repair_gold(silver, gold, new_scratch_path(spark, "gold-repair"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality scorecard: each site's latest check results, check count, pass count and pass rate."""
    return check_history.build_scorecard(read_table(spark, data_dir, "check_results"))


def check_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly failures per check, with the number of affected sites."""
    return check_history.count_weekly_failures(
        read_table(spark, data_dir, "check_results")
    )


def trip_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose distance, fare or duration exceeds sixteen times their zone's median."""
    return find_outlier_trips(clean_trips(read_table(spark, data_dir, "trip_feed")))
