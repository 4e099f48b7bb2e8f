"""Tests for the physical plan properties that the queries need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import builders
from tripmart.operators.bloom import apply_bloom_filter
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.date_cells import DateBuckets
from tripmart.operators.merges import prior_versions, split_by_dates
from tripmart.plans.mart_build import Mart
from tripmart.plans.meter_intake import LoadRequest
from tripmart.plans.meter_load import MeterWarehouse
from tripmart.plans.trip_store import TripStore
from tripmart.queries import (
    demand,
    feed,
    health,
    inbox,
    ingest,
    meter,
    quality,
    reports,
)
from tripmart.streaming.feed import upsert_micro_batch


@pytest.fixture
def plan_of(spark, data_dir, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(query) -> str:
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_shuffles_once_after_partial_deduplication(plan_of):
    plan = plan_of(feed.feed_clean_trips)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_cleaning_evaluates_regex_once_per_field(plan_of):
    assert plan_of(feed.feed_clean_trips).count("RLIKE") == 7


def test_gold_preview_prunes_unused_columns_and_avoids_full_sort(plan_of):
    plan = plan_of(feed.latest_busiest)
    assert "note" not in plan and "passenger_count" not in plan
    assert "TakeOrderedAndProject" in plan


def test_meter_validity_filter_is_pushed_down(plan_of):
    scan = plan_of(demand.hourly_demand_profile).partition("FileScan")[2]
    assert "GreaterThan(trip_distance,0.0)" in scan and "tip_amount" not in scan


@pytest.fixture
def written_plans(monkeypatch, settings) -> dict[str, str]:
    """Record the physical plan of every Parquet write, keyed by output directory name."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plans, write = {}, DataFrameWriter.parquet

    def record_plan(writer, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


def test_meter_load_hashes_once_and_shuffles_only_affected_partitions_once_per_layer(
    spark, written_plans, tmp_path
):
    warehouse = MeterWarehouse(spark, str(tmp_path / "warehouse"))
    for name, days in (("month", (3, 4, 5)), ("stray", (4,))):
        rows = [builders.meter_row(f"2024-02-0{day} 10:00") for day in days]
        builders.make_df(spark, rows, builders.METER_FILE_SCHEMA).write.parquet(
            str(tmp_path / name)
        )
        warehouse.load(LoadRequest.for_path(str(tmp_path / name)))
    plans = {
        name: written_plans[name]
        for name in ("records", "trip_records", "silver", "bronze")
    }
    assert [name for name, plan in plans.items() if "StructsToJson" in plan] == [
        "records"
    ]
    assert [name for name, plan in plans.items() if "concat_ws" in plan] == ["silver"]
    assert [plan.count("Exchange") for plan in plans.values()] == [0, 1, 0, 1]
    assert re.findall(r"bronze/pickup_date=([\d-]+)", plans["bronze"]) == ["2024-02-04"]


def test_meter_load_sorts_by_date_before_hex_encoding_ids(
    spark, written_plans, tmp_path
):
    builders.make_df(
        spark, [builders.meter_row()], builders.METER_FILE_SCHEMA
    ).write.parquet(str(tmp_path / "month"))
    MeterWarehouse(spark, str(tmp_path / "warehouse")).load(
        LoadRequest.for_path(str(tmp_path / "month"))
    )
    for layer in ("silver", "bronze"):
        assert re.search(
            r"hex\(source_record_id(.*\n){1,3}.*Sort \[cast\(tpep_pickup",
            written_plans[layer],
        )


def test_latest_checks_export_reads_single_log_file_without_shuffle(
    spark, tmp_path, monkeypatch
):
    warehouse = MeterWarehouse(spark, str(tmp_path))
    exported = {}
    save = DataFrameWriter.save
    for run_id, check_names in (("earlier", ["c"]), ("latest", ["b", None, "a", "b"])):
        warehouse.check_history.append(
            run_id, [{"run_id": run_id, "check_name": name} for name in check_names]
        )

    def record_export(writer, path, *args, **kwargs):
        exported[path.rpartition("/")[2]] = writer._df
        save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", record_export)
    for run_id, check_names in (("unknown", []), ("latest", [None, "a", "b", "b"])):
        warehouse.export_extracts(run_id)
        assert [
            result.check_name for result in exported["latest_checks"].collect()
        ] == check_names
    assert [
        file.rpartition("/")[2] for file in exported["latest_checks"].inputFiles()
    ] == ["part-latest.json"]
    assert (
        "Exchange"
        not in exported["latest_checks"]._jdf.queryExecution().executedPlan().toString()
    )


def test_hot_key_exceeding_bucket_limit_is_deduplicated_before_bucket_shuffle(
    spark, plan_of
):
    buckets = DateBuckets({date(2024, 2, 4): 9000}, cores=4, max_cell_rows=500)
    for key_expr, distinct_keys, expected_shuffles in (
        ("id", 9000, 1),
        ("if(id % 3 = 0, 0, id)", 6001, 2),
    ):
        df = spark.range(9000).selectExpr(
            "id", f"{key_expr} AS key", "DATE '2024-02-04' AS pickup_date"
        )
        deduplicated_df = buckets.first_per_key(df, ["key"], ["id"])
        assert (
            plan_of(lambda *_, df=deduplicated_df: df).count("Exchange")
            == expected_shuffles
        )
        partition_sizes = deduplicated_df.rdd.glom().map(len).collect()
        assert sum(partition_sizes) == distinct_keys and max(partition_sizes) <= 500


def test_small_batch_prefilters_existing_trips_before_shuffle(
    spark, many_tasks, plan_of
):
    existing_df = spark.range(200_000)
    key_hashes_df = spark.range(0, 200_000, 100).select(F.xxhash64("id"))
    filtered_df = apply_bloom_filter(existing_df, F.xxhash64("id"), key_hashes_df)
    assert (
        filtered_df.filter("id % 100 = 0").count() == 2000
        and filtered_df.count() < 2020
    )
    plan = plan_of(lambda *_: prior_versions(existing_df, spark.range(5), ["id"]))
    assert re.search(
        r"Exchange hashpartitioning\(id(.*\n){1,2}.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_micro_batch_looks_up_existing_ids_once(spark, written_plans, tmp_path):
    store = TripStore(spark, str(tmp_path))
    for day in ("2024-05-14", "2024-05-15"):
        upsert_micro_batch(
            store, builders.make_feed_df(spark, [builders.raw_trip(day, day)])
        )
    assert [
        name for name, plan in written_plans.items() if f"{store.silver.path}]" in plan
    ] == ["known"]


def test_lookback_prunes_monthly_silver_partitions(spark, written_plans, tmp_path):
    trips_df = clean_trips(builders.make_feed_df(spark, [builders.raw_trip("A")]))
    writer = trips_df.withColumn(
        "pickup_month", F.trunc("pickup_date", "month")
    ).write.partitionBy("pickup_month")
    writer.parquet(str(tmp_path / "silver"))
    for _ in range(2):
        Mart(spark, str(tmp_path / "mart")).build(
            spark.read.parquet(str(tmp_path / "silver"))
        )
    assert re.search(
        r"silver\], PartitionFilters: \[[^]]*>= 2024-03-01", written_plans["rows"]
    )


def test_split_by_dates_prunes_partitions_on_both_sides(spark, plan_of, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.backfill(clean_trips(builders.make_feed_df(spark, [builders.raw_trip("A")])))
    for split_df in split_by_dates(store.silver.read(), [date(2024, 1, 2)]):
        assert re.search(
            r"DataFilters: \[\].*PartitionFilters: \[[^]]*2024-01-02",
            plan_of(lambda *_, df=split_df: df),
        )


def test_file_validation_avoids_hash_shuffle(plan_of):
    assert "hashpartitioning" not in plan_of(inbox.inbox_union_rows)


def test_snapshot_audit_reads_only_key_columns(plan_of):
    plan = plan_of(health.snapshot_audit)
    assert not any(
        column in plan for column in ("revenue", "trip_distance", "avg_distance")
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.ingested_site_health,
        quality.model_tests,
        health.check_rollup,
        reports.top_zones,
        demand.approx_heavy_routes,
        meter.meter_key_conflicts,
    ],
)
def test_aggregations_avoid_cross_joins_and_python_udfs(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(query))
