"""Compare the operators that distribute skewed groups across tasks with plain Python reference results."""

import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import list_data_files, make_feed_df, make_df, raw_trip, values
from tests.comparison import assert_matches_sql, assert_same_rows
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.ordering import compute_median_bounds, with_position, with_rank
from tripmart.operators.rows import prefilter_duplicate_keys
from tripmart.operators.skew import lookup_join, salted_join
from tripmart.plans.ordered_silver import write_in_pickup_order
from tripmart.queries.expected_sql import load_expected_sql
from tripmart.queries.health import failure_recovery_spells
from tripmart.sources.tables import PartitionedTable

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_positions_are_consecutive_across_partitions(spark):
    numbers = random.Random(3).sample(range(10_000), 500)
    df = make_df(spark, [(number,) for number in numbers], {"number": "int"})
    numbered_df = with_position(df, [F.desc("number")])
    assert values(numbered_df, "position", "number") == list(
        enumerate(sorted(numbers)[::-1], 1)
    )
    assert with_position(df.filter("number < 0"), ["number"]).isEmpty()


def test_silver_files_are_in_pickup_order(spark, tmp_path):
    trips = [raw_trip(f"T{index}", f"2024-01-0{1 + index % 3}") for index in range(60)]
    numbered_df = write_in_pickup_order(
        clean_trips(make_feed_df(spark, trips)), str(tmp_path / "silver")
    )
    ids_per_file = [
        pq.read_table(file)["trip_id"].to_pylist()
        for file in sorted(list_data_files(tmp_path))
    ]
    sorted_ids = [
        trip["trip_id"]
        for trip in sorted(
            trips, key=lambda trip: (trip["pickup_datetime"], trip["trip_id"])
        )
    ]
    assert (
        len(ids_per_file) > 3
        and [trip_id for trip_ids in ids_per_file for trip_id in trip_ids] == sorted_ids
    )
    expected = [
        (index + 1, index % 20 + 1, trip_id) for index, trip_id in enumerate(sorted_ids)
    ]
    assert values(numbered_df, "position", "day_position", "trip_id") == expected


def test_ties_share_rank_and_nulls_sort_first(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 2]), rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]))
        for _ in range(120)
    ]
    ranked_df = with_rank(
        make_df(spark, rows, dict.fromkeys(("site", "day", "zone"), "int")),
        ["site"],
        "day",
        ["zone"],
    )
    keys = [tuple(value or 0 for value in row) for row in rows]
    expected = [
        (*row, 1 + sum(other[0] == key[0] and other < key for other in keys))
        for row, key in zip(rows, keys)
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_median_bounds_are_exact(spark):
    rng = random.Random(5)
    groups = {
        None: [3.0],
        "far apart": [-1e300, 1e300],
        "signed": [-2.0, -1.0, -0.0, 0.0, 1e-300, 5.0],
        "one band": [100 + rng.random() * 1e-6 for _ in range(200)],
        "copies": [7.0] * 300 + [8.0] * 300,
        **{
            f"random {size}": [rng.lognormvariate(2, 1) for _ in range(size)]
            for size in range(2, 40)
        },
    }
    records = [(key, value) for key, group in groups.items() for value in group]
    df = make_df(spark, records, {"key": "string", "x": "double"})
    assert {
        row[0]: tuple(row[1:])
        for row in compute_median_bounds(df, ["key"], "x").collect()
    } == {
        key: (len(group), statistics.median_low(group), statistics.median_high(group))
        for key, group in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 500) AS key"
    )
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS key", "id * 2 AS fact")
    expected_df = df.join(lookup_df, df["key"].eqNullSafe(lookup_df["key"]), how).drop(
        lookup_df["key"]
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how).collect(), expected_df.collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"]).select(
        "key", F.spark_partition_id()
    )
    row_counts = defaultdict(Counter)
    for key, partition_id in joined_df.collect():
        row_counts[key][partition_id] += 1
    assert row_counts[0].total() == 10_000 and max(row_counts[0].values()) < 4_000


@pytest.mark.parametrize(("max_broadcast", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, capsys, max_broadcast, is_broadcast
):
    df = spark.range(6).selectExpr("id", "id % 3 AS key")
    lookup_df = make_df(
        spark, [(0, 10), (0, 20), (1, 30)], {"key": "bigint", "fact": "bigint"}
    )
    joined_df = lookup_join(df, lookup_df, ["key"], max_broadcast=max_broadcast)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert values(joined_df, "id", "fact") == [
        (0, 10),
        (0, 20),
        (1, 30),
        (3, 10),
        (3, 20),
        (4, 30),
    ]


def test_prefilter_drops_only_unique_keys_and_is_null_safe(spark):
    df = make_df(
        spark, [(key,) for key in ("a", "a", "A", None, None, "")], {"key": "string"}
    )
    assert values(prefilter_duplicate_keys(df, ["key"]), "key") == [
        None,
        None,
        "a",
        "a",
    ]


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "bigint", "pickup_date": "date"}
    )
    date_expr = "date_add(DATE '2024-01-01', int(if(id % 3 = 0, 0, 1 + id % 20))) AS pickup_date"
    table.replace_partitions(
        spark.range(60_000, numPartitions=16).selectExpr("id", date_expr)
    )
    assert len(list_data_files(tmp_path / "pickup_date=2024-01-01")) >= 4
    assert table.read().distinct().count() == 60_000


def test_failure_streaks_span_partitions(spark, data_dir):
    assert_matches_sql(
        failure_recovery_spells(spark, data_dir),
        load_expected_sql("failure_recovery_spells"),
        data_dir,
    )
