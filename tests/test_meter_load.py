"""Tests for loading meter files from disk."""

import csv
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from tests.builders import (
    METER_FILE_SCHEMA,
    make_arrow_table,
    list_data_files,
    meter_row,
    values,
)
from tripmart.errors import EmptyBatchError, MissingColumnsError, QualityGateError
from tripmart.operators import bloom
from tripmart.operators.checks import CheckScope
from tripmart.operators.date_cells import DateBuckets
from tripmart.plans.meter_intake import LoadRequest, inspect_meter_files
from tripmart.plans.meter_load import MeterWarehouse

FEBRUARY_ROWS = [
    meter_row("2024-02-02 10:00"),
    meter_row("2024-02-02 10:00"),
    meter_row(tpep_pickup_datetime=None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return MeterWarehouse(spark, str(tmp_path / "warehouse"))


def _write_meter_file(path, rows, schema=METER_FILE_SCHEMA, rename=str) -> str:
    table = make_arrow_table(rows, schema)
    pq.write_table(
        table.rename_columns([rename(name) for name in table.column_names]), path
    )
    return str(path)


def _read_export(warehouse, name) -> list[dict]:
    part_files = sorted(list_data_files(f"{warehouse.root}/extracts/{name}"))
    return [
        record
        for file in part_files
        for record in csv.DictReader(file.read_text().splitlines())
    ]


def test_handles_reload_with_schema_drift_and_late_arriving_month(warehouse, tmp_path):
    start_times = [datetime(2024, 3, day, tzinfo=UTC) for day in (1, 2)]
    warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(tmp_path / "cabs_2024-02.parquet", FEBRUARY_ROWS),
            start_times[0],
        )
    )
    bronze_files = list_data_files(warehouse.bronze.path)
    drifted_schema = dict(
        reversed(
            (
                METER_FILE_SCHEMA | {"passenger_count": "double", "vendorid": "int"}
            ).items()
        )
    )
    warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(
                tmp_path / "again.parquet", FEBRUARY_ROWS, drifted_schema, str.upper
            ),
            start_times[1],
        )
    )
    assert list_data_files(warehouse.bronze.path) == bronze_files
    assert (
        values(warehouse.bronze.read(), "day(ingested_at_utc)", "source_month")
        == [(1, "2024-02")] * 2
    )
    assert values(warehouse.silver.read(), "day(ingested_at_utc)", "source_month") == [
        (2, "")
    ]

    february_files = list_data_files(warehouse.silver.path) | list_data_files(
        warehouse.gold.path
    )
    warehouse.load_file(
        _write_meter_file(tmp_path / "cabs_2024-01.parquet", [meter_row()])
    )
    assert february_files <= list_data_files(warehouse.root)
    layer_counts = values(
        warehouse.run_log.read(), "bronze_rows", "silver_rows", "gold_rows"
    )
    assert layer_counts == [(2, 1, 1), (2, 1, 1), (3, 2, 2)]
    assert warehouse.check_history.read().filter("passed").count() == 24
    assert [
        row["pickup_date"] for row in _read_export(warehouse, "daily_location_metrics")
    ] == ["2024-01-31", "2024-02-02"]
    check_names = [
        row["check_name"] for row in _read_export(warehouse, "latest_checks")
    ]
    assert len(check_names) == 8 and check_names == sorted(check_names)


def test_invalid_files_fail_before_any_write(warehouse, tmp_path):
    path_by_error = {
        FileNotFoundError: str(tmp_path / "absent.parquet"),
        MissingColumnsError: _write_meter_file(
            tmp_path / "narrow.parquet", FEBRUARY_ROWS, {"vendorid": "bigint"}
        ),
        EmptyBatchError: _write_meter_file(tmp_path / "empty.parquet", []),
    }
    for error, path in path_by_error.items():
        with pytest.raises(error):
            warehouse.load_file(path)
    assert not (tmp_path / "warehouse").exists()


def test_duplicates_in_other_partitions_fail_load_after_saving_check_results(
    warehouse, tmp_path
):
    warehouse.load_file(_write_meter_file(tmp_path / "february.parquet", FEBRUARY_ROWS))
    for layer in (warehouse.silver, warehouse.gold):
        layer.append(layer.read([date(2024, 2, 2)]))
    january_path = _write_meter_file(tmp_path / "january.parquet", [meter_row()])
    with pytest.raises(QualityGateError, match="^2 quality check"):
        warehouse.load_file(january_path)
    failed_df = warehouse.check_history.read().filter("NOT passed")
    assert values(failed_df, "check_name", "observed") == [
        ("gold_grain_unique", 1),
        ("trip_id_unique", 1),
    ]
    assert warehouse.run_log.read().count() == 1

    summary = MeterWarehouse(
        warehouse.spark, warehouse.root, CheckScope.CHANGED_DATES
    ).load_file(january_path)
    assert (summary["bronze_rows"], summary["silver_rows"], summary["gold_rows"]) == (
        3,
        3,
        3,
    )


def test_backlog_continues_after_failures_and_exports_only_valid_tables(
    warehouse, tmp_path, caplog
):
    invalid_path = _write_meter_file(
        tmp_path / "invalid.parquet", [meter_row(seconds=0)]
    )
    missing_path = str(tmp_path / "absent.parquet")
    february_path = _write_meter_file(tmp_path / "february.parquet", FEBRUARY_ROWS)
    warehouse.load_backlog([LoadRequest.for_path(invalid_path)])
    assert not _read_export(warehouse, "latest_checks")
    warehouse.load_backlog(
        map(LoadRequest.for_path, [missing_path, february_path, missing_path])
    )
    assert values(warehouse.run_log.read(), "source_file") == [february_path]
    assert [row["passed"] for row in _read_export(warehouse, "latest_checks")] == [
        "true"
    ] * 8
    assert "silver_nonempty" in caplog.text and caplog.text.count("was refused") == 2


def test_schema_is_validated_per_file(spark, tmp_path):
    partial_schema = {
        name: dtype
        for name, dtype in METER_FILE_SCHEMA.items()
        if name not in ("vendorid", "tip_amount")
    }
    string_schema = METER_FILE_SCHEMA | {"passenger_count": "string"}
    paths = {
        "empty": _write_meter_file(tmp_path / "empty.parquet", []),
        "narrow": _write_meter_file(
            tmp_path / "narrow.parquet", FEBRUARY_ROWS, partial_schema
        ),
        "text": _write_meter_file(
            tmp_path / "text.parquet",
            [meter_row(passenger_count="3.0")],
            string_schema,
            str.title,
        ),
    }
    assert sorted(map(tuple, inspect_meter_files(spark, paths).collect())) == [
        ("empty", True, "", 0, 0, 0),
        ("narrow", False, "tip_amount,vendorid", None, None, None),
        ("text", True, "", 1, 1, 3),
    ]


def test_backlog_exports_after_each_successful_load(warehouse, tmp_path):
    def generate_requests():
        yield LoadRequest.for_path(
            _write_meter_file(tmp_path / "february.parquet", FEBRUARY_ROWS)
        )
        warehouse.gold.append(warehouse.gold.read())
        yield LoadRequest.for_path(
            _write_meter_file(tmp_path / "january.parquet", [meter_row()])
        )

    warehouse.load_backlog(generate_requests())
    assert [
        row["pickup_date"] for row in _read_export(warehouse, "daily_location_metrics")
    ] == ["2024-02-02"]


def test_uncastable_values_are_preserved_and_keep_records_distinct(warehouse, tmp_path):
    raw_values = [("CRD", 1.5), ("CSH", 1.0), ("2", 1.0), (None, 1.0)]
    rows = [
        meter_row(payment_type=payment, passenger_count=passengers)
        for payment, passengers in raw_values
    ]
    drifted_schema = METER_FILE_SCHEMA | {
        "payment_type": "string",
        "passenger_count": "double",
    }
    warehouse.load_file(
        _write_meter_file(tmp_path / "retyped.parquet", rows, drifted_schema)
    )
    warehouse.load_file(
        _write_meter_file(
            tmp_path / "plain.parquet", [meter_row(payment_type=2, passenger_count=1)]
        )
    )
    assert values(warehouse.bronze.read(), "payment_type", "delivered_cells") == [
        (None, None),
        (None, '{"passenger_count":1.5,"payment_type":"CRD"}'),
        (None, '{"payment_type":"CSH"}'),
        (2, None),
    ]


def test_missing_gold_table_is_fully_rebuilt(warehouse, tmp_path):
    warehouse.load_file(_write_meter_file(tmp_path / "february.parquet", FEBRUARY_ROWS))
    other_warehouse = MeterWarehouse(warehouse.spark, str(tmp_path / "other"))
    other_warehouse.silver.append(warehouse.silver.read())
    other_warehouse.load_file(
        _write_meter_file(tmp_path / "january.parquet", [meter_row()])
    )
    assert values(other_warehouse.gold.read(), "pickup_date") == [
        date(2024, 1, 31),
        date(2024, 2, 2),
    ]


def test_every_load_registers_five_catalog_tables_and_preserves_source_columns(
    spark, tmp_path
):
    warehouse = MeterWarehouse(spark, str(tmp_path / "warehouse"), namespace="fleet")
    with pytest.raises(QualityGateError):
        warehouse.load_file(
            _write_meter_file(
                tmp_path / "broken.parquet", [meter_row(trip_distance=0.0)]
            )
        )
    assert [spark.table(f"fleet.{name}").count() for name in warehouse.tables()] == [
        1,
        0,
        0,
        8,
        0,
    ]

    extended_schema = METER_FILE_SCHEMA | {"cab_class": "string"}
    warehouse.load_file(
        _write_meter_file(
            tmp_path / "vans.parquet", [meter_row(cab_class="van")], extended_schema
        )
    )
    assert [spark.table(f"fleet.{name}").count() for name in warehouse.tables()] == [
        2,
        1,
        1,
        16,
        1,
    ]
    assert values(spark.table("fleet.bronze_taxi_trips"), "cab_class") == [None, "van"]


def test_full_records_are_shuffled_only_for_duplicate_keys(
    warehouse, tmp_path, monkeypatch
):
    shuffled_counts = []
    first_per_key = DateBuckets.first_per_key

    def count_records(buckets, df, *args):
        shuffled_counts.append(df.filter("fare_amount IS NOT NULL").count())
        return first_per_key(buckets, df, *args)

    monkeypatch.setattr(DateBuckets, "first_per_key", count_records)
    unique_rows = [
        meter_row(seconds=seconds, fare_amount=5.0) for seconds in range(1, 51)
    ]
    duplicates = [
        meter_row(),
        meter_row(),
        meter_row(seconds=700.0001),
        meter_row(seconds=700.0002),
    ]
    first_load = warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(tmp_path / "month.parquet", unique_rows + duplicates)
        )
    )
    assert shuffled_counts == [4, 4]
    assert (first_load["bronze_rows"], first_load["silver_rows"]) == (52, 53)

    updates = [
        unique_rows[0],
        meter_row(seconds=2, fare_amount=7.0),
        meter_row(seconds=3, fare_amount=-1.0),
    ]
    second_load = warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "amended.parquet", updates))
    )
    assert (second_load["bronze_rows"], second_load["silver_rows"]) == (54, 53)
    assert values(
        warehouse.silver.read().filter("trip_minutes < 0.06"), "fare_amount"
    ) == [5.0, 5.0, 7.0]


def test_stored_row_is_smaller_than_its_hex_encoded_ids(warehouse, tmp_path):
    rows = [meter_row(seconds=seconds) for seconds in range(1, 5001)]
    warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "month.parquet", rows))
    )
    assert warehouse.bronze.location.byte_count() < 64 * len(rows)
    assert warehouse.silver.location.byte_count() < 128 * len(rows)


def test_file_is_staged_once(warehouse, tmp_path, monkeypatch):
    rows = [meter_row(seconds=seconds) for seconds in range(1, 51)]
    copies = []
    write = DataFrameWriter.parquet

    def record_copies(writer, path, *args, **kwargs):
        write(writer, path, *args, **kwargs)
        if sum(
            pq.read_metadata(file).num_rows for file in list_data_files(path)
        ) == len(rows):
            copies.append(path.rpartition("/")[2])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_copies)
    warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "month.parquet", rows))
    )
    assert sorted(copies) == ["bronze", "records", "silver"]


@pytest.mark.parametrize(("keys", "expected_keys"), [(0, 0), (3000, 1), (3000, 10**12)])
def test_persisted_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, keys, expected_keys
):
    key_hash = F.xxhash64("id")
    might_contain = bloom.build_persisted_bloom_filter(
        key_hash,
        spark.range(keys).select(key_hash),
        expected_keys,
        str(tmp_path / "filter"),
    )
    matched_ids = values(spark.range(10_000).filter(might_contain), "id")
    assert set(range(keys)) <= set(matched_ids) and len(matched_ids) <= keys * 1.02


MONTH_ROWS = [
    meter_row(seconds=seconds, vendorid=None, fare_amount=5.0)
    for seconds in range(1, 51)
]


@pytest.fixture
def merged_rows(warehouse, tmp_path, monkeypatch) -> dict[str, int]:
    """Load ``MONTH_ROWS``, then record how many rows each layer's merge shuffles during the next load."""
    warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(tmp_path / "cabs_2024-01.parquet", MONTH_ROWS)
        )
    )
    counts = {}
    first_per_key = DateBuckets.first_per_key

    def count_rows(buckets, df, keys, order):
        counts["bronze" if "source_record_id" in keys else "silver"] = df.count()
        return first_per_key(buckets, df, keys, order)

    monkeypatch.setattr(DateBuckets, "first_per_key", count_rows)
    return counts


def test_trips_superseded_by_month_reload_skip_merge(warehouse, tmp_path, merged_rows):
    repriced = [row | {"fare_amount": 7.0} for row in MONTH_ROWS[2:]] + [
        MONTH_ROWS[0] | {"fare_amount": -1.0}
    ]
    warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "repriced.parquet", repriced))
    )
    assert merged_rows["silver"] == 2
    assert (
        values(warehouse.silver.read(), "fare_amount", "source_month")
        == [(5.0, "2024-01")] * 2 + [(7.0, "")] * 48
    )


def test_redelivered_records_skip_merge_and_new_records_are_deduplicated(
    warehouse, tmp_path, merged_rows
):
    new_rows = [
        MONTH_ROWS[0] | {"fare_amount": 7.0},
        meter_row("2024-02-02 10:00"),
        meter_row(tpep_pickup_datetime=None),
    ]
    warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(
                tmp_path / "resent.parquet", MONTH_ROWS + MONTH_ROWS[:5] + new_rows * 2
            )
        )
    )
    assert merged_rows["bronze"] == 6
    assert (
        values(warehouse.bronze.read(), "source_month") == [""] * 3 + ["2024-01"] * 50
    )


def test_upsert_merges_only_existing_rows_with_matching_keys(
    warehouse, tmp_path, merged_rows
):
    updates = [
        MONTH_ROWS[0],
        MONTH_ROWS[1] | {"fare_amount": 7.0},
        meter_row(fare_amount=9.0),
    ]
    summary = warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "amended.parquet", updates))
    )
    assert merged_rows == {"silver": 5, "bronze": 4}
    assert summary["bronze_rows"] == 52
    assert values(warehouse.silver.read(), "fare_amount") == [5.0] * 49 + [7.0, 9.0]
    assert (
        values(warehouse.silver.read(), "source_month") == [""] * 3 + ["2024-01"] * 48
    )


def _rows_scanned(executed_df: DataFrame) -> int:
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan" in scan.nodeName()
    )


def test_row_for_existing_partition_causes_no_extra_scans_of_new_partitions(
    warehouse, tmp_path, settings, monkeypatch
):
    warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(tmp_path / "february.parquet", FEBRUARY_ROWS[:1])
        )
    )
    scanned_rows, write = {}, DataFrameWriter.parquet

    def record_scans(writer, path, *args, **kwargs):
        writer._df.collect()
        scanned_rows[path.rpartition("/")[2]] = _rows_scanned(writer._df)
        write(writer, path, *args, **kwargs)

    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans)
    rows = MONTH_ROWS + [MONTH_ROWS[0], meter_row("2024-02-02 11:00")]
    summary = warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "january.parquet", rows))
    )
    assert (summary["bronze_rows"], summary["silver_rows"]) == (52, 52)
    assert scanned_rows["trip_keys"] == scanned_rows["record_keys"] == 1
    assert scanned_rows["trip_records"] <= 5 and scanned_rows["bronze"] == len(rows) + 1


def test_null_and_duplicate_rows_are_merged_when_partition_exists_in_only_one_layer(
    warehouse, tmp_path
):
    seed_warehouse = MeterWarehouse(warehouse.spark, str(tmp_path / "earlier"))
    seed_warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(
                tmp_path / "first.parquet", FEBRUARY_ROWS + MONTH_ROWS[:1]
            )
        )
    )
    warehouse.silver.append(seed_warehouse.silver.read([date(2024, 2, 2)]))
    warehouse.bronze.append(seed_warehouse.bronze.read([date(2024, 1, 31), None]))
    null_row = dict.fromkeys(METER_FILE_SCHEMA)
    rows = [
        FEBRUARY_ROWS[0] | {"fare_amount": 7.0},
        FEBRUARY_ROWS[2],
        MONTH_ROWS[0],
        MONTH_ROWS[1],
        MONTH_ROWS[1],
        null_row,
        null_row,
    ]
    assert (
        warehouse.load(
            LoadRequest.for_path(_write_meter_file(tmp_path / "second.parquet", rows))
        )["bronze_rows"]
        == 5
    )
    assert values(warehouse.silver.read(), "fare_amount") == [5.0, 5.0, 7.0]
    assert set(warehouse.bronze.read_with_extras().columns) == set(
        warehouse.bronze.schema
    )


def test_checks_scan_each_valid_trip_once_and_no_bronze_records(
    spark, warehouse, tmp_path, settings, monkeypatch
):
    df_class = type(spark.range(0))
    scanned_rows, collect = [], df_class.collect

    def record_scans(df):
        rows = collect(df)
        if "check_name" in df.columns:
            scanned_rows.append(_rows_scanned(df))
        return rows

    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(df_class, "collect", record_scans)
    summary = warehouse.load(
        LoadRequest.for_path(_write_meter_file(tmp_path / "month.parquet", MONTH_ROWS))
    )
    assert (summary["bronze_rows"], summary["silver_rows"], summary["gold_rows"]) == (
        50,
        50,
        1,
    )
    assert len(MONTH_ROWS) <= sum(scanned_rows) <= len(MONTH_ROWS) + 10


def test_checks_count_all_violations_and_rows_across_split_and_empty_files(
    warehouse, tmp_path, settings
):
    warehouse.load(
        LoadRequest.for_path(
            _write_meter_file(tmp_path / "february.parquet", FEBRUARY_ROWS)
        )
    )
    trip_df = warehouse.silver.read()
    partition_path = f"{warehouse.silver.path}/pickup_date=2024-02-02"
    # Inject synthetic bad values, each in a separate file.
    bad_values = [
        (name, None)
        for name in ("trip_id", "trip_id", "pickup_location_id", "dropoff_location_id")
    ]
    bad_values += [
        ("trip_distance", -0.0),
        ("trip_distance", float("nan")),
        ("trip_minutes", -1.0),
        ("trip_minutes", None),
    ]
    for index, (name, value) in enumerate(bad_values):
        overrides = {"trip_id": F.lit(str(index))} | {
            name: F.lit(value).cast(warehouse.silver.schema[name])
        }
        warehouse.silver.append(trip_df.withColumns(overrides))
    trip_df.drop("pickup_date").limit(0).write.parquet(partition_path, mode="append")
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    request = LoadRequest.for_path(
        _write_meter_file(tmp_path / "january.parquet", MONTH_ROWS)
    )
    with pytest.raises(QualityGateError, match="^5 quality check"):
        warehouse.load(request)
    assert {
        result["check_name"]: result["observed"]
        for result in warehouse.check_history.entry(request.run_id)
    } == {
        "bronze_nonempty": 52,
        "silver_nonempty": 59,
        "trip_id_complete": 2,
        "trip_id_unique": 1,
        "positive_distance": 1,
        "positive_duration": 1,
        "locations_complete": 2,
        "gold_grain_unique": 0,
    }
