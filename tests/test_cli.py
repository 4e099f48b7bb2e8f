"""End-to-end CLI tests, from raw file ingestion to health reporting."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    METER_FILE_SCHEMA,
    make_arrow_table,
    list_data_files,
    meter_row,
    raw_trip,
    values,
    write_csv,
)
from tripmart.cli import main
from tripmart.plans.inbox_ingest import get_rejected_files_table
from tripmart.plans.trip_store import TripStore
from tripmart.queries.index import get_named_queries


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args: str) -> tuple[int, dict]:
        exit_code = main([*args, "--root", str(tmp_path / "site")], spark)
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_cli


def test_site_is_healthy_until_ingest_fails(run, tmp_path):
    exit_code, report = run("health")
    assert (exit_code, report["errors"]) == (
        2,
        ["missing_layer", "no_checks", "no_summary"],
    )
    exit_code, summary = run(
        "ingest-batch",
        write_csv(tmp_path / "rides.csv", [raw_trip("A"), raw_trip("B")]),
    )
    assert (exit_code, summary["silver_rows"], summary["quality_checks_passed"]) == (
        0,
        2,
        10,
    )
    exit_code, report = run("health", "--max-data-age-days", "20")
    assert (exit_code, report["status"], report["warnings"]) == (
        0,
        "passed",
        ["data_too_old"],
    )

    assert run("build-mart") == run("export") == (0, {})
    (extract,) = list_data_files(tmp_path / "site" / "extracts" / "daily_zone_metrics")
    assert (
        extract.read_text().splitlines()[1]
        == "1,2024-05-14,Harbour,2,50.0,5.5,24.0,1.0"
    )

    with pytest.raises(FileNotFoundError):
        run("ingest-batch", str(tmp_path / "absent.csv"))
    exit_code, report = run("health")
    assert (exit_code, report["errors"], report["attempt"]["error_type"]) == (
        2,
        ["attempt_failed"],
        "FileNotFoundError",
    )


def test_inbox_files_are_ingested_exactly_once(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    store = TripStore(spark, str(tmp_path / "site"))
    inbox.mkdir()
    (inbox / "blank.csv").touch()
    for name, trip_id in (("north.csv", "A"), ("south.csv", "B"), ("notes.txt", "C")):
        write_csv(inbox / name, [raw_trip(trip_id)])
    exit_code, summary = run("ingest-inbox", str(inbox), "--check", "changed-dates")
    assert (
        exit_code,
        summary["bronze_batch_rows"],
        summary["upsert"]["new_trip_ids"],
    ) == (0, 2, 2)

    run(
        "ingest-batch",
        write_csv(tmp_path / "correction.csv", [raw_trip("A", fare_amount="77")]),
    )
    assert run("ingest-inbox", str(inbox)) == (0, {})
    write_csv(inbox / "west.csv", [raw_trip("D")])
    assert run("ingest-inbox", str(inbox))[1]["bronze_batch_rows"] == 1
    assert values(store.silver.read(), "trip_id", "fare_amount") == [
        ("A", 77),
        ("B", 21.5),
        ("D", 21.5),
    ]
    assert values(get_rejected_files_table(store).read(), "file_name") == [
        "blank.csv",
        "notes.txt",
    ]
    assert run("health")[1]["status"] == "passed"


def test_meter_file_is_loaded_and_tables_are_registered(spark, run, tmp_path):
    pq.write_table(
        make_arrow_table([meter_row()], METER_FILE_SCHEMA), tmp_path / "cabs.parquet"
    )
    exit_code, entry = run("load-meter-file", str(tmp_path / "cabs.parquet"))
    assert (exit_code, entry["status"], entry["gold_rows"]) == (0, "SUCCEEDED", 1)
    assert entry["quality_checks_passed"] == entry["quality_checks_total"] == 8
    layers = ["bronze_taxi_trips", "silver_taxi_trips", "gold_daily_zone_metrics"]
    expected_tables = {
        "cabs": [],
        "cabs_meter": [*layers, "data_quality_results", "pipeline_run_log"],
    }
    assert run("register", "cabs") == (0, expected_tables)
    gold = spark.table("cabs_meter.gold_daily_zone_metrics")
    assert values(gold, "pickup_location_id", "total_revenue") == [(7, 18.0)]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in get_named_queries().items()
    )


def test_named_query_writes_parquet(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "top_zones",
                "--tables",
                data_dir,
                "--output",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "position") == list(
        range(1, 11)
    )
