"""Small synthetic versions of all input tables, covering edge cases and deliberately corrupt rows."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests import builders
from tests.builders import meter_row, raw_trip, make_summary_json
from tripmart.schemas import (
    CHECK_RESULTS_SCHEMA,
    GOLD_SCHEMA,
    INBOX_FILES_SCHEMA,
    METER_LOADS_SCHEMA,
    RUN_ATTEMPTS_SCHEMA,
    RUN_HISTORY_SCHEMA,
    SILVER_SCHEMA,
    SITE_LIMITS_SCHEMA,
)

_SITE = {"site_id": "bigint"}
_FEBRUARY = "/in/cabs 2024-02.parquet"
_AMENDED = "/in/amended's.parquet"


def _feed_rows() -> list[dict]:
    initial_batch = [
        *(
            raw_trip(trip_id)
            for trip_id in (
                "A",
                "a",
                "A ",
                "007",
                "7",
                "moves",
                "refunded",
                None,
                "",
                "\u00a0\t",
            )
        ),
        raw_trip("A", trip_distance="-5"),
        raw_trip(
            "spring",
            pickup_datetime="2024-03-10T01:50",
            dropoff_datetime=" 2024-03-10 03:10:00.000001 ",
        ),
        raw_trip(
            "gap",
            pickup_datetime="2024-03-10 02:30",
            dropoff_datetime="2024-03-11 00:10",
            tip_amount="-30.005",
        ),
        raw_trip(
            "half",
            "2024-01-08",
            fare_amount="1.005",
            tip_amount="inf",
            passenger_count="2.5",
            pickup_zone="",
        ),
        raw_trip(
            "huge",
            "2024-01-07",
            fare_amount="3e15",
            passenger_count="1e12",
            trip_distance="4e13",
        ),
        raw_trip(
            "stays", "2024-01-07", fare_amount=".1", tip_amount="0.2", note='a,"b"\nc'
        ),
        raw_trip("ancient", "1500-02-28", fare_amount="0", tip_amount=None),
        *(
            raw_trip("bad time", day)
            for day in ("2024-02-30", "0000-01-01", "2024-1-2")
        ),
        *(
            raw_trip("bad fare", fare_amount=fare)
            for fare in ("NaN", "1e999", "1,5", "1d", "0x1p1", "")
        ),
    ]
    update_batch = [
        raw_trip("moves", "2024-03-09", pickup_zone="Pont-Élan"),
        raw_trip("ancient", "2024-03-09", pickup_zone="Pont-E\u0301lan"),
        raw_trip("7", fare_amount="1.0e1", passenger_count="1.0"),
        raw_trip("refunded", fare_amount="-10"),
        raw_trip("a", tip_amount=None, passenger_count=None),
        raw_trip("half", "2024-01-08", fare_amount="2.675", pickup_zone=""),
        raw_trip("huge", "2024-01-07", fare_amount="0", tip_amount="0"),
    ]
    final_batch = [
        raw_trip("moves"),
        raw_trip("new", "2031-05-05", pickup_zone="\U0001f695"),
        raw_trip("A", pickup_zone=None),
    ]
    return builders.make_feed_records(
        [raw_trip(None)],
        initial_batch,
        update_batch,
        [raw_trip("A", dropoff_datetime="")],
        final_batch,
    )


def _meter_rows() -> list[dict]:
    return [
        *[meter_row()] * 3,
        meter_row(source_file=_FEBRUARY),
        *(
            meter_row(fare_amount=fare)
            for fare in (11.0, -10.0, math.nan, math.nan, math.inf, None)
        ),
        meter_row(source_file=_AMENDED, fare_amount=1.005, tip_amount=math.nan),
        *(
            meter_row(vendorid=None, fare_amount=fare, store_and_fwd_flag='"é\n')
            for fare in (5.0, 6.0, 6.0)
        ),
        *(
            meter_row("2024-03-10 01:59:58", seconds, source_file=_FEBRUARY)
            for seconds in (3604, 3608.5, 3614)
        ),
        meter_row(
            "2024-02-29 23:59:58.250",
            source_file=_FEBRUARY,
            tolls_amount=-0.0,
            trip_distance=0.0005,
        ),
        meter_row(
            "2024-03-01 00:00:03.250",
            source_file=_FEBRUARY,
            tolls_amount=0.0,
            trip_distance=2.5e7,
        ),
        meter_row("2031-01-01 00:00:00", tip_amount=-12.345),
        meter_row(tpep_pickup_datetime=None),
        meter_row(pulocationid=None),
        meter_row(seconds=0, source_file="/in/nothing valid.parquet"),
        meter_row(pulocationid=2**40, source_file="/in/never loaded.parquet"),
        {"source_file": _AMENDED},
    ]


def _meter_load_rows() -> list[tuple]:
    files = [
        "/in/nothing valid.parquet",
        _FEBRUARY,
        "/in/absent.parquet",
        _AMENDED,
        meter_row()["source_file"],
    ]
    return [
        (i * 10, path, datetime(2024, 3, 10, 2, i)) for i, path in enumerate(files)
    ][::-1]


def _silver_row(
    site_id: int, trip_id: str | None, day_offset: int, **overrides
) -> dict:
    pickup = datetime(2024, 3, 30, 23, 30) + timedelta(day_offset)
    key_fields = {
        "site_id": site_id,
        "trip_id": trip_id,
        "pickup_datetime": pickup,
        "pickup_date": pickup.date(),
    }
    measures = {
        "trip_distance": 5.5,
        "trip_minutes": 24.0,
        "revenue": 25.0,
        "is_peak": 0,
    }
    return (
        key_fields
        | {"pickup_zone": "Harbour", "dropoff_zone": "Old Town"}
        | measures
        | overrides
    )


def _gold_row(site_id: int, day_offset: int, **overrides) -> dict:
    row = (
        site_id,
        date(2024, 3, 30) + timedelta(day_offset),
        "Harbour",
        1,
        25.0,
        5.5,
        24.0,
        0.0,
    )
    return dict(zip(_SITE | GOLD_SCHEMA, row)) | overrides


def _silver_and_gold_rows() -> tuple[list[dict], list[dict]]:
    valid_site_days = [
        (site, day) for site in (*range(1, 13), 99) for day in range(-4, 3)
    ]
    silver = [
        *(_silver_row(site, f"T{day}", day) for site, day in valid_site_days),
        *[
            _silver_row(2, "T1", 1),
            _silver_row(2, None, 4, pickup_zone=None, dropoff_zone=None),
        ]
        * 2,
        _silver_row(
            3, "T3", 1, trip_distance=math.nan, trip_minutes=-math.inf, revenue=math.inf
        ),
        _silver_row(
            3, "T4", 1, pickup_datetime=None, pickup_date=None, trip_distance=None
        ),
        _silver_row(11, "untimed", 1, pickup_datetime=None),
        _silver_row(13, "only silver", 9),
        _silver_row(13, "went nowhere", 9, trip_distance=-0.0),
    ]
    edge_case_zones = ("", None, ' a,"b"\r\nc\\ ', "#", "\uff5e", "\U0001f695")
    gold = [
        *(_gold_row(site, day) for site, day in valid_site_days),
        *[_gold_row(2, 1, pickup_date=None, pickup_zone=None, trip_count=-1)] * 2,
        _gold_row(
            3,
            1,
            trip_count=None,
            total_revenue=math.nan,
            avg_distance=-math.inf,
            peak_trip_share=None,
        ),
        *(_gold_row(14, 1, pickup_zone=zone) for zone in edge_case_zones),
    ]
    return silver, gold


def _history_rows() -> list[tuple]:
    latest_summaries = {
        4: make_summary_json(silver_rows=7.0),
        5: make_summary_json(
            "processing_duration_seconds", "quality_checks_total", bronze_batch_rows="4"
        ),
        6: make_summary_json(
            run_utc="2024-04-02T17:29:58.2+05:30", processing_duration_seconds=0.0125
        ),
    }
    edge_case_dates = ["2024-01-05", "2024-01-05", "2024-02-30", "2024-1-6", 7, None]
    older_summaries = [
        *(
            "",
            "[]",
            "null",
            "3",
            make_summary_json()[:-1],
            make_summary_json() + " x",
            f"[{make_summary_json()}]",
        ),
        make_summary_json().replace('"]', '"-]'),
        f"{make_summary_json()}, {make_summary_json()}",
        *(make_summary_json(gold_rows=count) for count in ("03", -1, None, True, " 2")),
        *(
            make_summary_json(processing_duration_seconds=seconds)
            for seconds in ("1.5", -1, math.nan, None, 0)
        ),
        *(
            make_summary_json(run_utc=timestamp)
            for timestamp in ("2024-04-02T11:45:00", "2024-02-30T11:45:00Z", 5, None)
        ),
        make_summary_json(
            upsert='{"incoming_valid_unique_trips": 2, "incoming_filtered_or_duplicate_rows": 1}'
        ),
        make_summary_json(
            "source_sha256", run_utc="2024-03-10T02:30:00Z", affected_dates="2024-01-03"
        ),
        make_summary_json("source_file_name", affected_dates=edge_case_dates),
    ]
    runs = [
        *((1, summary) for summary in older_summaries),
        *(
            (site, latest_summaries.get(site, make_summary_json()))
            for site in range(1, 12)
        ),
    ]
    return [(i, *run) for i, run in enumerate(runs)]


def _attempt_rows() -> list[tuple]:
    initial_statuses = ["failed", "failed", None]
    attempts = [
        *(
            (1, f"2024-03-10T0{hour}:30:00.5-05:00", status, None)
            for hour, status in enumerate(initial_statuses)
        ),
        *((site, "2024-04-02T03:30:00Z", "success", None) for site in range(1, 11)),
        (7, "2024-01-01T00:00:00+01:00", "failed", "OSError"),
        (8, "2024-04-02T04:29:59+01:00", "success", "ignored"),
        (9, "2024-04-02T11:50:00", "failed", None),
        (10, "2024-04-02T11:50:00Z", "SUCCESS", None),
    ]
    return [(i * 10**15, *attempt) for i, attempt in enumerate(attempts)]


def _check_result_rows() -> list[tuple]:
    results = [
        (1, 1, "old", "maybe"),
        *(
            (site, 2, name, "TRUE")
            for site in range(1, 12)
            for name in ("first", "second", "third")
        ),
        *((2, 2, name, "False") for name in ("zeta", "alpha", "zeta")),
        (3, 3, "padded", "true "),
        (99, 1, "unknown site", None),
    ]
    return [
        (i, *result, None, datetime(2024, 3, 10 + i % 2, 2, 30))
        for i, result in enumerate(results)
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all ten tables to ``output_dir`` as Parquet."""
    silver, gold = _silver_and_gold_rows()
    limits = {1: (0.0, 8.5), 2: (None, 0.01), 12: (-1.0, None)}
    contents = ["", None, "a", "a", "\ufeffé\r\n", None]
    files = [
        (i, "same.csv", datetime(2024, 1, 9 - i // 2), text)
        for i, text in enumerate(contents)
    ]
    tables = {
        "trip_feed": (_feed_rows()[::-1], builders.FEED_SCHEMA),
        "meter_trips": (_meter_rows(), builders.METER_ROWS_SCHEMA),
        "meter_loads": (_meter_load_rows(), METER_LOADS_SCHEMA),
        "inbox_files": (files, INBOX_FILES_SCHEMA),
        "sites": (
            [(site, *limits.get(site, (None, None))) for site in range(1, 16)],
            SITE_LIMITS_SCHEMA,
        ),
        "stored_trips": (silver, _SITE | SILVER_SCHEMA),
        "stored_metrics": (gold, _SITE | GOLD_SCHEMA),
        "run_history": (_history_rows(), RUN_HISTORY_SCHEMA),
        "run_attempts": (_attempt_rows(), RUN_ATTEMPTS_SCHEMA),
        "check_results": (_check_result_rows(), CHECK_RESULTS_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(
            builders.make_arrow_table(records, schema), output_dir / f"{name}.parquet"
        )
