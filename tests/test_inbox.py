"""Compare the inbox queries with a reference implementation that reads one file at a time with Python's csv module."""

import csv
import hashlib
import io
import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, list_data_files, make_df, raw_trip, values
from tests.comparison import assert_same_rows
from tripmart.functions import csv_text
from tripmart.operators.inbox import TEXT_COLUMNS
from tripmart.plans.inbox_ingest import (
    InboxArchive,
    ingest_inbox,
    get_rejected_files_table,
)
from tripmart.plans.trip_store import TripStore
from tripmart.queries import inbox, streams
from tripmart.schemas import INBOX_FILES_SCHEMA, TRIP_INPUT_SCHEMA

HEADER = ",".join(TRIP_INPUT_SCHEMA)
_EOF_SENTINEL = "end of text"


def _csv_line(trip_id: str, **overrides) -> str:
    return ",".join(raw_trip(trip_id, **overrides).values())


# Synthetic files covering edge cases and corrupt input.
EDGE_CASE_FILES = [
    (
        "first.csv",
        f"{HEADER}\n{_csv_line('A')}\n{_csv_line('B')}\n{_csv_line('B', fare_amount='11')}",
    ),
    (
        "fix.CSV",
        f"\ufeff\r\n{HEADER},depot,depot\r\n\r\n{_csv_line('A', fare_amount='20')},north,south\r\nshort\r\n",
    ),
    (
        "undo.csv",
        f"{HEADER}\n{_csv_line('A')}\n{_csv_line('B')}\n{_csv_line('B', fare_amount='11')}",
    ),
    (
        "quotes.csv",
        f'"note",{HEADER},trip_id\n"a,""b""\r\n\nc\\",{_csv_line("007", tip_amount="NA")},X\n""\n \n',
    ),
    ("long.csv", f'{HEADER},note\n{_csv_line("L")},"' + 'x,""\n' * 20_000 + '"'),
    ("absent.txt", None),
    ("other.csv.bak", f"{HEADER}\n{_csv_line('C')}"),
    ("unclosed.csv", f'{HEADER},note\n{_csv_line("C")},"a""\n{_csv_line("D")}\n'),
    ("unclosed header.csv", '"trip_id'),
    ("overlong.csv", f"{HEADER}\n{_csv_line('C')},"),
    ("nothing.csv", ""),
    ("header only.csv", "trip_id\n\n"),
    ("case.csv", f"{HEADER.replace('trip_', 'Trip_')}\n{_csv_line('C')}"),
    (
        "invalid.csv",
        f"{HEADER}\n{_csv_line('None')}\n{_csv_line('C', pickup_zone='N/A')}",
    ),
]


def _edge_case_rows() -> list[tuple]:
    return [
        (-index, name, datetime(2024, 1, 1 + index // 2), text)
        for index, (name, text) in enumerate(EDGE_CASE_FILES)
    ]


def _read_csv(text: str) -> list[list[str]] | None:
    """Return the non-empty records, or None if an unclosed quote consumes the appended EOF sentinel."""
    lines = io.StringIO(f"{text}\n{_EOF_SENTINEL}", newline="")
    *records, last = (record for record in csv.reader(lines) if record)
    return records if last == [_EOF_SENTINEL] else None


def _parse_valid_trip(record: dict) -> tuple | None:
    try:
        pickup, dropoff = (
            datetime.fromisoformat(record[f"{end}_datetime"].strip())
            for end in ("pickup", "dropoff")
        )
        distance = float(record["trip_distance"])
        fare = float(record["fare_amount"])
        zones = (record["pickup_zone"], record["dropoff_zone"])
        if not (
            record["trip_id"].strip()
            and dropoff > pickup
            and 0 < distance < math.inf
            and 0 <= fare < math.inf
        ):
            return None
    except (KeyError, ValueError):
        return None
    try:
        tip = float(record["tip_amount"])
    except (KeyError, ValueError):
        tip = 0.0
    minutes = (dropoff - pickup).total_seconds() / 60
    revenue = fare + (tip if math.isfinite(tip) else 0)
    return (
        pickup,
        dropoff,
        *zones,
        record.get("payment_type"),
        distance,
        minutes,
        revenue,
    )


def _validate_file(file: dict) -> dict:
    if file["content"] is None:
        return {"verdict": "not_found"}
    if not file["file_name"].lower().endswith(".csv"):
        return {"verdict": "unsupported_type"}
    lines = _read_csv(file["content"].removeprefix("\ufeff"))
    if lines is None or any(len(line) > len(lines[0]) for line in lines):
        return {"verdict": "malformed"}
    if len(lines) < 2:
        return {"verdict": "empty"}
    if missing := sorted(set(TRIP_INPUT_SCHEMA) - set(lines[0])):
        return {"verdict": "missing_columns", "missing": ",".join(missing)}
    raw_records = [dict(reversed(list(zip(lines[0], line)))) for line in lines[1:]]
    records = [
        {
            name: value
            for name, value in record.items()
            if value not in ("", "NA", "N/A", "None")
        }
        for record in raw_records
    ]
    trips = {
        record["trip_id"]: trip
        for record in records
        if (trip := _parse_valid_trip(record))
    }
    counts = {"record_count": len(records), "valid_trips": len(trips)}
    return {
        "verdict": "admitted" if trips else "no_valid_trips",
        "records": records,
        "trips": trips,
    } | counts


@pytest.fixture(scope="module", params=["sample", "awkward"])
def inbox_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    directory = tmp_path_factory.mktemp("inbox")
    pq.write_table(
        make_arrow_table(_edge_case_rows(), INBOX_FILES_SCHEMA),
        directory / "inbox_files.parquet",
    )
    return str(directory)


@pytest.fixture(scope="module")
def judged(inbox_dir):
    files = pq.read_table(f"{inbox_dir}/inbox_files.parquet").to_pylist()
    return [
        file | _validate_file(file)
        for file in sorted(
            files, key=lambda file: (file["arrived_at_utc"], file["file_id"])
        )
    ]


@pytest.fixture(scope="module")
def admitted(judged):
    return [file for file in judged if file["verdict"] == "admitted"]


def test_file_validation_matches_reference(spark, inbox_dir, judged):
    result_df = inbox.inbox_admission(spark, inbox_dir)
    assert_same_rows(
        result_df.collect(),
        [[file.get(name) for name in result_df.columns] for file in judged],
    )


def test_union_rows_match_reference(spark, inbox_dir, admitted):
    expected = [
        (file["file_id"], row_number, *map(record.get, TEXT_COLUMNS))
        for file in admitted
        for row_number, record in enumerate(file["records"], start=1)
    ]
    assert_same_rows(inbox.inbox_union_rows(spark, inbox_dir).collect(), expected)


def test_batch_ingest_matches_sequential_ingest(spark, inbox_dir, admitted):
    silver = {
        key: (key, file["file_id"], *trip)
        for file in admitted
        for key, trip in file["trips"].items()
    }
    assert_same_rows(
        inbox.inbox_ingest_run(spark, inbox_dir).collect(), list(silver.values())
    )


def test_archive_deduplicates_by_content_hash(spark, inbox_dir, admitted):
    archive = {}
    for file in admitted:
        name = "batch_" + hashlib.sha256(file["content"].encode()).hexdigest()[:16]
        archive.setdefault(
            name, (name, file["file_id"], file["file_name"], file["record_count"])
        )
    assert_same_rows(
        inbox.inbox_archive_once(spark, inbox_dir).collect(), list(archive.values())
    )


def test_stream_validates_each_file_once(spark, inbox_dir, judged):
    totals = defaultdict(Counter)
    for file in judged:
        counts = {name: file.get(name, 0) for name in ("record_count", "valid_trips")}
        size_bytes = len((file["content"] or "").encode())
        totals[file["arrived_at_utc"].date(), file["verdict"]].update(
            files=1, size=size_bytes, **counts
        )
    expected = [(*key, *counts.values()) for key, counts in totals.items()]
    assert_same_rows(
        streams.stream_inbox_discovery(spark, inbox_dir).collect(), expected
    )


def test_parsing_matches_csv_module_on_random_text(spark):
    rng = random.Random(2)
    alphabet = ['"', '"', ",", "\n", "\r\n", "a", " ", "\\"]
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(4000)}
    records = csv_text.split_records(F.col("text"))
    fields = F.when(
        F.forall(records, csv_text.closes_every_quote),
        F.transform(records, csv_text.split_fields),
    )
    parsed_df = make_df(spark, [(text,) for text in texts], {"text": "string"}).select(
        "text", fields
    )
    assert dict(parsed_df.collect()) == {text: _read_csv(text) for text in texts}


def test_ingest_preserves_unknown_columns_and_logs_rejected_files(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    rows = _edge_case_rows()
    ingest_inbox(store, make_df(spark, [rows[1], rows[5]], INBOX_FILES_SCHEMA))
    assert store.silver.read_with_extras().first().other_cells == {"depot": "north"}
    assert values(store.gold.read(), "trip_count", "total_revenue") == [(1, 23.5)]
    assert values(get_rejected_files_table(store).read(), "file_name", "verdict") == [
        ("absent.txt", "not_found")
    ]


def test_archived_batch_is_retrievable_and_never_rewritten(spark, tmp_path):
    archive = InboxArchive(spark, str(tmp_path / "archive"))
    rows = _edge_case_rows()
    archive.add(make_df(spark, rows[2:3], INBOX_FILES_SCHEMA))
    archive_name = archive.contents().first().archive_name
    files_before = list_data_files(tmp_path)
    archive.add(make_df(spark, rows[:3], INBOX_FILES_SCHEMA))
    assert files_before < list_data_files(tmp_path)
    assert values(archive.find(archive_name), "file_name", "trip_id") == [
        ("undo.csv", trip_id) for trip_id in "ABB"
    ]
