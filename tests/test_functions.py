"""Tests for parsers, record and key hashes, and exact rounding."""

import hashlib
import math
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import METER_FILE_SCHEMA, make_df, meter_row, values
from tripmart.functions import cells, identity
from tripmart.functions.features import truncate_to_hour, is_peak, trip_minutes
from tripmart.functions.rounding import rounded_mean, rounded_sum
from tripmart.operators.meter import TRIP_KEY


def _assert_parses(spark, parser, expected):
    df = make_df(spark, [(text,) for text in expected], {"text": "string"})
    assert dict(df.select("text", parser(F.col("text"))).collect()) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 1.50 ": 1.5, "-.5": -0.5, "+3.": 3.0, "1.2E-3": 0.0012, "007": 7.0}
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "$9",
        "2 mi",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    _assert_parses(spark, cells.parse_number, valid | dict.fromkeys(invalid))


def test_parse_wall_clock_accepts_only_valid_local_timestamps(spark):
    valid = {
        "2024-02-29T23:59": datetime(2024, 2, 29, 23, 59),
        " 2024-03-10 02:30:01.25 ": datetime(2024, 3, 10, 2, 30, 1, 250000),
    }
    suffixes = [
        "",
        " 24:00",
        " 10:00:60",
        " 10:00:00.1234567",
        " 10:00Z",
        " 10:00:00.",
        " 9:00",
        " 10:00\n",
    ]
    invalid = [
        "2023-02-29 10:00",
        "0000-01-01 10:00",
        "01/02/2024 10:00",
        *(f"2024-01-01{suffix}" for suffix in suffixes),
    ]
    _assert_parses(spark, cells.parse_wall_clock, valid | dict.fromkeys(invalid))


def test_parse_instant_requires_offset_and_converts_to_utc(spark):
    equivalent = [
        "02:30:00Z",
        "02:30Z",
        "08:00:00+05:30",
        "08:00:00+0530",
        "02:00:00-00:30",
        "03:30:00.000000000+01",
    ]
    invalid = ["02:30:00", "02:30:00 UTC", "02:30:00+25:00", "24:00:00Z"]
    expected = dict.fromkeys(equivalent, datetime(2024, 3, 10, 2, 30)) | dict.fromkeys(
        invalid
    )
    _assert_parses(
        spark,
        cells.parse_instant,
        {f"2024-03-10T{time}": utc for time, utc in expected.items()},
    )


def test_flags_and_blank_text(spark):
    _assert_parses(
        spark,
        cells.parse_flag,
        {"TRUE": True, "fAlse": False, "true ": None, "1": None, None: None},
    )
    _assert_parses(
        spark,
        cells.has_text,
        {"": False, " \t\u00a0\u2003\u0085": False, " a": True, "\u200b": True},
    )


def test_time_features_ignore_daylight_saving(spark):
    df = make_df(spark, [meter_row("2024-03-10 02:50:00", 4830)], METER_FILE_SCHEMA)
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    features = df.select(
        trip_minutes(pickup, dropoff), truncate_to_hour(pickup)
    ).first()
    assert tuple(features) == (80.5, datetime(2024, 3, 10, 2))
    assert values(spark.range(24).filter(is_peak(F.col("id")) == 1), "id") == [
        7,
        8,
        9,
        16,
        17,
        18,
        19,
    ]


def test_record_and_key_hashes_use_canonical_serialization(spark):
    df = make_df(
        spark,
        [
            meter_row(
                vendorid=None, seconds=600.1234, tip_amount=math.nan, total_amount=1e7
            )
        ],
        METER_FILE_SCHEMA,
    )
    record_json = (
        '{"dolocationid":9,"fare_amount":16.5,"passenger_count":4,"pulocationid":7,"tip_amount":"NaN",'
        '"total_amount":1.0E7,"tpep_dropoff_datetime":"2024-01-31T08:15:00.123",'
        '"tpep_pickup_datetime":"2024-01-31T08:05:00.000","trip_distance":3.25}'
    )
    key = "<null>|2024-01-31 08:05:00|2024-01-31 08:15:00.1234|7|9"
    actual = df.select(
        identity.record_hash(df.columns), identity.key_hash(TRIP_KEY)
    ).first()
    assert list(actual) == [
        hashlib.sha256(text.encode()).hexdigest() for text in (record_json, key)
    ]
    _assert_parses(
        spark,
        identity.source_month,
        {"/2023-12/cabs_2024-01.parquet": "2023-12", "/amended": ""},
    )


def _round_half_away_from_zero(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_rounding_is_exact_in_any_row_order(spark):
    rng = random.Random(1)
    groups = [
        ["1.005"],
        ["-1.005"],
        ["2.67", "2.68"],
        ["0.004999", "0.000001"],
        ["99999999.994999"],
        ["0.9999999"],
    ]
    groups += [
        [f"{rng.randint(-2000, 2000) * 0.005:.3f}" for _ in range(rng.randint(1, 8))]
        for _ in range(300)
    ]
    rows = [
        (group_id, float(text))
        for group_id, group in enumerate(groups)
        for text in group
    ]
    df = make_df(
        spark, rng.sample(rows, len(rows)), {"number": "int", "amount": "double"}
    )
    rounded = df.groupBy("number").agg(
        rounded_sum("amount", places=2), rounded_mean("amount", places=2)
    )
    totals = [sum(map(Fraction, group)) for group in groups]
    assert sorted(map(tuple, rounded.collect())) == [
        (
            group_id,
            _round_half_away_from_zero(total),
            _round_half_away_from_zero(total / len(groups[group_id])),
        )
        for group_id, total in enumerate(totals)
    ]


def test_rounding_handles_extreme_and_null_amounts(spark):
    df = make_df(
        spark, [(1, 1e300), (1, 1.0), (2, None)], {"number": "int", "amount": "double"}
    )
    rounded = df.groupBy("number").agg(
        rounded_sum("amount", places=2), rounded_mean("amount", places=2)
    )
    assert sorted(map(tuple, rounded.collect())) == [(1, 1e300, 5e299), (2, 0.0, None)]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1e10, 10.125, 0.0], 10000000010.13, 3333333336.71),
        ([1e10 + 0.0025, 0.0025, 3.0], 10000000003.01, 3333333334.34),
        ([1e12 + 0.5, 1e12, 0.005], 2000000000000.51, 666666666666.84),
        ([9e19, -9e19, -0.015], -0.02, -0.01),
    ],
)
def test_mixed_magnitude_amounts_are_rounded_once_after_aggregation(
    spark, amounts, total, mean
):
    df = make_df(spark, [(amount,) for amount in amounts], {"amount": "double"})
    assert df.agg(
        rounded_sum("amount", places=2), rounded_mean("amount", places=2)
    ).first() == (total, mean)
