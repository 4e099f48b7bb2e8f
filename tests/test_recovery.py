"""Crash each writer at each write and verify that the next run, with different input, leaves no partial changes."""

from collections import Counter
from contextlib import suppress
from itertools import count
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import METER_FILE_SCHEMA, make_feed_df, make_df, meter_row, raw_trip
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.metrics import GOLD_KEY, compute_daily_metrics
from tripmart.plans.mart_build import Mart
from tripmart.plans.meter_intake import LoadRequest
from tripmart.plans.meter_load import MeterWarehouse
from tripmart.plans.site_quality import PublishedLayers
from tripmart.schemas import RUN_ATTEMPTS_SCHEMA, SILVER_SCHEMA
from tripmart.streaming.attempts import AttemptTracker


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def meter_loads(spark, folder):
    for run, pickups in enumerate(
        (
            ["02-02 10:00", "02-03 10:00"],
            ["02-03 11:00", "02-04 11:00"],
            ["03-01 12:00"],
        )
    ):
        make_df(
            spark,
            [meter_row(f"2024-{pickup}") for pickup in pickups],
            METER_FILE_SCHEMA,
        ).write.save(f"{folder}/{run}")

    def read_tables(root):
        warehouse = MeterWarehouse(spark, root)
        columns = {
            "bronze": "source_record_id",
            "silver": "trip_id",
            "gold": "*",
            "run_log": "silver_rows",
        }
        return [
            getattr(warehouse, name).read().select(column)
            for name, column in columns.items()
        ]

    return (
        lambda root, run: MeterWarehouse(spark, root).load(
            LoadRequest.for_path(f"{folder}/{run}")
        ),
        read_tables,
    )


def mart_builds(spark, _):
    def build(root, run):
        day = ("2024-05-14", "2024-05-20", "2024-09-01")[run]
        Mart(spark, f"{root}/mart").build(
            clean_trips(make_feed_df(spark, [raw_trip("A", day)]))
        )

    return build, lambda root: [Mart(spark, f"{root}/mart").read()]


def site_publications(spark, _):
    def publish(root, run):
        silver_df = clean_trips(make_feed_df(spark, [raw_trip("A")])).selectExpr(
            f"{run}L AS site_id", *SILVER_SCHEMA
        )
        gold_df = compute_daily_metrics(silver_df, ["site_id", *GOLD_KEY])
        PublishedLayers(spark, root).gate_and_publish(
            silver_df.select("site_id"), silver_df, gold_df
        )

    return publish, lambda root: [
        PublishedLayers(spark, root).silver.read(),
        PublishedLayers(spark, root).gold.read(),
    ]


def attempt_batches(spark, _):
    def ingest(root, run):
        attempts_df = make_df(
            spark, [(run, run // 2, "2024-01-01T00:00Z", "failed")], RUN_ATTEMPTS_SCHEMA
        )
        AttemptTracker(spark, root, shards=1).take_in(attempts_df)

    return ingest, lambda root: [AttemptTracker(spark, root).standing()]


def crash_on_write(patch, dir_name: str) -> list:
    """Crash on the write to ``dir_name``. An overwrite fails at the worst point, after the old rows are deleted."""
    write, crashed_paths = DataFrameWriter.parquet, []

    def write_or_crash(writer, path, *args, **kwargs):
        if Path(path).name != dir_name:
            return write(writer, path, *args, **kwargs)
        files_before = set(Path(path).rglob("part-*"))
        write(writer, path, *args, **kwargs)
        for file in set(Path(path).rglob("part-*")) - files_before:
            file.unlink()
        crashed_paths.append(path)
        raise SimulatedCrash

    patch.setattr(DataFrameWriter, "parquet", write_or_crash)
    return crashed_paths


@pytest.mark.parametrize(
    ("scenario", "staging_writes", "publishing_writes"),
    [
        (meter_loads, ["records", "trip_records"], ["bronze", "silver", "gold"]),
        (mart_builds, ["rows"], ["mart"]),
        (
            site_publications,
            ["candidate_gold", "check_history", "new_silver"],
            ["silver", "gold"],
        ),
        (attempt_batches, ["rows"], ["recent"]),
    ],
)
def test_crashed_run_is_atomic_after_recovery(
    spark, tmp_path, scenario, staging_writes, publishing_writes
):
    run_job, read_tables = scenario(spark, tmp_path / "inputs")
    run_job(str(tmp_path / "first"), 0)
    copies = (
        str(copytree(tmp_path / "first", tmp_path / f"copy-{index}"))
        for index in count()
    )

    def recover_and_collect(root: str) -> list[Counter]:
        run_job(root, 2)
        return [Counter(df.collect()) for df in read_tables(root)]

    run_job(baseline_root := next(copies), 1)
    with_second_run = recover_and_collect(baseline_root)
    without_second_run = recover_and_collect(next(copies))
    assert with_second_run != without_second_run
    for name, root in zip(staging_writes + publishing_writes, copies):
        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            crashed_paths = crash_on_write(patch, name)
            run_job(root, 1)
        assert crashed_paths, name
        assert recover_and_collect(root) == (
            without_second_run if name in staging_writes else with_second_run
        ), name
