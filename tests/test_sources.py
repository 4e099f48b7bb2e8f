"""Tests for batch readers, table storage and extract writers."""

import csv
import hashlib
import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, list_data_files, make_df, values, write_csv
from tests.comparison import assert_same_rows
from tripmart.errors import EmptyBatchError, MalformedCsvError, UnsupportedFormatError
from tripmart.operators.cleaning import FEED_ORDER, clean_trips
from tripmart.schemas import SILVER_SCHEMA
from tripmart.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    get_scratch_root,
    new_scratch_path,
)
from tripmart.session import run_in_parallel, temporary_setting
from tripmart.sources.batches import (
    SOURCE_ORDER,
    build_file_manifest,
    fingerprint_batch,
    read_batch,
)
from tripmart.sources.catalog import register_tables
from tripmart.sources.dataset import read_table
from tripmart.sources.extracts import export_csv, export_json, read_csv_extract
from tripmart.sources.filesystem import OwnedFolder
from tripmart.sources.landing import landed_batches
from tripmart.sources.tables import UnpartitionedTable, PartitionedTable, RecordLog

NUMBERED_SCHEMA = {"pickup_date": "date", "number": "int"}
DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


def _read_in_source_order(spark, path) -> list[tuple]:
    return [
        tuple(row)
        for row in read_batch(spark, str(path))
        .orderBy(SOURCE_ORDER)
        .drop(SOURCE_ORDER)
        .collect()
    ]


def test_row_order_is_preserved_across_input_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [{"cell": str(number * 7919 % 3001)} for number in range(3000)]
    pq.write_table(
        make_arrow_table(records, {"cell": "string"}),
        tmp_path / "batch.Parquet",
        row_group_size=200,
    )
    for path in (
        write_csv(tmp_path / "batch.CSV", records),
        str(tmp_path / "batch.Parquet"),
    ):
        assert read_batch(spark, path).rdd.getNumPartitions() > 4
        assert _read_in_source_order(spark, path) == [
            (record["cell"],) for record in records
        ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '\ufeffa,b,a\r\n007, x\\ ,1\r\n\r\nNA,"p,""q"""\r\nshort',
            [("007", " x\\ "), (None, 'p,"q"'), ("short", None)],
        ),
        (
            '\ufeffa,b\n1,"two\n\nlines"\n5" tall,"""\n"""\n',
            [("1", "two\n\nlines"), ('5" tall', '"\n"')],
        ),
        ("a,b\n", []),
    ],
)
def test_csv_fields_are_read_as_raw_strings(spark, tmp_path, text, expected):
    (tmp_path / "batch.csv").write_bytes(text.encode())
    assert read_batch(spark, str(tmp_path / "batch.csv")).columns == [
        "a",
        "b",
        SOURCE_ORDER,
    ]
    assert _read_in_source_order(spark, tmp_path / "batch.csv") == expected


@pytest.mark.parametrize(
    "line_break", [[], ["\n"]], ids=["single lines", "quoted line breaks"]
)
def test_random_csv_fields_round_trip_with_and_without_column_pruning(
    spark, tmp_path, line_break
):
    rng, alphabet = random.Random(7), [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "#",
        "\t",
        "'",
        *line_break,
    ]
    records = [
        {name: "".join(rng.choices(alphabet, k=rng.randint(0, 4))) for name in "xyz"}
        for _ in range(3000)
    ]
    raw_df = read_batch(spark, write_csv(tmp_path / "batch.csv", records)).orderBy(
        SOURCE_ORDER
    )
    for columns in ("xyz", "z"):
        expected = [
            tuple(record[name] or None for name in columns) for record in records
        ]
        assert raw_df.select(*columns).collect() == expected


# Synthetic, deliberately corrupted input files.
@pytest.mark.parametrize(
    ("name", "text", "error"),
    [
        ("batch.csv", None, FileNotFoundError),
        ("batch.txt", "a\n1", UnsupportedFormatError),
        ("batch.csv", "", EmptyBatchError),
        ("batch.csv", "a,b\n1,2,3", MalformedCsvError),
        ("batch.csv", "a,b\n1,2,,lost", MalformedCsvError),
        ("batch.csv", "a,b\n1,2,", MalformedCsvError),
        ("batch.csv", 'a,"b\nc"\n1,2', MalformedCsvError),
        ("batch.csv", 'a,b\n1,"x\ny"\n2,"open\n3,4', MalformedCsvError),
    ],
)
def test_unreadable_batches_raise(spark, tmp_path, name, text, error):
    if text is not None:
        (tmp_path / name).write_text(text)
    with pytest.raises(error):
        read_batch(spark, str(tmp_path / name))


def test_manifest_lists_file_checksums_and_sizes(spark, tmp_path):
    write_csv(tmp_path / "rides 1+2.csv", [{"cell": "é"}])
    (tmp_path / "blank.csv").touch()
    expected = [
        (f.name, hashlib.sha256(f.read_bytes()).hexdigest(), f.stat().st_size)
        for f in tmp_path.iterdir()
    ]
    assert_same_rows(build_file_manifest(spark, str(tmp_path)).collect(), expected)


def test_batch_fingerprint_depends_on_content_and_order_but_not_partitioning(
    spark, settings, tmp_path
):
    def compute_digest(name: str, *records: tuple) -> str:
        file = tmp_path / f"{name}.csv"
        path = write_csv(file, [dict(zip("ab", record)) for record in records])
        actual = fingerprint_batch(read_batch(spark, path), path)
        assert (actual.name, actual.byte_count, actual.row_count) == (
            file.name,
            file.stat().st_size,
            len(records),
        )
        return actual.sha256

    first, second, *rest = [(str(number), "") for number in range(9000)]
    original_digest = compute_digest("original", first, second, *rest)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "7000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert original_digest == compute_digest("renamed 1+2", first, second, *rest)
    assert original_digest != compute_digest("shifted", first[::-1], second, *rest)
    assert original_digest != compute_digest("reordered", second, first, *rest)


def test_multiline_csv_is_read_in_parallel_and_preserves_order(
    spark, settings, many_tasks, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(3)
    alphabet = ["a", '"', ",", "\n", "\r\n"]
    records = [
        {
            name: "x" + "".join(rng.choices(alphabet, k=rng.randint(0, 9)))
            for name in "ab"
        }
        for _ in range(900)
    ]
    records[400]["b"] = "longer than several splits\n" * 90
    path = write_csv(tmp_path / "batch.csv", records)
    assert len(read_batch(spark, path).inputFiles()) > 4
    assert _read_in_source_order(spark, path) == [
        tuple(record.values()) for record in records
    ]


def test_csv_parts_are_aligned_by_header_and_mismatched_columns_raise(spark, tmp_path):
    batch_dir = tmp_path / "batch.csv"
    batch_dir.mkdir()
    for name, text in {
        "1.csv": "miles,fare\n2,10\n",
        "2.csv": "\nfare,miles\n30,4\n",
        "3.csv": "fare,miles\n",
    }.items():
        (batch_dir / name).write_text(text)
    assert _read_in_source_order(spark, batch_dir) == [("2", "10"), ("4", "30")]
    (batch_dir / "4.csv").write_text("miles,tip\n1,1\n")
    with pytest.raises(MalformedCsvError, match="fare.*tip"):
        read_batch(spark, str(batch_dir))


def test_feed_round_trips_through_csv(spark, data_dir, tmp_path):
    feed_df = read_table(spark, data_dir, "trip_feed")
    path = str(tmp_path / "feed.csv")
    export_csv(feed_df, FEED_ORDER, path)
    actual_df = clean_trips(read_batch(spark, path), [SOURCE_ORDER])
    assert_same_rows(
        actual_df.select(*SILVER_SCHEMA).collect(),
        clean_trips(feed_df).select(*SILVER_SCHEMA).collect(),
    )


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), NUMBERED_SCHEMA)
    assert (
        not table.exists()
        and table.read().dtypes == list(NUMBERED_SCHEMA.items())
        and table.read().isEmpty()
    )
    table.replace_partitions(
        make_df(spark, [(day, 0) for day in [*DAYS, None]], NUMBERED_SCHEMA)
    )
    untouched_files = list_data_files(tmp_path / "table" / "pickup_date=2024-01-03")
    table.replace_partitions(
        table.read(DAYS[:1]).withColumns({"number": F.lit(1), "extra": F.lit("x")}),
        DAYS[1:2],
    )
    stored_rows = values(table.read_with_extras(), *NUMBERED_SCHEMA, "extra")
    assert stored_rows == [(None, 0, None), (DAYS[0], 1, "x"), (DAYS[2], 0, None)]
    assert untouched_files and untouched_files <= list_data_files(table.path)
    assert values(table.read([None, date(1999, 1, 1)]), *NUMBERED_SCHEMA) == [(None, 0)]


def test_record_log_is_append_only_and_ignores_duplicate_entry_ids(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path / "log"), NUMBERED_SCHEMA)
    assert log.read().isEmpty()
    for entry_id, number in (("first", 1), ("second", 2), ("first", 3)):
        log.append(entry_id, [{"pickup_date": DAYS[0], "number": number}])
    assert values(log.read(), *NUMBERED_SCHEMA) == [(DAYS[0], 1), (DAYS[0], 2)]


def test_registered_tables_sync_with_storage_and_drop_without_data_loss(
    spark, tmp_path
):
    root = tmp_path / "depot's tables"
    layer = PartitionedTable(spark, f"{root}/layer", NUMBERED_SCHEMA)
    log = RecordLog(spark, f"{root}/log", NUMBERED_SCHEMA)
    unwritten_table = UnpartitionedTable(spark, f"{root}/unwritten", NUMBERED_SCHEMA)
    for number, day in enumerate(DAYS[:2]):
        layer.append(make_df(spark, [(day, number)], NUMBERED_SCHEMA))
        log.append(number, [{"number": number}])
        register_tables(
            spark, "depot", {"layer": layer, "log": log, "unwritten": unwritten_table}
        )
        assert spark.table("depot.unwritten").isEmpty()
        joined_df = spark.sql(
            "SELECT layer.pickup_date FROM depot.layer JOIN depot.log USING (number)"
        )
        assert values(joined_df, "pickup_date") == DAYS[: number + 1]
    layer.replace_partitions(
        make_df(spark, [(None, 7)], NUMBERED_SCHEMA).withColumn("extra", F.lit("x")),
        emptied=DAYS[:1],
    )
    register_tables(spark, "depot", {"layer": layer})
    assert values(spark.table("depot.layer"), "pickup_date", "extra") == [
        (None, "x"),
        (DAYS[1], None),
    ]
    assert spark.sql("SHOW PARTITIONS depot.layer").count() == 2
    spark.sql("DROP TABLE depot.layer")
    assert layer.read().count() == 2

    make_df(spark, [(DAYS[2], 1)], NUMBERED_SCHEMA).write.partitionBy(
        "pickup_date"
    ).saveAsTable("depot.layer")
    with pytest.raises(FileExistsError):
        register_tables(spark, "depot", {"layer": layer})
    assert spark.table("depot.layer").count() == 1


def test_incremental_registration_does_not_read_unchanged_registered_partitions(
    spark, tmp_path
):
    layer = PartitionedTable(spark, str(tmp_path / "layer"), NUMBERED_SCHEMA)
    layer.append(make_df(spark, [(DAYS[0], 0)], NUMBERED_SCHEMA))
    register_tables(spark, "yard", {"layer": layer}, changed=[])
    (old_file,) = list_data_files(layer.path)
    old_file.write_text("damaged for the test, so that opening it fails")
    layer.append(make_df(spark, [(DAYS[1], 1), (DAYS[2], 2)], NUMBERED_SCHEMA))
    register_tables(spark, "yard", {"layer": layer}, changed=[DAYS[1]])
    assert spark.sql("SHOW PARTITIONS yard.layer").count() == 3


def test_csv_export_is_sorted_lossless_and_overwrites_previous_extract(
    spark, many_tasks, tmp_path
):
    schema = {"number": "int", "text": "string", "amount": "double"}
    texts = [
        "",
        None,
        " padded ",
        'a,"b"',
        "two\r\nlines\n",
        "back\\slash\\",
        "null",
        "Skørvne",
    ]
    amounts = [math.nan, math.inf, -math.inf, None, 0.1 + 0.2, 1e-300, -0.0, 1e22]
    rows = list(zip(range(8), texts, amounts))
    path = str(tmp_path / "extract")
    export_csv(make_df(spark, [(99, "old", 1.0)], schema), ["number"], path)
    export_csv(make_df(spark, rows[::-1], schema), ["number"], path)
    assert_same_rows(read_csv_extract(spark, path, schema).collect(), rows)
    parts = [
        part.read_text(encoding="utf-8").splitlines(keepends=True)
        for part in sorted(list_data_files(path))
    ]
    assert len(parts) > 1
    assert [
        int(record["number"]) for lines in parts for record in csv.DictReader(lines)
    ] == list(range(8))


def test_export_does_not_overwrite_non_extract_paths(spark, tmp_path):
    df = make_df(spark, [(DAYS[0], 1)], NUMBERED_SCHEMA)
    notes_file = tmp_path / "notes.csv"
    notes_file.write_text("keep me")
    UnpartitionedTable(spark, str(tmp_path / "table"), NUMBERED_SCHEMA).append(df)
    RecordLog(spark, str(tmp_path / "log"), NUMBERED_SCHEMA).append(1, [{"number": 1}])
    paths_before = set(tmp_path.rglob("*"))
    for existing_path in (tmp_path, notes_file, tmp_path / "table", tmp_path / "log"):
        with pytest.raises(FileExistsError):
            export_csv(df, ["number"], str(existing_path))
        with pytest.raises(FileExistsError):
            export_json(df, str(existing_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_landed_batches_are_ordered_and_deleted_on_exit(spark):
    with landed_batches(
        make_df(spark, [(10,), (-1,), (9,), (10,)], {"batch_no": "bigint"})
    ) as paths:
        assert [values(read_batch(spark, path), "batch_no") for path in paths] == [
            [-1],
            [9],
            [10, 10],
        ]
    assert not any(Path(path).exists() for path in paths)


def test_temporary_setting_restores_session_config(spark):
    original_conf = spark.conf.getAll
    for key in ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"):
        with temporary_setting(spark, key, 3):
            assert spark.conf.get(key) == "3"
    assert spark.conf.getAll == original_conf


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_partition_listing_uses_one_task_per_core_on_cluster(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), NUMBERED_SCHEMA, "number")
    context = spark.sparkContext
    table.append(
        make_df(spark, [(DAYS[0], number) for number in range(70)], NUMBERED_SCHEMA)
    )
    monkeypatch.setattr("tripmart.sources.tables.runs_on_one_machine", lambda _: False)
    context.setLocalProperty("spark.jobGroup.id", "listing")
    df = table.read()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    (stage,) = (
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert (
        tracker.getStageInfo(stage).numTasks == min(context.defaultParallelism, 70)
        and df.count() == 70
    )


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = IterationState("counting")
    df = spark.range(3)
    for _ in range(3):
        df = state.replace(df.selectExpr("id + 1 AS id"))
    assert (
        values(df, "id") == [3, 4, 5]
        and len(list(Path(get_scratch_root(spark)).glob("*counting*"))) == 1
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3), "scoped")
    with scratch_scope(spark):
        assert materialize(outer_df, "scoped").count() == 3
    assert (
        len(list(Path(get_scratch_root(spark)).rglob("*scoped*"))) == 1
        and outer_df.count() == 3
    )


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
