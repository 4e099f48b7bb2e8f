"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_matches_sql
from tripmart.queries.expected_sql import load_expected_sql, find_sql_files
from tripmart.queries.index import get_named_queries

QUERIES = get_named_queries()

# Each SQL statement is named after its query, except where two queries must produce the same table.
STATEMENTS = {name: name for name in QUERIES if name in find_sql_files()}
STATEMENTS |= {"feed_ingest_run": "feed_gold", "stream_feed_ingest": "feed_gold"}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for table in edge_case_dir.iterdir():
        pq.write_table(
            pq.read_schema(Path(data_dir, table.name)).empty_table(),
            empty_dir / table.name,
        )
    return {"sample": data_dir, "awkward": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def comparisons(spark, folders, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since each one is too small to use all cores."""

    def compare(name: str, tables: str) -> None:
        result = QUERIES[name](spark.newSession(), folders[tables])
        assert_matches_sql(result, load_expected_sql(STATEMENTS[name]), folders[tables])

    selected = (
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_queries_without_expected_sql_handle_empty_tables(spark, folders, name):
    unfitted_tariff = [(0, 0, None, None, None, None)]
    assert QUERIES[name](spark, folders["empty"]).collect() == (
        unfitted_tariff if name == "fare_model" else []
    )
