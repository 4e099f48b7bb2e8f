"""The corpus pipeline, on a corpus with planted cases. The insult is made up for the tests."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    as_multiset,
    replace_random_words,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def write_tables(spark, output_dir, docs, labels):
    languages = ("xx", "yy", None)
    sources = ("web", "web", "web", "books", None)
    rows = [(*doc, languages[n % 3], sources[n % 5]) for n, doc in enumerate(docs)]
    make_df(spark, rows, **COLUMNS).write.parquet(str(output_dir / "documents.parquet"))
    labels_df = make_df(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    labels_df.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


@pytest.fixture
def tables(spark, tmp_path):
    docs = [(n, f"{random_text(n, 80)} grokling grokling") for n in range(30)] + [
        (n, random_text(n, 80)) for n in range(30, 300)
    ]
    docs += [
        (300, random_text(40, 80)),
        (301, replace_random_words(random_text(41, 80), 0, 1)),
    ] + edge_case_documents()
    labels = [(n, 1, int(n < 30)) for n in range(0, 300, 2)] + [
        (None, None, None),
        (9001, None, None),
    ]
    return write_tables(spark, tmp_path, docs, labels)


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    docs = with_clashing_columns(spark.read.parquet(f"{tables}/documents.parquet"))
    # Column names that differ only in case can't be written to Parquet.
    docs = docs.toDF(
        *("other_text" if name == "TEXT" else name for name in docs.columns)
    )
    expected_dtypes = docs.dtypes
    stage_ids = [as_multiset(docs.select("doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_ids.append(
            as_multiset(
                (docs.filter("start = 0") if name == "packing" else docs).select(
                    "doc_id"
                )
            )
        )
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = stage_ids
    assert raw - non_toxic == as_multiset((n,) for n in range(30))
    assert non_toxic - exact_deduped == as_multiset(
        [(40,), (9001,), (None,), (None,), (9007,), (-(2**63),)]
    )
    assert exact_deduped - near_deduped == as_multiset([(301,)])
    assert mixed < near_deduped and mixed.total() > near_deduped.total() / 4
    assert packed == mixed


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
