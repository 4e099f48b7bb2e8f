"""Test the extendible hash index against a brute-force group-by on text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    CLASHING_NAMES,
    as_multiset,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.exact_dedup import Directory, TextIndex, drop_exact_duplicates
from tripmart.llm.queries import EQUAL_TEXTS_SQL, equal_texts


def brute_force(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id, text or ""


def make_corpus():
    texts = (
        [random_text(n % 40, 12) for n in range(100)]
        + ["hot"] * 50
        + ["Hot", "hot ", "é", "é"]
    )
    return list(enumerate(texts)) + edge_case_documents()


@pytest.mark.parametrize("hash_bits", [63, 5])
def test_matches_brute_force_with_and_without_hash_collisions(
    spark, many_tasks, tmp_path, hash_bits
):
    docs = with_clashing_columns(make_df(spark, make_corpus()))
    expected = list(brute_force(make_corpus()))
    index = TextIndex(
        spark, str(tmp_path), bucket_bytes=40_000, hash_bits=hash_bits
    ).add(docs)
    assert index.directory.depth > 1
    assert as_multiset(index.groups_of(docs, copy=F.col("text"))) == as_multiset(
        expected
    )
    deduped_df = index.kept_documents()
    assert deduped_df.dtypes == docs.dtypes
    expected_deduped = {
        (keep_id, text, *CLASHING_NAMES) for _, keep_id, _, _, text in expected
    }
    assert as_multiset(
        (row[0], row[1] or "", *row[2:]) for row in deduped_df.collect()
    ) == as_multiset(expected_deduped)


def test_incremental_add_rewrites_only_affected_buckets(spark, tmp_path):
    rows = make_corpus()[:150]
    batches = [rows[:8], rows[8:], [], [(500, "hot")]]
    indexes = [
        TextIndex(spark, str(tmp_path), bucket_bytes=1500).add(make_df(spark, batch))
        for batch in batches
    ]
    assert indexes[0].directory.depth < indexes[1].directory.depth
    assert len(list(tmp_path.glob("buckets/00000003-*/owner=*"))) == 1
    rows += batches[-1]
    reopened = TextIndex(spark, str(tmp_path))
    assert as_multiset(
        reopened.groups_of(make_df(spark, rows), copy=F.col("text"))
    ) == as_multiset(brute_force(rows))
    with pytest.raises(ValueError, match="other columns"):
        reopened.add(with_clashing_columns(make_df(spark, rows)))


def test_uncommitted_add_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    docs = make_df(spark, [(1, "a"), (2, "a")])
    index = TextIndex(spark, str(tmp_path)).add(docs)
    monkeypatch.setattr(index, "_commit", lambda *_: None)
    index.add(make_df(spark, [(3, "a")]))
    assert as_multiset(TextIndex(spark, str(tmp_path)).groups_of(docs)) == as_multiset(
        [(1, 2, 2, False), (2, 2, 2, True)]
    )


def test_splits_only_buckets_over_capacity():
    keys = np.arange(8) << 60
    loads = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert Directory(np.array([1])).grown_for(
        keys, loads, capacity=5
    ).slots.tolist() == [8, 9, 5, 5, 3, 3, 3, 3]


def test_handles_empty_input(spark):
    docs = make_df(spark, [])
    assert (
        drop_exact_duplicates(docs).count()
        == TextIndex.in_scratch(docs).groups_of(docs).count()
        == 0
    )


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(equal_texts(spark, data_dir), EQUAL_TEXTS_SQL, data_dir)
