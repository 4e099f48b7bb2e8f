"""Tests that shard lookups routed through relays return the same results as direct lookups."""

from fractions import Fraction

import pytest

from tests.llm.corpora import as_multiset, make_df
from tests.llm.test_jaccard_join import brute_force, make_near_duplicate_corpus
from tripmart.llm import shards
from tripmart.llm.jaccard_join import JaccardJoin
from tripmart.llm.substring_dedup import remove_repeated_passages


@pytest.fixture
def use_relays(monkeypatch):
    return lambda: monkeypatch.setattr(shards, "MAX_DIRECT_OWNERS", 1)


def test_jaccard_groups_with_relays_match_brute_force(spark, use_relays):
    use_relays()
    rows = make_near_duplicate_corpus()
    expected, _ = brute_force(rows, 5, Fraction("0.8"))
    assert as_multiset(
        JaccardJoin(make_df(spark, rows), shard_bytes=2000).groups()
    ) == as_multiset(expected)


def test_substring_dedup_with_relays_matches_direct_routing(spark, use_relays):
    docs = make_df(
        spark,
        [
            (doc_id, text and text[:300])
            for doc_id, text in make_near_duplicate_corpus()
        ],
    )

    def run_dedup():
        return as_multiset(
            remove_repeated_passages(docs, shard_bytes=1000).drop("removed")
        )

    direct_result = run_dedup()
    use_relays()
    assert (
        any(n_removed for *_, n_removed in direct_result)
        and run_dedup() == direct_result
    )
