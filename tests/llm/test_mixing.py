"""Test data mixing by recomputing token totals from the fitted per-document sampling rates."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    CLASHING_NAMES,
    as_multiset,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm import recipe
from tripmart.llm.domain_classifier import (
    UNLABELLED,
    DomainClassifier,
    extract_text_features,
)
from tripmart.llm.mixing import (
    OTHER_SOURCES,
    MixtureTargets,
    fit_mixture,
    temperature_weights,
)
from tripmart.llm.queries import mixing_rates


def random_numeric_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(99)}+{rng.randrange(9)}" for _ in range(num_words))


def make_docs_with_source(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


@pytest.fixture(scope="module")
def docs(spark):
    """Build prose, numeric and mixed documents, with two thirds of the rows in one source."""
    word_counts = [(40, 0), (60, 0), (25, 0), (0, 30), (20, 20)]
    texts = [
        f"{random_text(n, word_counts[n % 5][0])} {random_numeric_text(n, word_counts[n % 5][1])}"
        for n in range(600)
    ]
    return make_docs_with_source(
        spark,
        [(n, text, "books" if n % 3 == 0 else "web") for n, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        (n, "figures" if n % 5 == 3 else "prose") for n in range(300) if n % 5 < 4
    ]
    return DomainClassifier.fit(
        docs,
        make_df(spark, labels, doc_id=pa.int64(), label=pa.string()),
        max_examples=150,
    )


def totals(plan, weight_col="rate"):
    tokens = Counter()
    for row in plan:
        for group, share in (row.posteriors | {row.source: 1}).items():
            tokens[group] += row[weight_col] * row.n_tokens * share
    return tokens


def test_mixed_text_splits_posterior_across_both_domains(classifier):
    texts = pa.array(
        [
            random_numeric_text(1000, 40),
            f"{random_text(1000, 14)} {random_numeric_text(1000, 26)}",
            random_text(1000, 40),
        ]
    )
    numeric_score, mixed_score, prose_score = classifier.posteriors(
        extract_text_features(texts)[0]
    )[:, classifier.domains.index("figures")]
    assert numeric_score > 0.95 > mixed_score > 0.05 > prose_score


def test_expected_tokens_match_targets(docs, classifier):
    targets = MixtureTargets(
        {"prose": 1, "figures": 1}, {"books": 3, "web": 2}, budget=0.8
    )
    plan = fit_mixture(docs, classifier, targets).plan(docs).collect()
    budget = 0.8 * sum(row.n_tokens for row in plan)
    target_tokens = {
        "prose": budget / 2,
        "figures": budget / 2,
        "books": budget * 0.6,
        "web": budget * 0.4,
    }
    assert totals(plan) == pytest.approx(target_tokens, rel=0.005)
    assert totals(plan, "copies") == pytest.approx(target_tokens, rel=0.15)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)


def test_infeasible_targets_yield_least_squares_solution(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, MixtureTargets({"prose": 1, "figures": 9}, max_rate=1.5)
    )
    plan = mixture.plan(docs).collect()
    shares = np.array(
        [
            [
                (row.posteriors | {row.source: 1}).get(group, 0)
                for group in mixture.groups
            ]
            for row in plan
        ]
    )
    tokens = np.array([row.n_tokens for row in plan])
    scale = np.maximum(mixture.available, 1)

    def compute_residuals(rates):
        return (rates * tokens) @ shares - mixture.wanted

    optimal_rates = np.zeros(len(plan))
    for _ in range(3000):
        optimal_rates = np.clip(
            optimal_rates - 0.4 * shares @ (compute_residuals(optimal_rates) / scale),
            0,
            1.5,
        )
    rates = np.array([row.rate for row in plan])
    assert rates.max() == 1.5 and rates.min() >= 0
    assert (compute_residuals(rates) ** 2 / scale).sum() == pytest.approx(
        (compute_residuals(optimal_rates) ** 2 / scale).sum(), rel=0.01
    )


@pytest.fixture(scope="module")
def many_sources(spark):
    """Build a skewed corpus: 1,000 single-document sources and one source with a third of the rows."""
    rows = [(n, random_text(n, 20 + n % 30), f"site{n:03}") for n in range(1000)]
    return make_docs_with_source(
        spark, rows + [(n, random_text(n, 20), "web") for n in range(1000, 1500)]
    )


def test_meets_per_source_targets_with_many_sources(
    many_sources, classifier, many_tasks
):
    mixture = fit_mixture(
        many_sources,
        classifier,
        MixtureTargets(source_weights=temperature_weights(0.5)),
    )
    plan = mixture.plan(many_sources).collect()
    available = Counter()
    for row in plan:
        available[row.source] += row.n_tokens
    scale = available.total() / sum(tokens**0.5 for tokens in available.values())
    planned_tokens = totals(plan)
    target_tokens = {
        source: scale * tokens**0.5 for source, tokens in available.items()
    }
    assert len(plan) == 1500
    assert all(
        abs(planned_tokens[source] - target_tokens[source]) <= 0.002 * tokens
        for source, tokens in available.items()
    )


@pytest.mark.parametrize("as_function", [False, True])
def test_respects_explicit_weights_for_small_sources(
    many_sources, classifier, as_function
):
    weights = {"site000": 1, "site999": 3}
    targets = MixtureTargets(
        source_weights=(lambda available: weights) if as_function else weights,
        budget=0.002,
    )
    plan = fit_mixture(many_sources, classifier, targets).plan(many_sources).collect()
    budget = 0.002 * sum(row.n_tokens for row in plan)
    planned_tokens = totals(plan)
    assert [planned_tokens[source] for source in weights] == pytest.approx(
        [budget / 4, budget * 3 / 4], rel=0.01
    )


def test_unseen_source_uses_domain_sampling_rates(spark, docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        MixtureTargets(domain_weights={"prose": 1, "figures": 1}),
        max_steps=1,
    )
    plan = mixture.plan(
        make_docs_with_source(
            spark,
            [(0, random_text(0, 40), "new"), (1, random_numeric_text(1, 40), "new")],
        )
    )
    rates = dict(plan.select("doc_id", "rate").collect())
    assert 0 < rates[0] < 1 < rates[1]


def test_handles_edge_case_rows_and_null_sources(spark, classifier):
    rows = [
        (*row, (None, "web", "web", "rare")[n % 4])
        for n, row in enumerate(edge_case_documents())
    ] * 2
    edge_case_df = with_clashing_columns(make_docs_with_source(spark, rows))
    mixture = fit_mixture(edge_case_df, classifier, MixtureTargets(budget=2.0))
    assert mixture.groups == (*classifier.domains, OTHER_SOURCES, "rare", "web")
    assert as_multiset(
        mixture.plan(edge_case_df).select("doc_id", "copies")
    ) == as_multiset((row[0], 2) for row in rows)
    assert as_multiset(mixture.sample(edge_case_df)) == as_multiset(
        (*row, *CLASHING_NAMES) for row in rows * 2
    )


def test_handles_empty_documents_and_labels(spark):
    empty_df = make_docs_with_source(spark, [])
    empty_classifier = DomainClassifier.fit(
        empty_df, empty_df.selectExpr("doc_id", "source AS label")
    )
    mixture = fit_mixture(
        empty_df,
        empty_classifier,
        MixtureTargets(source_weights=temperature_weights(0.5)),
    )
    assert (
        empty_classifier.domains == (UNLABELLED,)
        and mixture.plan(empty_df).count() == mixture.sample(empty_df).count() == 0
    )


def test_rejects_weights_that_match_no_group(docs, classifier):
    with pytest.raises(ValueError, match="must have a weight"):
        fit_mixture(docs, classifier, MixtureTargets({"poetry": 1}))


def test_report_predicts_held_out_domains_and_balances_sources(spark, data_dir):
    report = (
        mixing_rates(spark, data_dir)
        .withColumn("held_out", recipe.is_held_out())
        .collect()
    )
    languages = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: (
            languages[row["doc_id"]] if row["quality"] else recipe.LOW_QUALITY
        )
        for row in labels
    }
    assert (
        np.mean(
            [
                row.domain == ground_truth[row.doc_id]
                for row in report
                if row.held_out and row.doc_id in ground_truth
            ]
        )
        >= 0.85
    )
    available, planned_tokens = Counter(), Counter()
    for row in report:
        available[row.source] += row.n_tokens
        planned_tokens[row.source] += row.n_tokens * row.rate
    scale = available.total() / sum(tokens**0.5 for tokens in available.values())
    assert planned_tokens == pytest.approx(
        {source: scale * tokens**0.5 for source, tokens in available.items()}, rel=0.01
    )
