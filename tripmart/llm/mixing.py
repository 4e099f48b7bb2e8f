"""Resample a corpus to match target weights for its sources and domains, with soft domain membership.

A classifier distributes each document's tokens across domains. Each document gets a sampling rate (its expected number
of copies) such that the expected token counts of every domain and source match their targets. This is a box-constrained
least-squares problem with one variable per document, solved by projected gradient descent in a few passes over a narrow
table.

Each step updates a rate using the residuals of the document's domains and source. Rates are therefore never stored:
any rate can be recomputed from the residual history, so no state is lost when an executor fails. There are few domains,
but there may be as many sources as documents, so per-source statistics are kept in a DataFrame and joined.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import ArrowColumn, to_matrix, matrix_to_list_array
from tripmart.llm.documents import (
    restore_columns,
    alias_extra_columns,
    deterministic_rand,
)
from tripmart.llm.domain_classifier import DomainClassifier, extract_text_features
from tripmart.llm.tasks import (
    map_arrow_partitions,
    map_texts,
    to_spark_schema,
    with_text_columns,
)
from tripmart.scratch import IterationState, temporary_folder, write_and_reread

OTHER_SOURCES = "(other)"

# A document's memberships sum to 1 over domains and 1 over sources, so any step size below 1 reduces the loss.
_STEP_SIZE = 0.8
_MOMENTUM = 0.3
_MIN_IMPROVEMENT = 0.01

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MEMBERSHIPS_SCHEMA = pa.schema(
    {"source_name": pa.string(), "n_tokens": pa.int64(), "posteriors": _FLOAT_LIST_TYPE}
)
_RATES_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "posteriors": _FLOAT_LIST_TYPE, "rate": pa.float64()}
)
_TOTALS_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "expected": pa.float64(),
        "by_domain": _FLOAT_LIST_TYPE,
    }
)
_FACTORS_SCHEMA = pa.schema({"source_name": pa.string(), "factor": pa.float64()})

_SOURCE_NAME = f"coalesce(string(source), '{OTHER_SOURCES}') AS source_name"
_SOURCE_RESIDUAL = "(expected - wanted) / greatest(available, 1)"

TokenCounts = Mapping[str, float]

# Relative weights by name, or a function that computes them from available token counts. Missing names get weight 0.
Weights = TokenCounts | Callable[[TokenCounts], TokenCounts]


@dataclass(frozen=True, eq=False)
class _TemperatureWeights:
    """Temperature sampling weights. Each depends only on its own group, so source weights can be computed per row."""

    power: float
    factors: TokenCounts

    def __call__(self, available: TokenCounts) -> TokenCounts:
        return {
            name: size**self.power * self.factors.get(name, 1)
            for name, size in available.items()
        }


def temperature_weights(power: float, factors: TokenCounts | None = None) -> Weights:
    """Weight each group by ``size ** power`` times its entry in ``factors``. A power below 1 upweights small groups."""
    return _TemperatureWeights(power, factors or {})


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights, the token ``budget`` as a multiple of the available tokens, and the maximum sampling rate."""

    domain_weights: Weights = temperature_weights(1)
    source_weights: Weights = temperature_weights(1)
    budget: float = 1.0
    max_rate: float = 4.0


@dataclass(frozen=True)
class _DescentHistory:
    """Gradient descent history, stored as the domain residuals at each step."""

    domains: int
    first_rate: float
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()

    def rates(
        self, posteriors: np.ndarray, source_residuals: ArrowColumn
    ) -> np.ndarray:
        """Compute sampling rates by replaying each gradient step and clipping to the allowed range."""
        rates = prev_rates = np.full(len(posteriors), self.first_rate, float)
        for domain_residual, source_residual in zip(
            self.residuals, to_matrix(source_residuals, len(self.residuals)).T
        ):
            gradient = posteriors @ domain_residual + source_residual
            rates, prev_rates = (
                np.clip(
                    rates - _STEP_SIZE * gradient + _MOMENTUM * (rates - prev_rates),
                    0,
                    self.max_rate,
                ),
                rates,
            )
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``available``, ``wanted`` and ``expected`` are token counts aligned with ``groups``.

    Tokens are whitespace-separated words, counted over the full text. A null or empty text has no tokens, so it gets a
    rate but doesn't affect the fit. Identical texts from the same source get the same rate, and duplicate rows get the
    same number of copies, even if their id is null. A null source maps to ``OTHER_SOURCES``. For a source not seen
    during fitting, rates depend only on the domains. Empty input produces no rows.

    ``sources`` is a materialized DataFrame with the same three counts per ``source_name``. Accessing ``groups`` or any
    of the arrays collects it to the driver; ``plan`` and ``sample`` don't.
    """

    classifier: DomainClassifier
    descent: _DescentHistory
    domains: pa.Table
    sources: DataFrame

    @property
    def groups(self) -> tuple[str, ...]:
        """Domain names, followed by source names."""
        return tuple(self._figures["name"].to_pylist())

    @property
    def available(self) -> np.ndarray:
        """Available token count per group."""
        return self._figures["available"].to_numpy()

    @property
    def wanted(self) -> np.ndarray:
        """Target token count per group."""
        return self._figures["wanted"].to_numpy()

    @property
    def expected(self) -> np.ndarray:
        """Expected token count per group at the fitted rates."""
        return self._figures["expected"].to_numpy()

    @cached_property
    def _figures(self) -> pa.Table:
        sources = self.sources.selectExpr(
            "source_name AS name", "available", "wanted", "expected"
        ).toArrow()
        return pa.concat_tables(
            [self.domains, sources.cast(self.domains.schema).sort_by("name")]
        )

    def plan(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies``.

        ``copies`` is the stochastically rounded rate, so its expected value equals the rate.
        """
        posterior_map = F.map_from_arrays(
            F.lit(list(self.classifier.domains)), "posteriors"
        ).alias("posteriors")
        input_df = alias_extra_columns(docs, "doc_id", "text", "source").select(
            "doc_id", "text", "source"
        )
        return self._with_copies(input_df, seed).select(
            "doc_id", "source", "n_tokens", posterior_map, "rate", "copies"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row according to its ``copies`` in ``plan``, preserving all columns."""
        planned = self._with_copies(
            alias_extra_columns(docs, "doc_id", "text", "source"), seed
        )
        return restore_columns(
            planned.selectExpr("*", "explode(array_repeat(0, copies))"), docs
        )

    def _with_copies(self, docs: DataFrame, seed: int) -> DataFrame:
        classifier = self.classifier
        history = self.descent

        def compute_rates(table: pa.Table) -> dict:
            features, token_counts = extract_text_features(table["text"])
            posteriors = classifier.posteriors(features)
            rates = history.rates(posteriors, table["residuals"])
            return {
                "n_tokens": token_counts,
                "posteriors": matrix_to_list_array(posteriors),
                "rate": rates,
            }

        with_source_name = docs.selectExpr("*", _SOURCE_NAME)
        joined = _with_residuals(
            with_source_name, F.xxhash64("doc_id", "text"), self.sources, history
        )
        copies = F.floor(
            F.col("rate") + deterministic_rand(F.lit(seed), "doc_id", "text")
        ).cast("int")
        return with_text_columns(joined, compute_rates, _RATES_SCHEMA).withColumn(
            "copies", copies
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    tolerance: float = 0.002,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates on all of ``docs``, with a separate target per ``source`` regardless of cardinality.

    The loss sums each group's squared token count error divided by its available tokens. Fitting stops when every
    group's error, relative to its available tokens, is within ``tolerance``, or when the loss plateaus because the
    targets are infeasible; compare ``expected`` with ``wanted`` to see the remaining error.

    Source weights given as ``temperature_weights`` or as a mapping are applied in Spark. Any other callable receives
    the names and token counts of all sources at once, so those must fit in driver memory.
    """
    if targets.budget < 0 or targets.max_rate <= 0:
        raise ValueError(
            "the budget can't be negative, and the highest rate must be positive"
        )
    texts = alias_extra_columns(docs, "text", "source").selectExpr("text", _SOURCE_NAME)
    history = _DescentHistory(
        len(classifier.domains), min(targets.budget, targets.max_rate), targets.max_rate
    )

    def compute_memberships(table: pa.Table) -> dict:
        features, token_counts = extract_text_features(table["text"])
        posteriors = matrix_to_list_array(classifier.posteriors(features))
        return {
            "source_name": table["source_name"],
            "n_tokens": token_counts,
            "posteriors": posteriors,
        }

    with temporary_folder(docs.sparkSession, "memberships") as folder:
        memberships = map_texts(
            texts, compute_memberships, _MEMBERSHIPS_SCHEMA
        ).withColumn("row_id", F.monotonically_increasing_id())
        memberships = write_and_reread(memberships, f"{folder}/rows")
        sizes = write_and_reread(
            _source_sizes(memberships, history.domains), f"{folder}/sizes"
        )
        available = np.array(sizes.select(_domain_sums(history.domains)).first()[0])
        target_tokens = _domain_targets(classifier.domains, available, targets)
        state = IterationState("source-residuals")
        losses = []
        sources = state.replace(_source_targets(sizes, targets, history.first_rate))
        expected, source_loss, max_source_residual = _compute_fit_metrics(
            sources, history.domains
        )
        for _ in range(max_steps):
            residual = (expected - target_tokens) / np.maximum(available, 1)
            losses.append(residual @ (expected - target_tokens) + source_loss)
            # Momentum makes rates overshoot, so a single low loss is not a reliable baseline for later steps.
            has_plateaued = len(losses) > 3 and max(losses[-2:]) > (
                1 - _MIN_IMPROVEMENT
            ) * max(losses[-4:-2])
            if (
                max(np.abs(residual).max(), max_source_residual) <= tolerance
                or has_plateaued
            ):
                break
            history = replace(history, residuals=(*history.residuals, residual))
            sources = state.replace(_apply_descent_step(memberships, sources, history))
            expected, source_loss, max_source_residual = _compute_fit_metrics(
                sources, history.domains
            )
    names = pa.array(map(str, classifier.domains), pa.string())
    domains = pa.table(
        {
            "name": names,
            "available": available,
            "wanted": target_tokens,
            "expected": expected,
        }
    )
    return Mixture(classifier, history, domains, sources)


def _domain_sums(num_domains: int) -> Column:
    return F.array(
        *(F.expr(f"coalesce(sum(by_domain[{i}]), 0D)") for i in range(num_domains))
    ).alias("by_domain")


def _source_sizes(memberships: DataFrame, num_domains: int) -> DataFrame:
    """Count ``documents`` and ``available`` tokens per source, with a token breakdown in ``by_domain``."""
    domain_tokens = memberships.withColumn(
        "by_domain", F.expr("transform(posteriors, share -> share * n_tokens)")
    )
    available = F.sum("n_tokens").cast("double").alias("available")
    return domain_tokens.groupBy("source_name").agg(
        F.count("*").alias("documents"), available, _domain_sums(num_domains)
    )


def _domain_targets(
    domains: tuple[str, ...], available: np.ndarray, targets: MixtureTargets
) -> np.ndarray:
    sizes = dict(zip(domains, available))
    weights = targets.domain_weights
    weight_map = weights(sizes) if callable(weights) else weights
    domain_weights = np.array(
        [weight_map.get(name, 0.0) if size else 0.0 for name, size in sizes.items()],
        float,
    )
    if (domain_weights < 0).any() or (available.any() and not domain_weights.any()):
        raise ValueError(
            f"weights can't be negative, and one of {list(sizes)} that has tokens must have a weight"
        )
    return (
        targets.budget * available.sum() * domain_weights / (domain_weights.sum() or 1)
    )


def _with_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column, set to 0 for sources with no tokens."""
    if isinstance(weights, _TemperatureWeights):
        factor_map = weights.factors
        weight = F.pow("available", float(weights.power)) * F.coalesce(
            "factor", F.lit(1.0)
        )
    else:
        factor_map = (
            weights(dict(sizes.select("source_name", "available").collect()))
            if callable(weights)
            else weights
        )
        weight = F.coalesce("factor", F.lit(0.0))
    factors = pa.table(
        [list(map(str, factor_map)), list(map(float, factor_map.values()))],
        schema=_FACTORS_SCHEMA,
    )
    joined = sizes.join(
        sizes.sparkSession.createDataFrame(factors), "source_name", "left"
    )
    return joined.withColumn(
        "weight", F.when(F.col("available") > 0, weight).otherwise(0.0)
    )


def _source_targets(
    sizes: DataFrame, targets: MixtureTargets, initial_rate: float
) -> DataFrame:
    """Build the initial per-source state. ``salts`` is the number of shuffle partitions a source's rows would fill."""
    weighted = _with_weights(sizes, targets.source_weights)
    stats = weighted.agg(
        F.sum("documents"), F.sum("available"), F.sum("weight"), F.min("weight")
    ).first()
    total_docs, total_tokens, total_weight, min_weight = (value or 0 for value in stats)
    if min_weight < 0 or (total_tokens and not total_weight):
        raise ValueError(
            "weights can't be negative, and a source that has tokens must have a weight"
        )
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return weighted.select(
        "source_name",
        F.ceil(F.col("documents") * num_partitions / (total_docs or 1)).alias("salts"),
        "available",
        (F.col("weight") * (targets.budget * total_tokens) / (total_weight or 1)).alias(
            "wanted"
        ),
        F.array().cast("array<double>").alias("residuals"),
        (F.col("available") * initial_rate).alias("expected"),
        F.transform("by_domain", lambda size: size * initial_rate).alias("by_domain"),
    )


def _compute_fit_metrics(
    sources: DataFrame, num_domains: int
) -> tuple[np.ndarray, float, float]:
    """Return the expected tokens per domain, the source loss term, and the maximum absolute source residual."""
    loss = F.expr(f"sum({_SOURCE_RESIDUAL} * (expected - wanted))")
    max_residual = F.expr(f"max(abs({_SOURCE_RESIDUAL}))")
    metrics = sources.select(
        _domain_sums(num_domains), loss.alias("loss"), max_residual.alias("miss")
    ).first()
    return np.array(metrics.by_domain), metrics.loss or 0.0, metrics.miss or 0.0


def _with_residuals(
    df: DataFrame, row_hash: Column, sources: DataFrame, history: _DescentHistory
) -> DataFrame:
    """Add each row's source ``residuals``, using a salted join to avoid skew.

    Sources larger than one partition are salted by ``row_hash``. There are fewer such sources than partitions, so their
    salt counts are safe to broadcast.
    """
    skewed_sources = F.broadcast(
        sources.filter("salts > 1").select("source_name", "salts")
    )
    salted = df.join(skewed_sources, "source_name", "left").withColumn(
        "salt", F.pmod(row_hash, F.coalesce("salts", F.lit(1)))
    )
    replicated = sources.selectExpr(
        "source_name", "explode(sequence(0L, salts - 1)) AS salt", "residuals"
    )
    joined = salted.join(replicated, ["source_name", "salt"], "left").drop(
        "salts", "salt"
    )
    return joined.withColumn(
        "residuals",
        F.coalesce("residuals", F.array_repeat(F.lit(0.0), len(history.residuals))),
    )


def _apply_descent_step(
    memberships: DataFrame, sources: DataFrame, history: _DescentHistory
) -> DataFrame:
    """Apply the latest gradient step to ``sources``. Each batch is pre-aggregated to one row per source."""

    def aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in filter(len, batches):
            posteriors = to_matrix(batch["posteriors"], history.domains)
            expected = (
                history.rates(posteriors, batch["residuals"])
                * batch["n_tokens"].to_numpy()
            )
            names = batch["source_name"].dictionary_encode()
            source_idx = names.indices.to_numpy()
            by_domain = np.column_stack(
                [np.bincount(source_idx, expected * probs) for probs in posteriors.T]
            )
            yield pa.table(
                [
                    names.dictionary,
                    np.bincount(source_idx, expected),
                    matrix_to_list_array(by_domain),
                ],
                schema=_TOTALS_SCHEMA,
            )

    updated_sources = sources.withColumn(
        "residuals", F.array_append("residuals", F.expr(_SOURCE_RESIDUAL))
    )
    joined = _with_residuals(
        memberships, F.xxhash64("row_id"), updated_sources, history
    )
    totals = map_arrow_partitions(
        joined, aggregate_batches, to_spark_schema(_TOTALS_SCHEMA)
    ).groupBy("source_name")
    totals = totals.agg(
        F.sum("expected").alias("expected"), _domain_sums(history.domains)
    )
    return updated_sources.drop("expected", "by_domain").join(totals, "source_name")
