"""A lightweight softmax classifier that predicts domain probabilities from text alone."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import (
    ArrowColumn,
    to_matrix,
    matrix_to_list_array,
    get_bytes_and_offsets,
)
from tripmart.llm.documents import sample_labelled_documents
from tripmart.llm.tasks import map_texts
from tripmart.llm.words import TokenizedTexts

UNLABELLED = "unlabelled"

_BINS = 256
_FEATURE_COUNT = 2 * _BINS + 3
_FITTING_STEPS = 300
_RIDGE_PENALTY = 1.0

_EXAMPLES_SCHEMA = pa.schema(
    {"order": pa.int64(), "label": pa.string(), "features": pa.list_(pa.float32())}
)


def extract_text_features(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature vector and word count of each text, without truncation.

    Features are the square roots of the relative byte and hashed-word frequencies, plus length and lexical diversity.
    """
    words, (text_bytes, offsets) = TokenizedTexts(texts), get_bytes_and_offsets(
        texts.fill_null("")
    )
    word_freqs = _bin_frequencies(words.hashes.astype(np.uint8), words.counts)
    summary = np.column_stack(
        (np.log1p(words.counts), word_freqs.max(axis=1), (word_freqs > 0).mean(axis=1))
    )
    features = np.hstack(
        (
            np.sqrt(_bin_frequencies(text_bytes, np.diff(offsets))),
            np.sqrt(word_freqs),
            summary,
        )
    )
    return features.astype(np.float32), words.counts


def _bin_frequencies(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    flat_bins = np.repeat(np.arange(len(sizes)) * _BINS, sizes) + symbols
    return (
        np.bincount(flat_bins, minlength=len(sizes) * _BINS).reshape(-1, _BINS)
        / np.maximum(sizes, 1)[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on the features from ``extract_text_features``."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
    ) -> "DomainClassifier":
        """Fit on at most ``max_examples`` documents, using the ``label`` column of ``labels`` as the domain.

        If there are no training examples, the model has the single domain ``UNLABELLED``.
        """

        def featurize(table: pa.Table) -> dict:
            features = matrix_to_list_array(extract_text_features(table["text"])[0])
            return {
                "order": table["order"],
                "label": table["label"],
                "features": features,
            }

        sample = sample_labelled_documents(docs, labels, max_examples)
        sample = sample.selectExpr(
            "xxhash64(text) AS order", "text", "string(label) AS label"
        )
        examples = (
            map_texts(sample, featurize, _EXAMPLES_SCHEMA).toArrow().sort_by("order")
        )
        if not len(examples):
            return cls((UNLABELLED,), np.zeros((_FEATURE_COUNT, 1)), np.zeros(1))
        domains, label_ids = np.unique(
            examples["label"].to_numpy(), return_inverse=True
        )
        features = to_matrix(examples["features"], _FEATURE_COUNT)
        return cls(
            tuple(domains),
            *_fit_softmax_regression(
                features, np.eye(len(domains), dtype=np.float32)[label_ids]
            ),
        )

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each feature row, in the order of ``domains``."""
        return _softmax(features @ self.weights + self.intercepts)


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise L2-regularised log loss using Nesterov acceleration and Böhning's fixed Hessian bound."""
    feature_means = features.mean(axis=0)
    design = np.column_stack(
        (features - feature_means, np.ones(len(features), np.float32))
    )
    ridge = _RIDGE_PENALTY * features.var(axis=0).mean() + 1e-3
    preconditioner = np.linalg.inv(
        (design.T @ design).astype(np.float64) / 2 + ridge * np.eye(design.shape[1])
    )
    weights = lookahead = np.zeros((design.shape[1], targets.shape[1]))
    for step in range(_FITTING_STEPS):
        gradient = (
            design.T @ (_softmax(design @ lookahead.astype(np.float32)) - targets)
            + ridge * lookahead
        )
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], weights[-1] - feature_means @ weights[:-1]
