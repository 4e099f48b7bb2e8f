"""The default pipeline for a directory of corpus tables: model setup and cleaning steps.

Each step takes a SparkSession, the current documents and the data directory, and returns the retained documents. The
final step, packing, returns document chunks assigned to sequences. See each operator for how it handles nulls,
duplicate rows and extra columns.
"""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.domain_classifier import DomainClassifier
from tripmart.llm.exact_dedup import drop_exact_duplicates
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.mixing import (
    Mixture,
    MixtureTargets,
    fit_mixture,
    temperature_weights,
)
from tripmart.llm.packing import pack_documents
from tripmart.llm.toxicity import Lexicon, drop_toxic, learn_lexicon
from tripmart.sources.dataset import read_table

LOW_QUALITY = "low_quality"
TOKENIZER_FILE = "word_bpe_49k.json"

# Upweight underrepresented languages and sources, and downweight low-quality text.
BALANCED_MIX = MixtureTargets(
    domain_weights=temperature_weights(0.7, {LOW_QUALITY: 0.3}),
    source_weights=temperature_weights(0.5),
)

# Upsampling would reintroduce duplicates after deduplication, so reach the same weights by downsampling.
BALANCED_MIX_WITHOUT_REPEATS = replace(BALANCED_MIX, budget=0.5, max_rate=1.0)


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def get_tokenizer_path() -> str:
    """Return the URI of the tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return f"{tokenizer_dir if '://' in tokenizer_dir else 'file://' + os.path.abspath(tokenizer_dir)}/{TOKENIZER_FILE}"


def train_toxicity_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Lexicon:
    """Train the lexicon on the ``toxic`` labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(docs, labels.selectExpr("doc_id", "toxic AS label"))


def fit_domain_mixture(
    spark: SparkSession, docs: DataFrame, data_dir: str, targets: MixtureTargets
) -> Mixture:
    """Fit sampling rates for ``docs``. A labelled document's domain is its language, or ``LOW_QUALITY`` if rated 0."""
    corpus = read_table(spark, data_dir, "documents")
    quality_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )
    domain_expr = (
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{LOW_QUALITY}' END AS label"
    )
    labels = (
        corpus.select("doc_id", "lang")
        .distinct()
        .join(quality_labels.distinct(), "doc_id")
        .selectExpr("doc_id", domain_expr)
    )
    return fit_mixture(docs, DomainClassifier.fit(corpus, labels), targets)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, docs, data_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8, five-word shingles), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target token proportions per source and domain."""
    return fit_domain_mixture(
        spark, docs, data_dir, BALANCED_MIX_WITHOUT_REPEATS
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks packed into sequences of at most 2,048 tokens."""
    return pack_documents(docs, get_tokenizer_path())
