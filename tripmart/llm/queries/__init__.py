"""Reports that apply each corpus operator to a whole table. Each takes a SparkSession and an input data directory."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import identifiers, recipe
from tripmart.llm.exact_dedup import TextIndex
from tripmart.llm.jaccard_join import near_duplicate_groups
from tripmart.llm.license_catalog import load_builtin_licenses
from tripmart.llm.license_scan import scan_licenses
from tripmart.llm.nearest_neighbours import VectorIndex
from tripmart.llm.packing import pack_documents
from tripmart.llm.personal_data import sanitise
from tripmart.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tripmart.llm.substring_dedup import remove_repeated_passages
from tripmart.llm.toxicity import score_toxicity
from tripmart.scratch import new_scratch_path
from tripmart.sources.dataset import read_table

REPEATED_PASSAGES_SQL = (files(__name__) / "repeated_passages.sql").read_text(
    encoding="utf-8"
)
SIMILAR_DOCUMENTS_SQL = (files(__name__) / "similar_documents.sql").read_text(
    encoding="utf-8"
)
EQUAL_TEXTS_SQL = (files(__name__) / "equal_texts.sql").read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words 20-word substring deduplication removes per document, with a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*+| [ \t-\r]++", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that match a known secret pattern or pass the randomness tests."""
    return _summarize_spans(
        scan_secrets(read_table(spark, data_dir, "documents")), list(SECRET_PATTERNS)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, using a lexicon trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, recipe.train_toxicity_lexicon(spark, docs, data_dir)
    ).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.array_join(F.map_keys("terms"), ",").alias("terms"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most likely domain and its sampling rate under the target source and domain weights."""
    docs = read_table(spark, data_dir, "documents")
    sampling_plan = recipe.fit_domain_mixture(
        spark, docs, data_dir, recipe.BALANCED_MIX
    ).plan(docs)
    top_domain_expr = "array_max(transform(map_entries(posteriors), e -> struct(e.value AS posterior, e.key AS domain)))"
    sampling_plan = sampling_plan.withColumn("likeliest", F.expr(top_domain_expr))
    return sampling_plan.select(
        "doc_id",
        "source",
        "likeliest.domain",
        "likeliest.posterior",
        "n_tokens",
        "rate",
        "copies",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the common licences that match each document as a whole, or one of its paragraphs or lines."""
    findings = scan_licenses(
        read_table(spark, data_dir, "documents"), load_builtin_licenses(spark)
    )
    return findings.withColumns(
        {"n_licenses": F.size("licenses"), "licenses": F.array_join("licenses", ",")}
    )


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which member deduplication keeps."""
    docs = read_table(spark, data_dir, "documents")
    return TextIndex.in_scratch(docs.select("doc_id", "text")).groups_of(
        docs, text_sha256=F.sha2("text", 256)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in sequences of at most 2,048 tokens, with a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), recipe.get_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 neighbours by inner product for every embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings, new_scratch_path(spark, "vector-index"))
    return index.search(embeddings.filter("vec_id % 20 = 0"), k=20)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of direct identifiers and re-identifying terms in each document."""
    return _summarize_spans(
        sanitise(read_table(spark, data_dir, "documents")), identifiers.KINDS
    )


def _summarize_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of the pattern-based ``base_kinds``, and format all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256)
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
