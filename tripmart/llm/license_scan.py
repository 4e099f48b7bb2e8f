"""Detect licences by the digest of their canonical text. Everything runs in the JVM."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import select_id_and_text
from tripmart.llm.expressions import let
from tripmart.operators.skew import lookup_join
from tripmart.scratch import materialize
from tripmart.sources.literals import to_json_line

# Lowercase substring replacements for equivalent spellings, based on the SPDX matching guidelines.
# Variants that differ only in hyphens or spaces need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# An "all rights reserved" directly after a copyright line is treated as part of that line.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:copyright *+(?:\(c\)|[©\d\[<{])|©|\(c\) *+(?:\d{4}|copyright)).*"
    r"(?:[^\p{L}\p{N}]*+all rights reserved)?"
)
_LINE_BREAK = r"\r\n?"
_NO_LETTER_OR_DIGIT = r"[^a-z\p{L}\p{N}\n]+"

# Limits the number of signatures sent to every task. The SPDX list has fewer than a thousand licences.
MAX_SIGNATURES = 10_000

# A licence's signature is its canonical length plus a prefix and a suffix of this many canonical characters.
_END_LENGTH = 24


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find documents, paragraphs and lines that match the full text of a licence or notice in ``catalog``.

    ``catalog`` has the columns ``license`` and ``text``. Matching ignores case, punctuation, whitespace, copyright
    lines and ``EQUIVALENT_SPELLINGS``. Any other difference in wording prevents a match. If two licences share a text,
    both are reported. A multi-line licence is also detected where it starts on a line of a longer document, even across
    paragraphs, as in a source file header. More than ``MAX_SIGNATURES`` multi-line licences raise ``ValueError``.

    Returns ``doc_id``; ``canonical_sha256`` of the whole text; ``is_license``, true if the whole text is a licence;
    the sorted ``licenses`` found anywhere in it; and ``n_rows``. Duplicate rows are reported once, with their count in
    ``n_rows``; a null id is treated like any other. A null or empty text has no licences. Empty input gives no rows.
    """
    canonical_texts = catalog.select(
        "license",
        _remove_line_breaks(_canonicalise_lines(F.col("text"))).alias("wording"),
    )
    digests = canonical_texts.filter("wording != ''").groupBy(
        F.sha2("wording", 256).alias("digest")
    )
    digests = materialize(
        digests.agg(F.collect_set("license").alias("licenses")), "licenses"
    )

    rows = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    part_digests = let(
        _canonicalise_lines(F.col("text")),
        partial(_part_digests, _build_signatures(catalog)),
    )
    parts = rows.select(
        "doc_id", "text_hash", F.posexplode_outer(part_digests).alias("pos", "digest")
    )
    matched = lookup_join(parts, digests, ["digest"], "left")
    by_document = matched.filter("pos = 0 OR licenses IS NOT NULL").groupBy(
        "doc_id", "text_hash"
    )
    return by_document.agg(
        F.expr("max(if(pos = 0, digest, NULL)) AS canonical_sha256"),
        F.expr("bool_or(pos = 0 AND licenses IS NOT NULL) AS is_license"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(licenses)))) AS licenses"
        ),
        F.expr("count_if(pos = 0) AS n_rows"),
    ).drop("text_hash")


def _canonicalise_lines(text: Column) -> Column:
    """Normalise case and spelling, strip copyright lines, and keep only letters, digits and line breaks."""
    spellings = F.lit([list(pair) for pair in EQUIVALENT_SPELLINGS.items()])

    def replace_spelling(acc: Column, pair: Column) -> Column:
        return F.when(
            acc.contains(pair[0]), F.replace(acc, pair[0], pair[1])
        ).otherwise(acc)

    without_copyright = F.regexp_replace(
        F.regexp_replace(F.lower(text), _LINE_BREAK, "\n"), _COPYRIGHT_LINE, ""
    )
    return F.regexp_replace(
        F.aggregate(spellings, without_copyright, replace_spelling),
        _NO_LETTER_OR_DIGIT,
        "",
    )


def _remove_line_breaks(lines: Column) -> Column:
    return F.array_join(F.split(lines, "\n"), "")


def _build_signatures(catalog: DataFrame) -> dict[str, list[str]]:
    """Map each multi-line licence's prefix to regexes that match passages with the same prefix, suffix and length."""
    lines = catalog.select(
        F.btrim(_canonicalise_lines(F.col("text")), F.lit("\n")).alias("lines")
    )
    canonical_texts = lines.filter(F.col("lines").contains("\n")).select(
        _remove_line_breaks(F.col("lines")).alias("wording")
    )
    prefix, suffix = (
        extract("wording", F.lit(_END_LENGTH)) for extract in (F.left, F.right)
    )
    middle_length = F.length("wording") - 2 * _END_LENGTH
    pattern = F.format_string("(?=(%s.{%d}%s))", prefix, middle_length, suffix)
    rows = (
        canonical_texts.filter(middle_length >= 0)
        .select(prefix, pattern)
        .distinct()
        .take(MAX_SIGNATURES + 1)
    )
    if len(rows) > MAX_SIGNATURES:
        raise ValueError(
            f"more than {MAX_SIGNATURES} known licences have several lines"
        )
    signatures = {}
    for prefix_text, signature in rows:
        signatures.setdefault(prefix_text, []).append(signature)
    return signatures


def _extract_candidate_passages(
    outlines: Mapping[str, Sequence[str]], lines: Column
) -> Column:
    """Extract passages that match a signature in ``outlines``, trying only signatures whose prefix starts a line."""
    patterns = F.from_json(F.lit(to_json_line(outlines)), "map<string,array<string>>")

    def build_prefixes(heads: Column) -> Column:
        def extend_head(head: Column, index: Column) -> Column:
            joined_heads = F.array_join(F.slice(heads, index + 1, _END_LENGTH), "")
            return F.when(F.length(head) == _END_LENGTH, head).otherwise(
                joined_heads.substr(1, _END_LENGTH)
            )

        return F.transform(heads, extend_head)

    def extract_matches(prefix: Column) -> Column:
        return F.flatten(
            F.transform(
                patterns[prefix],
                lambda pattern: F.regexp_extract_all(F.array_join(lines, ""), pattern),
            )
        )

    line_heads = F.transform(
        F.array_remove(lines, ""), lambda line: line.substr(1, _END_LENGTH)
    )
    known_prefixes = F.split(F.lit(" ".join(outlines)), " ")
    return F.flatten(
        F.transform(
            F.array_intersect(let(line_heads, build_prefixes), known_prefixes),
            extract_matches,
        )
    )


def _part_digests(outlines: Mapping[str, Sequence[str]], text: Column) -> Column:
    """Return the distinct digests of the whole canonical text, then of its paragraphs, lines and candidate passages."""
    lines_and_passages = let(
        F.split(text, "\n"),
        lambda lines: F.concat(lines, _extract_candidate_passages(outlines, lines)),
    )
    parts = F.concat(F.array(text), F.split(text, "\n\n"), lines_and_passages)
    return F.array_distinct(
        F.transform(parts, lambda part: F.sha2(_remove_line_breaks(part), 256))
    )
