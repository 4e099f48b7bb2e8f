"""Detect secrets using regexes for known formats and randomness tests for unknown ones. Everything runs in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import select_id_and_text
from tripmart.llm.expressions import let, find_match_spans
from tripmart.llm.randomness import detect_encoding, nonrandomness_score


@dataclass(frozen=True)
class SecretPattern:
    """A regex ``pattern`` for secrets. A match counts if its capture ``group`` has at least ``min_length`` characters."""

    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern(r"[0-9a-f]{24,}"),
}

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# No encoding uses both "+/" and "_-". A key may contain either set, so mixed tokens are split on each set and on both.
_SUBTOKEN_PATTERNS = (r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}", r"[A-Za-z0-9]{20,}")

# Nonrandomness scores are binned into a histogram, and capped at a value that no random token reaches.
_SCORE_BIN_WIDTH = 1 / 16
_MAX_SCORE = 64.0

# Lengths are bucketed by powers of two, and a Spark string has fewer than 2 ** 31 characters.
_NUM_LENGTH_BUCKETS = 31


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row. A span has a ``kind``, and ``start`` and ``end`` in code points.

    Every match of ``SECRET_PATTERNS`` is reported. Each long token is also tested for randomness in its inferred
    encoding, and is reported with kind ``random_<encoding>`` unless it is rejected as nonrandom. Rejections use the
    Benjamini-Hochberg procedure over all distinct tokens in the corpus, so at most about ``false_discovery_rate`` of
    the rejected tokens are keys. The tests have less power on short tokens, so each length bucket has its own
    threshold. Spans of different kinds may overlap. They are sorted by start, then in ``SECRET_PATTERNS`` order with
    random tokens last.

    A token is tested if it has at least 20 characters and at least two of digits, upper case and lower case. A token
    that matches no encoding, such as a path with both ``/`` and ``-``, is split on its separators and the subtokens are
    tested instead.

    Texts are scanned in full, and null or empty text has no spans. Null ids and duplicate rows are preserved, and
    duplicates don't affect the thresholds. Empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    text = F.col("text")
    thresholds = F.lit(_compute_score_thresholds(texts, false_discovery_rate))
    pattern_spans = [
        _find_pattern_spans(text, rank, kind, rule)
        for rank, (kind, rule) in enumerate(SECRET_PATTERNS.items())
    ]
    sorted_spans = F.sort_array(
        F.concat(
            *pattern_spans,
            _find_random_token_spans(text, len(pattern_spans), thresholds)
        )
    )
    spans = F.transform(
        sorted_spans,
        lambda span: _struct(kind=span["kind"], start=span["start"], end=span["end"]),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_span(match: Column, rank: int, kind: Column) -> Column:
    """Build a span struct with its fields in sort key order."""
    return _struct(start=match["start"], rank=F.lit(rank), end=match["end"], kind=kind)


def _find_pattern_spans(
    text: Column, rank: int, kind: str, rule: SecretPattern
) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(find_match_spans(text, rule.pattern), meets_min_length)
    return F.transform(matches, lambda match: _build_span(match, rank, F.lit(kind)))


def _find_random_token_spans(text: Column, rank: int, thresholds: Column) -> Column:
    def build_span_if_random(match: Column) -> Column:
        def apply_threshold(result: Column) -> Column:
            kind = F.concat(F.lit("random_"), result["encoding"])
            return F.when(
                result["surprise"] < thresholds[result["band"]],
                _build_span(match, rank, kind),
            )

        return let(_score_token(match["value"]), apply_threshold)

    return F.array_compact(F.transform(_extract_tokens(text), build_span_if_random))


def _fits_no_encoding(token: Column) -> Column:
    return token.rlike("[+/]") & token.rlike("[_-]")


def _extract_tokens(text: Column) -> Column:
    """Return each token's ``value``, ``start`` and ``end``, splitting tokens that match no encoding into subtokens."""

    def split_if_needed(token: Column) -> Column:
        def to_absolute_offsets(subtoken: Column) -> Column:
            return _struct(
                value=subtoken["value"],
                start=token["start"] + subtoken["start"],
                end=token["start"] + subtoken["end"],
            )

        subtokens = F.array_distinct(
            F.concat(
                *(
                    find_match_spans(token["value"], pattern)
                    for pattern in _SUBTOKEN_PATTERNS
                )
            )
        )
        return F.when(
            _fits_no_encoding(token["value"]),
            F.transform(subtokens, to_absolute_offsets),
        ).otherwise(F.array(token))

    return F.flatten(
        F.transform(find_match_spans(text, _TOKEN_PATTERN), split_if_needed)
    )


def _score_token(token: Column) -> Column:
    """Return a token's ``encoding``, length bucket (``band``) and binned nonrandomness score (``surprise``).

    The result is null unless the token has at least two of digits, upper case and lower case.
    """

    def score_with_encoding(encoding: Column) -> Column:
        has_mixed_classes = (
            sum(
                token.rlike(class_pattern).cast("int")
                for class_pattern in ("[0-9]", "[A-Z]", "[a-z]")
            )
            > 1
        )
        score_bin = F.floor(
            F.least(nonrandomness_score(token, encoding["alphabet"]), F.lit(_MAX_SCORE))
            / _SCORE_BIN_WIDTH
        )
        length_bucket = F.floor(F.log2(F.length(token))).cast("int")
        result = _struct(
            encoding=encoding["name"],
            band=length_bucket,
            surprise=score_bin * _SCORE_BIN_WIDTH,
        )
        return F.when(has_mixed_classes, result)

    return let(detect_encoding(token), score_with_encoding)


def _compute_score_thresholds(
    texts: DataFrame, false_discovery_rate: float
) -> list[float]:
    """Return the minimum rejection score per length bucket. Ranks histogram bins rather than individual tokens."""
    tokens = texts.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    subtokens = F.concat(
        *(
            F.regexp_extract_all("token", F.lit(pattern), 0)
            for pattern in _SUBTOKEN_PATTERNS
        )
    )
    candidates = F.when(_fits_no_encoding(F.col("token")), subtokens).otherwise(
        F.array("token")
    )
    tokens = tokens.select(F.explode_outer(candidates).alias("token")).distinct()
    scores = tokens.select(F.inline(F.array(_score_token(F.col("token"))))).dropna()
    bucket_window = Window.partitionBy("band")
    tail_fraction = F.sum("count").over(
        bucket_window.orderBy(F.desc("surprise"))
    ) / F.sum("count").over(bucket_window)
    is_discovery = F.exp(-F.col("surprise")) <= false_discovery_rate * tail_fraction
    histogram = (
        scores.groupBy("band", "surprise")
        .count()
        .withColumn("is_discovery", is_discovery)
    )
    thresholds = dict(
        histogram.filter("is_discovery").groupBy("band").min("surprise").collect()
    )
    return [thresholds.get(bucket, _MAX_SCORE) for bucket in range(_NUM_LENGTH_BUCKETS)]
