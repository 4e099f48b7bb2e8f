"""Secret scans. Every credential here is made up for the tests."""

import base64
import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.corpora import (
    as_multiset,
    make_df,
    edge_case_documents,
    with_clashing_columns,
)
from tripmart.llm.queries import secret_findings
from tripmart.llm.randomness import ENCODINGS
from tripmart.llm.secret_scan import SECRET_PATTERNS, scan_secrets

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def brute_force(text):
    matches = [
        (kind, match)
        for kind, (pattern, _, _) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[REFERENCE_PATTERNS[kind][1]]) >= REFERENCE_PATTERNS[kind][2]
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def flagged_as_random(spark, tokens):
    rows = scan_secrets(
        make_df(spark, [(n, f"😀 {token};") for n, token in enumerate(tokens)])
    ).collect()
    spans = [
        (tokens[row.doc_id], span)
        for row in rows
        for span in row.spans
        if span.kind not in SECRET_PATTERNS
    ]
    assert all((span.start, span.end) == (2, 2 + len(token)) for token, span in spans)
    return {token: span.kind for token, span in spans}


def test_known_patterns_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["token", "API_key", "paſſword", "toKen", "=", ": ", '"', "ab1"]
    parts += ["AKIA", "XY234567", "0123456789ab", "😀", "\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=150))) for n in range(200)
    ] + edge_case_documents()
    rows += [
        (200, "token=token secret=abcdef"),
        (201, f"é {'ab' * 12} AKIA{'1' * 24}" * 700),
    ]
    findings = scan_secrets(with_clashing_columns(make_df(spark, rows))).collect()
    actual = [
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind in SECRET_PATTERNS),
        )
        for row in findings
    ]
    assert as_multiset(actual) == as_multiset(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )


def test_flags_random_keys_but_not_structured_tokens(spark):
    rng = random.Random(2)
    key_specs = [
        (name, length)
        for name in ENCODINGS
        for length in (32, 44, 400)
        for _ in range(10)
    ]
    keys = {
        "".join(rng.choices(ENCODINGS[name], k=length)): f"random_{name}"
        for name, length in key_specs
    }
    structured_tokens = [
        "AbstractSingletonProxyFactoryBeanConfiguration",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/local/lib/python3/site-packages/library",
        "test_that_version_2_of_the_reader_works",
        "0123456789abcdef0123456789abcdef",
        "a1" * 20,
        "deadbeef00000000deadbeef00000000",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "3141592653589793238462643383279502884197",
        base64.b64encode(b"all work and no play makes a dull day. " * 9).decode(),
    ]
    flagged = flagged_as_random(spark, [*keys, *structured_tokens])
    assert flagged.keys().isdisjoint(structured_tokens) and len(flagged) >= 0.97 * len(
        keys
    )
    assert all(kind == keys[key] for key, kind in flagged.items() if len(key) == 400)


def test_detects_key_embedded_in_token_matching_no_encoding(spark):
    # Synthetic keys: one without separators, one with "-" and "_", and one with "/" and "+".
    key = "".join(random.Random(3).choices(ENCODINGS["base62"], k=40))
    cases = [
        ("/services/team-1/", key),
        ("/v1/", f"{key[:14]}-{key[14:28]}_{key[28:]}"),
    ]
    cases += [("live_", f"{key[:14]}/{key[14:28]}+{key[28:]}")]
    findings_df = scan_secrets(
        make_df(
            spark,
            [(n, f"😀 {prefix}{secret};") for n, (prefix, secret) in enumerate(cases)],
        )
    )
    for row in findings_df.collect():
        prefix, secret = cases[row.doc_id]
        assert [(span.start, span.end) for span in row.spans].count(
            (2 + len(prefix), 2 + len(prefix + secret))
        ) == 1


def test_detects_short_keys_from_small_alphabets(spark):
    # Synthetic keys.
    rng = random.Random(4)
    key_specs = [
        ("upper_hex", 20),
        ("upper_hex", 27),
        ("base32", 22),
        ("base36", 21),
    ] * 25
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=length)) for name, length in key_specs
    ]
    structured_tokens = ["A1" * 10, "0123456789ABCDEF0123", "AAAAAAAAAA2222222222"]
    flagged = flagged_as_random(spark, keys + structured_tokens)
    assert flagged.keys().isdisjoint(structured_tokens) and len(flagged) >= 0.97 * len(
        keys
    )


def test_ambiguous_token_is_classified_using_distinct_tokens_of_similar_length(spark):
    ambiguous_token = "kqzvwxmjhdtrbnpfglcyesuoiaxkwq7mzj3v"
    similar_length, longer = (
        [f"{'a1' * pairs}{n:03}" for n in range(50)] for pairs in (17, 80)
    )
    assert ambiguous_token not in flagged_as_random(
        spark, [ambiguous_token, *similar_length]
    )
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(50)]
    assert ambiguous_token in flagged_as_random(
        spark, [ambiguous_token, *keys, *longer, *similar_length[:1] * 50]
    )


def test_empty_input(spark):
    assert scan_secrets(make_df(spark, [])).count() == 0


def test_report_matches_brute_force_without_python_udfs_or_shuffles(spark, data_dir):
    report = secret_findings(spark, data_dir)
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = brute_force(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    assert as_multiset(report.drop("spans")) == as_multiset(expected)
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().executedPlan().toString()
    )
