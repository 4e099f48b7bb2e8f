"""Finding and sanitising personal data. All people, addresses and numbers are made up for the tests."""

import hashlib
import math
import re
import time
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    as_multiset,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.identifiers import find_identifiers
from tripmart.llm.personal_data import PrivacyPolicy, sanitise, compute_term_disclosures
from tripmart.llm.queries import personal_data_findings


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
PARTS = [
    "a",
    "_",
    "@",
    "x.y",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255.",
    "256",
    "1.2.",
    "4242",
    "4242 4242 4242",
    "😀",
    "٣",
]


def brute_force(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_PATTERNS[kind][1](match[0])
    ]


@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
@example("a@b.c_d@e.f @g.h@i.j 1.2.3.4.5.6.7.8 999.1.2.3.4 +4 222 222 222 222")
@settings(deadline=None, max_examples=1500)
def test_find_identifiers_matches_reference_patterns(text):
    assert [mention[:3] for mention in find_identifiers(text)] == brute_force(text)


def test_pathological_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        " @a.b" * 60_000,
        "+1" + "(" * 300_000,
    ):
        assert not find_identifiers(text)
    assert time.process_time() - start_time < 3


def make_corpus():
    """Build a corpus where three terms co-occur with one email address in nine distinct documents.

    A rare term co-occurs with a second address, but only in exact duplicates.
    """
    rows = [
        (
            n,
            f"{random_text(n, 3)} the Zwolkow bassoonist in 90210: z.w@example.org {random_text(n + 50, 3)}",
        )
        for n in range(9)
    ]
    rows += [(9, "Ask ZWOLKOW, the bassoonist.")] + [
        (n, "Quixby is at q@example.org") for n in (10, 11, 12)
    ]
    return rows + [
        (n, f"the musician in {90220 + n} {random_text(n, 5)}") for n in range(13, 70)
    ]


def test_disclosure_is_pmi_normalised_by_information_content(spark):
    disclosures = dict(
        compute_term_disclosures(make_df(spark, make_corpus())).collect()
    )
    for term, doc_count in {"90210": 9, "zwolkow": 10, "902*": 66, "the": 67}.items():
        assert disclosures[term] == pytest.approx(
            math.log((9 / 70) / (9 / 70 * doc_count / 70)) / -math.log(9 / 70)
        )
    assert disclosures["quixby"] == pytest.approx(
        math.log((3 + 0.1 * 3 / 70) / 3.1 / (3 / 70)) / -math.log(3 / 70)
    )


def test_quasi_identifiers_are_generalised_or_redacted_in_all_documents(
    spark, many_tasks
):
    broader_terms = {
        "bassoonist": "woodwind player",
        "woodwind player": "musician",
        "musician": "bassoonist",
    }
    policy = PrivacyPolicy(
        max_disclosure=0.9, broader_terms={**broader_terms, "musician": "artist"}
    )
    sanitised = {
        row.doc_id: row
        for row in sanitise(make_df(spark, make_corpus()), policy).collect()
    }
    # The first three words are unique to this document, while the last three also occur without the email address.
    assert (
        sanitised[0].text
        == f"god* goh* gog* the [REMOVED] musician in 902*: [EMAIL] {random_text(50, 3)}"
    )
    assert sanitised[9].text == "Ask [REMOVED], the musician."
    assert [tuple(span) for span in sanitised[9].spans] == [
        ("generalised", 17, 27),
        ("removed", 4, 11),
    ]
    assert sanitised[10].text == "[REMOVED] [REMOVED] [REMOVED] [EMAIL]"
    assert all(
        (sanitised[n].text, sanitised[n].spans) == (text, [])
        for n, text in make_corpus()[13:]
    )
    assert PrivacyPolicy(broader_terms=broader_terms).generalisations("bassoonist") == [
        "woodwind player",
        "musician",
    ]
    assert not PrivacyPolicy().generalisations("zed")


def test_detects_quasi_identifier_far_from_direct_identifier(spark):
    rows = [
        (n, f"Zwolkow {random_text(n, 1)} {'and so on ' * 200}z.w@example.org")
        for n in range(4)
    ]
    rows += [(n, f"zwo zwolf {random_text(n % 4, 1)} and so on") for n in range(4, 40)]
    sanitised = sanitise(make_df(spark, rows)).filter("doc_id < 4").collect()
    assert [row.text.split()[0] for row in sanitised] == ["zwo*"] * 4


def test_redacts_name_when_email_occurs_in_single_or_duplicated_document(spark):
    texts = (
        ["Quixby is at q@example.org"]
        + ["Zwolkow is at z.w@example.org"] * 50
        + ["the cat is at home"] * 200
    )
    sanitised_df = sanitise(make_df(spark, list(enumerate(texts))))
    assert as_multiset(sanitised_df.select("text")) == {
        ("[REMOVED] is at [EMAIL]",): 51,
        ("the cat is at home",): 200,
    }


def brute_force_disclosures(texts, policy):
    entity_counts = Counter()
    term_counts = Counter()
    term_sets_by_pair = defaultdict(list)
    for words in map(str.split, texts):
        entities = {word for word in words if "@" in word}
        terms = frozenset(
            form
            for word in set(words) - entities
            for form in (word, *policy.generalisations(word))
        )
        entity_counts.update(entities)
        term_counts.update(terms)
        for pair in product(entities, terms):
            term_sets_by_pair[pair].append(terms)
    max_disclosures = {}
    for (entity, term), term_sets in term_sets_by_pair.items():
        prior = entity_counts[entity] / len(texts)
        pseudocount = policy.smoothing * (len(set(term_sets)) == 1)
        posterior = (len(term_sets) + pseudocount * prior) / (
            term_counts[term] + pseudocount
        )
        max_disclosures[term] = max(
            max_disclosures.get(term, -math.inf),
            math.log(posterior / prior) / -math.log(prior),
        )
    return max_disclosures


@pytest.mark.parametrize("above", [-math.inf, 0.7])
def test_disclosures_match_brute_force(spark, many_tasks, above):
    texts = [
        f"{random_text(n, 60, 3000)} u{n % 7}@example.org v{n % 7}@example.org w{n}@example.org"
        for n in range(40)
    ]
    texts += texts[:5] * 2 + [random_text(n, 60, 3000) for n in range(40, 100)]
    expected = {
        term: value
        for term, value in brute_force_disclosures(texts, PrivacyPolicy()).items()
        if value > above
    }
    disclosures_df = compute_term_disclosures(
        make_df(spark, list(enumerate(texts))), above=above
    )
    assert expected and dict(disclosures_df.collect()) == pytest.approx(expected)


def test_protected_terms_are_treated_as_identifiers(spark):
    rows = [(n, f"{random_text(n, 2)} Glumpox needs vexamol") for n in range(3)]
    rows += [(n, "it needs rest") for n in range(3, 30)]
    sanitised_df = sanitise(
        make_df(spark, rows), PrivacyPolicy(protected_terms=frozenset({"glumpox"}))
    )
    assert (
        sanitised_df.filter("doc_id = 0").first().text
        == f"{random_text(0, 2)} [PROTECTED] needs [REMOVED]"
    )


def test_edge_case_rows_and_overlapping_identifiers(spark):
    long_text = random_text(8, 20_000)
    rows = edge_case_documents() + [
        (None, f"{long_text} 10.0.0.1"),
        (1, "+4 222 222 222 222."),
        (1, "+4 222 222 222 222."),
    ]
    expected = [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    expected += [(None, f"{long_text} [IP]"), (1, "[PHONE]."), (1, "[PHONE].")]
    assert as_multiset(
        sanitise(with_clashing_columns(make_df(spark, rows))).select("doc_id", "text")
    ) == as_multiset(expected)


def test_empty_input(spark):
    assert sanitise(make_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, data_dir):
    report = personal_data_findings(spark, data_dir).collect()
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
    assert as_multiset(row[:-1] for row in report) == as_multiset(expected)
    assert sum(bool(row.spans) for row in report if not any(row[1:5])) <= 0.01 * len(
        report
    )
