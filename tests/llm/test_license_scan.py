"""Licence scans. The copyright holders are made up for the tests."""

import re
import textwrap
from importlib.resources import files

import pyarrow.parquet as pq

from tests.llm.corpora import (
    as_multiset,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.license_catalog import (
    RIGHTS_RESERVED,
    load_builtin_licenses,
    read_license_folder,
)
from tripmart.llm.license_scan import scan_licenses
from tripmart.llm.queries import license_findings

MIT, BSD = (
    (files("tripmart.llm") / "licenses" / name).read_text()
    for name in ("MIT.txt", "BSD-3-Clause.txt")
)
RESPELLED_BSD = BSD.replace("HOLDER", "OWNER").replace(" and ", " & ")
TWO_NOTICES = "released under the mit licence\n// SPDX-License-Identifier: GPL-3.0"

CASES = [
    (MIT, True, ["MIT"]),
    (
        f"The MIT Licence\r\n\r\nCopyright (c) 2019 A. Nobody\r\n\r\n{MIT.upper()}",
        True,
        ["MIT"],
    ),
    (
        textwrap.indent(
            textwrap.fill(MIT.replace("sublicense", "sub-licence"), 50), " * "
        ),
        True,
        ["MIT"],
    ),
    ("© Nobody Ltd\nAll rights reserved.\n" + RESPELLED_BSD, True, ["BSD-3-Clause"]),
    (
        f"{random_text(1, 30)}\n\n{textwrap.fill(MIT, 60)}\n \n{random_text(2, 30)}",
        False,
        ["MIT"],
    ),
    (f"{random_text(3, 20_000)}\n{TWO_NOTICES}", False, ["GPL-3.0", "MIT"]),
    (
        f"{random_text(4, 9)}\nALL RIGHTS RESERVED!\nAll rights reserved.",
        False,
        [RIGHTS_RESERVED],
    ),
    (
        f"/* Copyright 2021 Nobody\n{textwrap.indent(BSD, ' * ')} */\n{random_text(5, 40)}",
        False,
        ["BSD-3-Clause"],
    ),
    (
        f"{random_text(6, 9)}\n{textwrap.fill(RESPELLED_BSD, 18)}\n{MIT}{random_text(7, 9)}",
        False,
        ["BSD-3-Clause", "MIT"],
    ),
    (f"{random_text(8, 9)}\n{MIT.replace('publish', 'conceal')}", False, []),
    (MIT.replace("free of charge", "for a fee"), False, []),
    (MIT[: len(MIT) // 2], False, []),
    ("This is not released under the MIT License.", False, []),
    ("Licensed under CC BY-NC 3.0.", False, []),
]


def test_matches_license_variants_but_not_modified_terms(spark):
    findings_df = scan_licenses(
        make_df(spark, [(n, case[0]) for n, case in enumerate(CASES)]),
        load_builtin_licenses(spark),
    )
    assert [
        (row.is_license, row.licenses)
        for row in findings_df.orderBy("doc_id").collect()
    ] == [case[1:] for case in CASES]


def test_handles_edge_case_rows_with_custom_catalog(spark, tmp_path):
    license_files = {
        "Tea-1.0.txt": "Buy me tea.",
        "Chai.md": "BUY ME TEA",
        "Blank": "Copyright 2020 Nobody\n",
    }
    for name, text in license_files.items():
        (tmp_path / name).write_text(text)
    rows = edge_case_documents() + [(None, "buy me, tea")] * 3
    findings_df = scan_licenses(
        with_clashing_columns(make_df(spark, rows)),
        read_license_folder(spark, str(tmp_path)),
    )
    expected = [
        (doc_id, n, "Chai,Tea-1.0" * (text == "buy me, tea"))
        for (doc_id, text), n in as_multiset(rows).items()
    ]
    assert as_multiset(
        findings_df.selectExpr("doc_id", "n_rows", "array_join(licenses, ',')")
    ) == as_multiset(expected)


def test_handles_empty_input_or_empty_catalog(spark):
    catalog_df = load_builtin_licenses(spark)
    assert scan_licenses(make_df(spark, []), catalog_df).count() == 0
    assert (
        scan_licenses(make_df(spark, [(1, MIT)]), catalog_df.limit(0)).first().licenses
        == []
    )


def test_report_detects_sample_notices_without_python_udfs(spark, data_dir):
    notices = {
        "allrightsreserved": RIGHTS_RESERVED,
        "licensedunderccbync40": "CC-BY-NC-4.0",
        "licensedundertheapachelicenseversion20": "Apache-2.0",
        "releasedunderthemitlicense": "MIT",
        "thisworkislicensedunderthegnugeneralpubliclicenseversion3": "GPL-3.0",
    }
    report = license_findings(spark, data_dir)
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        lines = {
            "".join(filter(str.isalnum, line))
            for line in doc["text"].lower().split("\n")
        }
        expected.append(
            (
                doc["doc_id"],
                ",".join(sorted(notices[line] for line in lines & notices.keys())),
            )
        )
    assert any(licenses for _, licenses in expected) and as_multiset(
        report.select("doc_id", "licenses")
    ) == as_multiset(expected)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not re.search("Python|Arrow", plan)
