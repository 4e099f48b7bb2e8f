"""Tables of known licence texts, with the columns ``license`` and ``text``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.literals import create_literal_df

# Licence names used in one-line notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "CC-BY-4.0": ("a Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
}

# Templates for one-line licence notices.
NOTICE_FORMS = (
    "Distributed under {}.",
    "Licensed under {}.",
    "Released under {}.",
    "This project is licensed under {}.",
    "This work is licensed under {}.",
    "SPDX-License-Identifier: {}",
)

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in table of common one-line notices and full texts of short licences, titled and untitled."""
    texts = [(RIGHTS_RESERVED, "All rights reserved.")]
    for spdx_id, names in LICENSE_NAMES.items():
        texts += [
            (spdx_id, template.format(name))
            for template in NOTICE_FORMS
            for name in (spdx_id, *names)
        ]
    for file in (files(__package__) / "licenses").iterdir():
        spdx_id = file.name.removesuffix(".txt")
        titles = [
            title
            for name in LICENSE_NAMES[spdx_id]
            for title in (name, name.removeprefix("the "))
        ]
        texts += [
            (spdx_id, f"{title}\n\n{file.read_text(encoding='utf-8')}")
            for title in ("", *titles)
        ]
    rows = ({"license": spdx_id, "text": text} for spdx_id, text in texts)
    return create_literal_df(spark, rows, {"license": "string", "text": "string"})


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one licence per file in a folder, such as the SPDX list texts, using the file name as the licence name."""
    name_expr = r"regexp_replace(_metadata.file_name, '\\.(txt|md)$', '') AS license"
    return spark.read.text(folder, wholetext=True).selectExpr(
        name_expr, "value AS text"
    )
