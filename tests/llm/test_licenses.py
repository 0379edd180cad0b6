"""Licences by their standard headers and whole texts.  The files here are made up for the tests."""

import pytest

from shelfmark.llm import license_scan

TEXTS = {name: text for name, text in license_scan.templates() if len(text) > 600}  # whole licences, not notices


def scanned(spark, files):
    return {r.path: r.license for r in license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()}


def test_neighbouring_versions_are_told_apart_by_their_headers(spark):
    files, expected = [], {}
    for name, notices in license_scan.NOTICES.items():
        for k, notice in enumerate(notices):
            words = notice.split()
            lines = "\n".join(" * " + " ".join(words[i : i + 12]) for i in range(0, len(words), 12))
            path = f"{name}/{k}.c"
            files.append((path, f"/*\n * parser.c - reads the settings\n * Copyright (C) 2021 A. Writer\n *\n{lines}\n */\nint main() {{}}\n"))
            expected[path] = name
    assert scanned(spark, files) == expected


def test_whole_texts_in_licence_files_and_in_headers(spark):
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"} <= TEXTS.keys()
    files = [(f"{name}/LICENSE", "Copyright (c) 2020, A. Writer\n\n" + text) for name, text in TEXTS.items()]
    short = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    files += [(f"{name}/own.py", "# Copyright 2019 B. Author\n#\n# " + TEXTS[name].replace("\n", "\n# ") + "\n\nimport os\n\nprint(os.name)\n")
              for name in short]
    files += [(f"{name}/src/a.py", "import os") for name in TEXTS]
    assert scanned(spark, files) == {path: path.split("/")[0] for path, _ in files}


@pytest.mark.parametrize("text", ["The driver showed a licence and drove on.", "Released under the Zlib License.", "Free software is fun.", "", None])
def test_other_texts_declare_nothing(spark, text):
    assert scanned(spark, [("f", text)]) == {"f": None}


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    rows = [("a/LICENSE", "Released under the MIT License.", "x", 1), ("a/f", "none", "y", 2), ("a/f", "none", "y", 2), (None, None, None, None)]
    files = spark.createDataFrame(rows, "path string, text string, license string, word int")
    assert sorted((r.path or "", r.license) for r in license_scan.scan(files).collect()) == [
        ("", None), ("a/LICENSE", "MIT"), ("a/f", "MIT"), ("a/f", "MIT")]
    assert license_scan.scan(files.limit(0)).count() == 0
