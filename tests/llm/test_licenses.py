"""Tests for license notice detection and inheritance from the nearest license file."""

import math
import random
import textwrap
from pathlib import PurePosixPath

import pytest
from pyspark.sql.functions import concat_ws, lit, regexp_extract

from tests.support import assert_rows
from tipoff.llm import licenses, queries
from tipoff.llm.license_templates import (
    LICENSE_TEMPLATES,
    PROPRIETARY,
    load_full_license_texts,
)
from tipoff.llm.licenses import UNKNOWN, scan_licenses

MIT, APACHE, GPL = (
    LICENSE_TEMPLATES[name][-1] for name in ("MIT", "Apache-2.0", "GPL-3.0")
)
CODE = "def add(a, b):\n    return a + b\n"


def files(spark, rows):
    rows_with_ids = [(n, path, text) for n, (path, text, *_) in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id bigint, path string, text string"
    )


def format_license_header(notice: str) -> str:
    """Return sample code with a comment header: a fake copyright line and the rewrapped notice."""
    lines = [
        "Copyright (c) 2021 Example Makers. All rights reserved.",
        *textwrap.wrap(notice, 68),
    ]
    return "".join(f"# {line}\n" for line in lines) + CODE


def test_header_takes_precedence_over_nearest_license_file(spark):
    tree = [
        (
            "p/LICENSE",
            f"MIT License\n\nCopyright 2020 Someone\n\n{MIT}",
            "license_file",
            "MIT",
            0,
        ),
        ("p/a.py", CODE, "inherited", "MIT", 0),
        ("p/deep/er/b.py", None, "inherited", "MIT", 0),
        ("p/c.py", format_license_header(APACHE), "header", "Apache-2.0", 3),
        ("p/vendor/COPYING.txt", GPL, "license_file", "GPL-3.0", 4),
        ("p/vendor/lib/d.c", "", "inherited", "GPL-3.0", 4),
        ("/p//vendor/./e.c", CODE, "inherited", "GPL-3.0", 4),
        (
            "p/vendor2/f.c",
            "He lost his driving licence last year.",
            "inherited",
            "MIT",
            0,
        ),
        ("p/own/LICENSE.md", "Ask us first.", "license_file", UNKNOWN, 8),
        ("p/own/g.py", CODE, "inherited", UNKNOWN, 8),
        ("p/license.py", CODE, "inherited", "MIT", 0),
        ("q/LICENSE-MIT", MIT, "license_file", "MIT", 11),
        ("q/LICENSE-APACHE", APACHE, "license_file", "Apache-2.0", 12),
        ("q/LICENCE", None, "license_file", UNKNOWN, 13),
        ("q/h.rs", CODE, "inherited", "Apache-2.0", 12),
        ("r/i.py", CODE, None, None, None),
        (
            "r/j.py",
            CODE * 50_000 + "// SPDX-License-Identifier: MPL-2.0",
            "header",
            "MPL-2.0",
            16,
        ),
        ("r/k.txt", "A poem.\nAll Rights Reserved.", "header", PROPRIETARY, 17),
        (None, CODE, None, None, None),
    ]
    conflicting_columns = {name: lit(1) for name in ("license", "directory", "notice")}
    files_df = files(spark, tree).withColumns(conflicting_columns)
    result_df = scan_licenses(files_df.union(files_df.where("doc_id < 2")))
    expected = [
        (n, path, origin, name, None if source_index is None else tree[source_index][0])
        for n, (path, _, origin, name, source_index) in enumerate(tree)
    ]
    assert_rows(result_df.drop("similarity", "mentions"), expected + expected[:2])


def test_every_template_is_identified_after_rewrapping(spark):
    cases = [
        (path, text, name)
        for name, texts in LICENSE_TEMPLATES.items()
        for notice in texts
        for path, text in (
            ("a.py", format_license_header(notice)),
            ("x/LICENSE", textwrap.fill(notice, 50)),
        )
    ]
    result_df = scan_licenses(files(spark, cases))
    assert_rows(
        result_df.select("doc_id", "license"),
        [(n, case[2]) for n, case in enumerate(cases)],
    )


def test_detects_notice_within_long_unrelated_text(spark):
    # Synthetic prose and code that use license vocabulary without granting a license.
    prose = " ".join(
        f"Skipper {n} asked the harbour master for permission to land. Engine {n} was reliable, "
        f"though its warranty ran out in {1900 + n}. It is one of the oldest in the bay."
        for n in range(100)
    )
    code = "".join(f"check_permission(user, {n})\n" for n in range(30))
    cases = [
        (f"{prose} Released under the MIT License. {prose}", "MIT"),
        (
            f"{prose} Licensed under the Apache License, Version 2.0. {prose}",
            "Apache-2.0",
        ),
        (f"// SPDX-License-Identifier: GPL-2.0\n{code}", "GPL-2.0"),
        (f"All rights reserved. {prose}", PROPRIETARY),
        (f"License: MIT\n{prose}", "MIT"),
        (f"{prose}\nVersion 2.0\n{prose}\nMIT\n{code}", None),
    ]
    for name, texts in LICENSE_TEMPLATES.items():
        cases += [
            (f"{prose}\n{format_license_header(notice)}{prose}", name)
            for notice in texts
        ]
    result_df = scan_licenses(files(spark, [("a.txt", text) for text, _ in cases]))
    assert_rows(
        result_df.select("doc_id", "license"),
        [(n, case[1]) for n, case in enumerate(cases)],
    )
    assert_rows(result_df.where("doc_id < 4").select("similarity"), [(1.0,)] * 4)


def test_custom_templates_determine_notice_candidates(spark):
    # A synthetic license with none of the usual license keywords.
    license_text = "Share this freely and buy the author a tea."
    templates_df = spark.createDataFrame(
        [("Tea", license_text)], "license string, text string"
    )
    files_df = files(
        spark, [("a.py", format_license_header(license_text)), ("b.py", CODE)]
    )
    assert_rows(
        scan_licenses(files_df, templates_df).select("doc_id", "license"),
        [(0, "Tea"), (1, None)],
    )


def test_full_license_files_are_detected_and_inherited(spark):
    texts = load_full_license_texts()
    names = (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    )
    cases = [
        (texts[name], name) for name in (*names, "Unlicense", "LGPL-2.0", "MPL-1.1")
    ]
    # Synthetic cases: an added preface, the GPL body under the AGPL title, and unknown terms.
    cases += [
        (textwrap.fill(f"Terms of Example Makers {texts[name]}", 60), name)
        for name in names
    ]
    agpl_title = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n"
    cases.append((agpl_title + texts["GPL-3.0"].partition("Preamble")[2], "AGPL-3.0"))
    cases.append(
        ("All rights reserved.\nBakers have permission to print recipes.", UNKNOWN)
    )
    tree = [("LICENSE", MIT, "license_file", "MIT", "LICENSE")]
    for n, (text, name) in enumerate(cases):
        tree.append((f"{n}/COPYING", text, "license_file", name, f"{n}/COPYING"))
        tree.append((f"{n}/src/a.py", CODE, "inherited", name, f"{n}/COPYING"))
    result_df = scan_licenses(files(spark, tree)).drop("mentions")
    assert_rows(
        result_df.drop("doc_id", "similarity"),
        [(path, *expected) for path, _, *expected in tree],
    )


def tagged(expression: str) -> str:
    return f"/* SPDX-License-Identifier: {expression} */\n{CODE}"


def test_only_an_explicit_declaration_makes_a_file_more_permissive(spark):
    full_texts = load_full_license_texts()
    tree = [
        ("gpl/COPYING", GPL, "GPL-3.0"),
        ("gpl/lib/license-utils.js", tagged("MIT"), "MIT"),
        ("gpl/lib/core.js", CODE, "GPL-3.0"),
        ("gpl/src/license_check.py", CODE, "GPL-3.0"),
        ("gpl/src/main.py", CODE, "GPL-3.0"),
        ("gpl/own.py", "# This small script is released under the MIT License.", "MIT"),
        ("mit/MIT-LICENSE", MIT, "MIT"),
        ("mit/both.c", tagged("MIT AND GPL-3.0-only"), "MIT AND GPL-3.0"),
        ("mit/kernel.c", tagged("GPL-2.0+ WITH Linux-syscall-note"), "GPL-2.0"),
        (
            "mit/two.c",
            tagged("MIT OR ISC") + tagged("EPL-2.0"),
            f"(MIT OR ISC) AND {UNKNOWN}",
        ),
        *(
            (f"mit/{name}.c", tagged(name), UNKNOWN)
            for name in ("EPL-2.0", "BUSL-1.1", "SSPL-1.0")
        ),
    ]
    license_by_filename = {
        "COPYING.LIB": "LGPL-2.1",
        "COPYING3": "GPL-3.0",
        "LICENSE.GPL": "GPL-2.0",
    }
    for filename, name in license_by_filename.items():
        tree += [
            (f"mit/{name}/{filename}", full_texts[name], name),
            (f"mit/{name}/a.c", CODE, name),
        ]
    mentions = [
        "This project is not released under the MIT License.",
        "This project is not\nreleased under the MIT License.",
        "This uses Bundler, which is released under the MIT License.",
        "We tried a tool released under the MIT License.",
    ]
    result_df = scan_licenses(
        files(spark, tree + [("gpl/README", text) for text in mentions])
    )
    assert_rows(
        result_df.select("path", "license", "mentions"),
        [(path, name, []) for path, _, name in tree]
        + [("gpl/README", "GPL-3.0", ["MIT"])] * 4,
    )


def test_inheritance_in_random_trees_matches_reference(spark):
    rng = random.Random(3)
    license_texts = {"MIT": MIT, "Apache-2.0": APACHE, "GPL-3.0": GPL}
    file_specs = [("a.py", CODE, None, None), ("license.py", None, None, None)] * 9
    file_specs.append(("LICENSE", "Ask us first.", "license_file", UNKNOWN))
    for name, text in license_texts.items():
        file_specs += [
            ("b.py", format_license_header(text), "header", name),
            ("c.c", tagged(name), "header", name),
        ]
        file_specs.append(("LICENSE", text, "license_file", name))
    tree = {}
    for filename, *spec in rng.choices(file_specs, k=600):
        tree[PurePosixPath(*rng.choices("xyz", k=rng.randrange(1, 6)), filename)] = spec

    def resolve_license(path):
        if tree[path][1]:
            return *tree[path][1:], str(path)
        ancestor_licenses = [
            parent / "LICENSE" for parent in path.parents if parent / "LICENSE" in tree
        ]
        return (
            ("inherited", tree[ancestor_licenses[0]][2], str(ancestor_licenses[0]))
            if ancestor_licenses
            else (None,) * 3
        )

    result_df = scan_licenses(
        files(spark, [(str(path), spec[0]) for path, spec in tree.items()])
    )
    assert_rows(
        result_df.select("path", "origin", "license", "license_path"),
        [(str(path), *resolve_license(path)) for path in tree],
    )


def test_enforces_per_template_min_similarity_and_template_size_limit(
    spark, monkeypatch
):
    template_rows = [("A", "red fox runs", 0.99), ("B", "blue hen sits", None)]
    templates_df = spark.createDataFrame(
        template_rows, "license string, text string, min_similarity double"
    )
    files_df = files(spark, [("a/LICENSE", "red fox"), ("b/LICENSE", "blue hen")])
    result_df = scan_licenses(files_df, templates_df)
    assert_rows(result_df.select("doc_id", "license"), [(0, UNKNOWN), (1, "B")])
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_CHARACTERS", 20)
    with pytest.raises(ValueError, match="more than 20 characters"):
        scan_licenses(files_df, templates_df)


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    template_rows = [("A", "red fox"), ("B", "red hen"), (None, "red"), ("C", None)]
    templates_df = spark.createDataFrame(template_rows, "license string, text string")
    files_df = files(spark, [("LICENSE", "red fox fox"), ("any/where.c", CODE)])
    idf_common = 1.0
    idf_rare = 1 + math.log(3 / 2)
    idf_unseen = 1 + math.log(3)
    tf_repeated = 1 + math.log(2)
    dot_product = idf_common**2 + tf_repeated * idf_rare**2 + idf_rare**2
    cosine = (
        dot_product
        / math.hypot(idf_common, idf_rare, idf_rare)
        / math.hypot(idf_common, tf_repeated * idf_rare, idf_rare, idf_unseen)
    )
    for row in scan_licenses(files_df, templates_df).collect():
        assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_detects_sample_data_license_lines_without_false_positives(spark, ten_leagues):
    docs = queries.read_table(spark, ten_leagues, "documents")
    result_df = scan_licenses(
        docs.withColumn("path", concat_ws("/", "source", "doc_id"))
    )
    last_line = regexp_extract(
        "text", r"(?i)\n([^\n]*(licensed|license\.|reserved)[^\n]*)$", 1
    )
    assert_rows(
        result_df.join(docs, "doc_id").select(last_line, "license").distinct(),
        [
            ("", None),
            ("All rights reserved.", PROPRIETARY),
            ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
            ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
            ("Released under the MIT License.", "MIT"),
            (
                "This work is licensed under the GNU General Public License, version 3.",
                "GPL-3.0",
            ),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
