"""Tests for license detection. All files, names and copyright lines are fictional."""

import re
from collections import Counter
from math import hypot, log
from random import Random
from textwrap import indent, wrap

import pytest
from pyspark.sql.functions import lit

from starmart.llm.jobs import read_table
from starmart.llm.license_templates import TEMPLATES, Template
from starmart.llm.licenses import match_templates, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, read_texts

FILES_SCHEMA = "doc_id bigint, path string, text string"


def get_longest_template(license_id: str) -> str:
    return "\n".join(
        wrap(
            max(
                (
                    template.text
                    for template in TEMPLATES
                    if template.license == license_id
                ),
                key=len,
            )
        )
    )


def test_files_use_own_notice_or_inherit_nearest_license_file(spark):
    mit = f"Copyright 2020 Ann Example\nAll rights reserved.\n\n{get_longest_template('MIT')}"
    gpl_header = indent(
        f"A small tool.\n\n{get_longest_template('GPL-2.0')}\n", "# ", lambda line: True
    )
    apache_title = "Apache License\nVersion 2.0, January 2004"
    cases = {
        "app/LICENSE": (mit, "MIT", "license_file", "app/LICENSE"),
        "app/main.py": (generate_text(1, 50), "MIT", "inherited", "app/LICENSE"),
        "app/a/b/c/deep.py": (None, "MIT", "inherited", "app/LICENSE"),
        "app/a/tool.py": (
            f"{gpl_header}\n{generate_text(2, 500)}",
            "GPL-2.0",
            "notice",
            "app/a/tool.py",
        ),
        "app/a/LICENSE": ("Ask us.", "MIT", "inherited", "app/LICENSE"),
        "app/v/Copying.md": (
            apache_title,
            "Apache-2.0",
            "license_file",
            "app/v/Copying.md",
        ),
        "app/v/x/lib.c": ("", "Apache-2.0", "inherited", "app/v/Copying.md"),
        "app/v/own.c": (
            f"{generate_text(3, 9000)}\nALL RIGHTS RESERVED",
            "LicenseRef-Proprietary",
            "notice",
            "app/v/own.c",
        ),
        "app2/licensed.py": (
            "She keeps a driving license under the mat at MIT.",
            None,
            None,
            None,
        ),
        None: ("no place", None, None, None),
    }
    files = spark.createDataFrame(
        [(doc_id, path, cases[path][0]) for doc_id, path in enumerate(cases)],
        FILES_SCHEMA,
    )
    result = scan_licenses(files).select("path", "license", "origin", "evidence_path")
    assert_same_rows(
        result, [(path, *expected) for path, (_, *expected) in cases.items()]
    )


def test_bsd_variants_are_distinguished_and_not_classified_as_proprietary(spark):
    bsd2 = f"Copyright Ann Example\nAll rights reserved.\n\n{get_longest_template('BSD-2-Clause')}\n1. This.\n2. That."
    bsd3 = f"{bsd2}\n3. {get_longest_template('BSD-3-Clause').replace('the copyright holder', 'Example Works')}"
    result = scan_licenses(
        spark.createDataFrame(
            [(2, "a/LICENSE", bsd2), (3, "b/LICENSE", bsd3)], FILES_SCHEMA
        )
    )
    assert_same_rows(
        result.select("doc_id", "license"), [(2, "BSD-2-Clause"), (3, "BSD-3-Clause")]
    )


def test_first_license_is_primary_and_bundled_licenses_are_listed(spark):
    bsd2 = f"{get_longest_template('BSD-2-Clause')}\n\n* This,\n  and more.\n* That,\n  and more."
    third_clause = (
        get_longest_template("BSD-3-Clause")
        .replace("the copyright holder", "Example Works")
        .replace("\n", "\n  ")
    )
    bundled = f"\n\nNo warranty.\n\nBundled:\n\n{get_longest_template('GPL-3.0')}\n\n{get_longest_template('Apache-2.0')}"
    files = [
        (1, "a/LICENSE", bsd2 + bundled),
        (2, "b/LICENSE", f"{bsd2}\n* {third_clause}{bundled}"),
        (3, "b/code.py", ""),
    ]
    result = scan_licenses(spark.createDataFrame(files, FILES_SCHEMA)).collect()
    assert {row.doc_id: row.license for row in result} == {
        1: "BSD-2-Clause",
        2: "BSD-3-Clause",
        3: "BSD-3-Clause",
    }
    assert all(row.other_licenses == ["Apache-2.0", "GPL-3.0"] for row in result)


def test_each_template_matches_only_its_own_license(spark):
    files = [
        (doc_id, f"{doc_id}/LICENSE", template.text.upper())
        for doc_id, template in enumerate(TEMPLATES)
    ]
    result = scan_licenses(spark.createDataFrame(files, FILES_SCHEMA)).selectExpr(
        "doc_id", "license", "size(other_licenses)"
    )
    assert_same_rows(
        result,
        [(doc_id, template.license, 0) for doc_id, template in enumerate(TEMPLATES)],
    )


def test_license_file_matches_on_full_text_when_no_paragraph_matches(spark):
    text = "\n\n".join(generate_text(seed, 60) for seed in range(5))
    files = spark.createDataFrame(
        [(1, "a/COPYING", f"By Ann Example\n\n{text}"), (2, "b/essay", text)],
        FILES_SCHEMA,
    )
    assert_same_rows(
        scan_licenses(files, [Template("Own", text)]).select("doc_id", "license"),
        [(1, "Own"), (2, None)],
    )


def test_pruned_cosine_similarity_matches_brute_force(spark):
    rng = Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", [9, 7, 5, 3, 2, 1, 1, 1], k=rng.randint(1, 7)))
        for _ in range(300)
    ]
    templates = [Template("one", "a a b f"), Template("two", "a c d g")]
    idf = {
        term: 1 + log(301 / (1 + sum(term in text for text in texts)))
        for term in "abcdefgh"
    }

    def vectorize(text: str) -> Counter:
        weights = {
            term: (1 + log(count)) * idf[term]
            for term, count in Counter(text.split()).items()
        }
        return Counter(
            {
                term: weight / hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    template_vectors = [vectorize(template.text) for template in templates]
    best_scores = [
        max(
            sum(vectorize(text)[term] * vector[term] for term in idf)
            for vector in template_vectors
        )
        for text in texts
    ]
    files = spark.createDataFrame(
        [(doc_id, "file", text) for doc_id, text in enumerate(texts)], FILES_SCHEMA
    )
    result = dict(
        match_templates(files, templates, 0.6).select("doc_id", "similarity").collect()
    )
    assert result == pytest.approx(
        {doc_id: score for doc_id, score in enumerate(best_scores) if score >= 0.6}
    )


def test_detects_exactly_the_notices_in_sample_corpus(spark, medium):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-Proprietary",
    }
    matches = {
        doc_id: re.search("|".join(license_by_phrase), text or "")
        for doc_id, text in read_texts(medium).items()
    }
    result = scan_licenses(read_table(spark, medium).withColumn("path", lit("file")))
    expected = [
        (doc_id, match and license_by_phrase[match[0]])
        for doc_id, match in matches.items()
    ]
    assert_same_rows(result.select("doc_id", "license"), expected)


def test_edge_case_rows_inherit_root_license_with_ties_broken_by_name(spark, odd_docs):
    root_licenses = [("LICENSE-b", "MIT"), ("LICENSE-c", "ISC"), ("LICENSE-c", "ISC")]
    license_rows = [
        (None, path, f"Released under the {name} License.")
        for path, name in root_licenses
    ]
    files = odd_docs.withColumn("path", lit("/a//b")).unionByName(
        spark.createDataFrame(license_rows, FILES_SCHEMA), True
    )
    result = scan_licenses(files).select("doc_id", "license")
    assert_same_rows(
        result,
        [
            (None, "MIT"),
            (None, "ISC"),
            (None, "ISC"),
            *((row[0], "ISC") for row in EDGE_CASE_DOCS),
        ],
    )


def test_empty_input(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).count() == 0
