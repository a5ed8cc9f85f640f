import math
import re
import textwrap
from collections import Counter

import pytest

from roamledger.llm.license_templates import (
    PROPRIETARY,
    STANDARD_TEXTS,
    LICENSE_TITLES,
    build_standard_templates,
)
from roamledger.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows

FILE_SCHEMA = "repository string, path string, text string"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
    "Copyright 2020 Someone. All rights reserved.": PROPRIETARY,
    "She lost her driving license under a bridge.": None,
}


def as_comment(text):
    lines = ["Copyright 2021 A. Person. All rights reserved.", *textwrap.wrap(text, 72)]
    return "\n".join(f"# {line}" for line in lines)


def test_cosine_similarity_matches_dense_tf_idf(spark):
    def term_frequencies(text):
        words = re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)?", text.lower())
        return {
            term: 1 + math.log(n)
            for term, n in Counter([*words, *zip(words, words[1:])]).items()
        }

    templates = build_standard_templates(spark).collect()
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in templates for term in term_frequencies(text)
        }
    )

    def unit_vector(text):
        terms = term_frequencies(text).items()
        weights = {
            term: tf * math.log(1 + len(dict(templates)) / (doc_freq[term] or 1))
            for term, tf in terms
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = [(name, unit_vector(text)) for name, text in templates]
    texts = [*NOTICES, STANDARD_TEXTS["ISC"][:400]]
    notices = table(
        spark, [(text, text) for text in [*texts, "", "zzz"]], "key string, text string"
    )
    matches = match_templates(notices, build_standard_templates(spark)).collect()
    assert {row.key for row in matches} == set(texts)
    for row in matches:
        query = unit_vector(row.key)
        cosine, name = max(
            (sum(query.get(term, 0) * w for term, w in vector.items()), name)
            for name, vector in vectors
        )
        assert (row.license, row.cosine) == (name, pytest.approx(cosine))


def test_detects_headers_anywhere_in_text(spark):
    expected = {
        f"{generate_text(1)}\n{notice}\n{generate_text(2)}": name
        for notice, name in NOTICES.items()
    }
    expected |= {
        f"{as_comment(text)}\n\nimport os\n": name
        for name, text in STANDARD_TEXTS.items()
    }
    expected |= {
        f"{generate_text(3, 60_000)} Released under the MIT License.": "MIT",
        "": None,
        None: None,
    }
    rows = [("r", f"{i}.py", text) for i, text in enumerate(expected)]
    result = scan_licenses(table(spark, rows, FILE_SCHEMA), keep=("path",))
    assert_same_rows(
        result.select("path", "license"),
        [(path, expected[text]) for _, path, text in rows],
    )


def test_detects_every_template_as_only_notice_in_file(spark):
    templates = list(enumerate(build_standard_templates(spark).collect()))
    rows = [
        ("r", f"{i}.txt", f"{generate_text(1)}\n{text}\n{generate_text(2)}")
        for i, (_, text) in templates
    ]
    result = scan_licenses(table(spark, rows, FILE_SCHEMA), keep=("path",)).select(
        "path", "license", "origin"
    )
    assert_same_rows(
        result, [(f"{i}.txt", name, "header") for i, (name, _) in templates]
    )


def test_template_fragments_match_only_if_they_name_the_license(spark):
    expected = {
        "Mit.": None,
        "version = 2": None,
        "January 2004": None,
        "GPL v3": "GPL-3.0",
        "MIT License": "MIT",
    }
    rows = [
        ("r", line, f"{generate_text(1)}\n{line}\n{generate_text(2)}")
        for line in expected
    ] + [("other", "LICENSE", "MIT")]
    result = scan_licenses(table(spark, rows, FILE_SCHEMA), keep=("path",))
    assert_same_rows(
        result.select("path", "license"), [*expected.items(), ("LICENSE", "MIT")]
    )


def test_uses_custom_templates_and_threshold(spark):
    # Synthetic license text.
    license_text = "Jeder darf dieses Werk frei nutzen,\nsolange er den Urheber nennt."
    weak_match = "den er Werk darf nennt jeder"
    templates = table(spark, [("Frei", license_text)], "license string, text string")
    rows = [
        ("r", "whole", f"{generate_text(1)}\n{license_text}"),
        ("r", "faint", weak_match),
        ("r", "other", "code"),
    ]
    result = scan_licenses(
        table(spark, rows, FILE_SCHEMA),
        keep=("path",),
        templates=templates,
        min_cosine=0.2,
    )
    assert_same_rows(
        result.select("path", "license"),
        [("whole", "Frei"), ("faint", "Frei"), ("other", None)],
    )


def test_detects_header_next_to_long_body_with_legal_terms(spark):
    body = "\n".join(f"The distribution {generate_text(n, 8)}" for n in range(150))
    code = "\n".join(f"x{n} = {n}" for n in range(6))
    layouts = [
        "{header}\n{code}\n{body}",
        "{header}\n{body}",
        "{body}\n{header}\n{body}",
    ]
    expected = {
        layout.format(header=as_comment(text), code=code, body=body): name
        for name, text in STANDARD_TEXTS.items()
        for layout in layouts
    }
    expected |= {f"# Released under the GNU GPL\n# v3.\n{body}": "GPL-3.0", body: None}
    rows = [("r", f"{i}.py", text) for i, text in enumerate(expected)]
    rows.append(("other", "LICENSE", next(iter(expected))))
    result = scan_licenses(table(spark, rows, FILE_SCHEMA), keep=("path",))
    assert_same_rows(
        result.select("path", "license"),
        [(path, expected[text]) for _, path, text in rows],
    )


def test_long_license_file_uses_first_license_and_ignores_other_mentions(spark):
    # Synthetic license clauses.
    mention = "See the GNU Affero General Public License, version 3."
    clauses = "\n\n".join(
        f"{generate_text(n, 24)} This license permits {generate_text(-n, 12)} {mention}"
        for n in range(30)
    )
    bundle = "\n\n".join(
        ["Copyright Someone.", "All rights reserved.", STANDARD_TEXTS["ISC"], clauses]
    )
    expected = {f"{title}\n\n{clauses}": name for name, title in LICENSE_TITLES.items()}
    expected |= {
        f"{bundle}\n\n{STANDARD_TEXTS['BSD-3-Clause']}": "ISC",
        clauses: UNRECOGNISED,
    }
    rows = [(str(i), "LICENSE", text) for i, text in enumerate(expected)]
    result = scan_licenses(table(spark, rows, FILE_SCHEMA), keep=("repository",))
    assert_same_rows(
        result.select("repository", "license"),
        [(repo, expected[text]) for repo, _, text in rows],
    )


def test_files_inherit_license_from_nearest_directory_in_same_repository(spark):
    cases = [
        (("r", "LICENSE", STANDARD_TEXTS["MIT"]), ("MIT", "license_file", "LICENSE")),
        (
            ("r", "./a//COPYING.txt", STANDARD_TEXTS["GPL-2.0"]),
            ("GPL-2.0", "license_file", "./a//COPYING.txt"),
        ),
        (
            ("r", "a/LICENSE-ISC", "Licensed under the ISC License."),
            ("ISC", "license_file", "a/LICENSE-ISC"),
        ),
        (
            ("r", "own/licence.md", None),
            (UNRECOGNISED, "license_file", "own/licence.md"),
        ),
        (("r", "license.py", None), ("MIT", "inherited", "LICENSE")),
        (("r", "ab/x.py", ""), ("MIT", "inherited", "LICENSE")),
        *[(("r", "/a/b/c/x.py", "code"), ("GPL-2.0", "inherited", "./a//COPYING.txt"))]
        * 2,
        (
            ("r", "a/y.py", "Released under the MIT License."),
            ("MIT", "header", "a/y.py"),
        ),
        (("r", "own/x.py", "code"), (UNRECOGNISED, "inherited", "own/licence.md")),
        (("r", None, "code"), (None, "none", None)),
        (("other", "a/x.py", "code"), (None, "none", None)),
        ((None, "LICENSE", STANDARD_TEXTS["ISC"]), ("ISC", "license_file", "LICENSE")),
        ((None, "", "code"), ("ISC", "inherited", "LICENSE")),
    ]
    result = scan_licenses(
        table(spark, [row for row, _ in cases], FILE_SCHEMA),
        keep=("repository", "path", "license"),
    )
    assert_same_rows(
        result.drop("cosine"), [(*row[:2], *expected) for row, expected in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILE_SCHEMA), keep=("path",)).collect() == []
