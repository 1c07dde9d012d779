"""Tests for license scanning on a small synthetic file tree with fictional copyright holders."""

import math
from collections import Counter

import pytest

from alsoliked.llm.license_templates import ALL_RIGHTS_RESERVED, built_in_templates
from alsoliked.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.corpora import random_text
from tests.support import executed_plan, make_df, collect_as_dict, collect_sorted

FILE_SCHEMA = (
    "doc_id bigint, path string, text string, folder string, license string, row int"
)
LICENSE_TEMPLATES = dict(built_in_templates())
BSD_FILE = "Copyright (c) 2020 Example\nAll rights reserved.\n\n" + LICENSE_TEMPLATES[
    "BSD-3-Clause"
].replace(". ", ".\n\n* ")
APACHE_HEADER = """\
# Copyright 2021 Example
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
#
import os
"""

# (path, text, expected license, expected origin, expected license_path)
FILE_TREE = [
    ("app/LICENSE", LICENSE_TEMPLATES["MIT"], "MIT", "license_file", "app/LICENSE"),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("/app//./a/b/c.py", None, "MIT", "inherited", "app/LICENSE"),
    ("app/license.py", "", "MIT", "inherited", "app/LICENSE"),
    (
        "app/talk.txt",
        "My driving license expired in June.",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    ("app/own.py", APACHE_HEADER, "Apache-2.0", "notice", "app/own.py"),
    (
        "app/lib/COPYING.txt",
        BSD_FILE,
        "BSD-3-Clause",
        "license_file",
        "app/lib/COPYING.txt",
    ),
    ("app/lib/x/y.c", "int y;", "BSD-3-Clause", "inherited", "app/lib/COPYING.txt"),
    ("app/library/z.c", "int z;", "MIT", "inherited", "app/LICENSE"),
    (
        "app/odd/LICENCE",
        "Ask us first.",
        UNRECOGNIZED,
        "license_file",
        "app/odd/LICENCE",
    ),
    ("app/odd/w.c", "int w;", UNRECOGNIZED, "inherited", "app/odd/LICENCE"),
    (
        "tag.c",
        "// SPDX-License-Identifier: LGPL-2.1\nint t;",
        "LGPL-2.1",
        "notice",
        "tag.c",
    ),
    (
        "far",
        f"{random_text(0, 30_000)}\nReleased under the GPLv2.\nend",
        "GPL-2.0",
        "notice",
        "far",
    ),
    ("mine.txt", "All rights reserved.", ALL_RIGHTS_RESERVED, "notice", "mine.txt"),
    (
        "both",
        "All rights reserved.\nLicensed under CC BY 4.0",
        "CC-BY-4.0",
        "notice",
        "both",
    ),
    ("new.txt", "Released under the Made-Up Moon License.", None, "none", None),
    ("", "text", None, "none", None),
    (None, "text", None, "none", None),
    (None, "The MIT Licence", "MIT", "notice", None),
]


def make_files_df(spark, rows):
    return make_df(spark, [(*row, "extra", "extra", 0) for row in rows], FILE_SCHEMA)


def test_detects_notices_license_files_and_inherited_licenses(spark):
    cases = [*enumerate(FILE_TREE), (1, FILE_TREE[1]), (None, FILE_TREE[5])]
    scan_df = scan_licenses(
        make_files_df(spark, [(n, *entry[:2]) for n, entry in cases])
    )
    actual = collect_sorted(scan_df, "doc_id", "license", "origin", "license_path")
    assert Counter(actual) == Counter((n, *entry[2:]) for n, entry in cases)
    multi_license_df = scan_df.where("path = 'both'")
    assert collect_sorted(multi_license_df, "licenses") == [
        (["CC-BY-4.0", ALL_RIGHTS_RESERVED],)
    ]
    assert "Python" not in executed_plan(multi_license_df)


def test_identifies_every_built_in_notice(spark):
    notices = [pair for pair in built_in_templates() if "licen" in pair[1].lower()]
    scan_df = scan_licenses(
        make_files_df(spark, [(n, None, text) for n, (_, text) in enumerate(notices)])
    )
    assert collect_as_dict(scan_df, "doc_id", "license") == {
        n: key for n, (key, _) in enumerate(notices)
    }


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"Red": "red license red terms", "Blue": "blue license"}
    text = "red license red wine"

    def count_ngrams(document):
        words = document.split()
        return Counter([*words, *zip(words, words[1:], strict=False)])

    def vectorize(document):
        doc_freq = Counter(
            term for template in templates.values() for term in count_ngrams(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_ngrams(document).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = vectorize(text)
    template_vector = vectorize(templates["Red"])
    cosine = sum(
        text_vector[term] * template_vector.get(term, 0) for term in text_vector
    )
    scan_df = scan_licenses(
        make_files_df(spark, [(1, "a", text)]), list(templates.items()), 0.1
    )
    assert collect_sorted(scan_df, "license", "similarity") == [
        ("Red", pytest.approx(cosine, abs=1e-6))
    ]
