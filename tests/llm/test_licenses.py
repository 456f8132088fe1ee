import math
import random
import re
import textwrap
from collections import Counter

import pytest

from pricegrove.llm.license_templates import FULL_TEXTS, PROPRIETARY, TEMPLATES
from pricegrove.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    generate_text,
    table,
    texts_by_id,
)

FILE_SCHEMA = "doc_id long, path string, text string"

BSD_LICENSE_TEXT = """\
Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""


def get_license_template(spdx_id):
    return max(
        (
            text
            for template_id, text in TEMPLATES
            if template_id == spdx_id and text != FULL_TEXTS.get(spdx_id)
        ),
        key=len,
    )


def test_detects_notices_anywhere_in_a_file(spark):
    # The copyright holder is fictional.
    def build_header(spdx_id):
        notice = f"Copyright 2020 Example Ltd.\nAll rights reserved.\n{textwrap.fill(get_license_template(spdx_id))}"
        return textwrap.indent(notice, "# ")

    notices = [(spdx_id, build_header(spdx_id)) for spdx_id in dict(TEMPLATES)] + [
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("MIT", "Released under the MIT Licence."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("LGPL-2.1", "// SPDX-License-Identifier: LGPL-2.1"),
        (PROPRIETARY, "All rights reserved."),
        (None, "She lost her driving license under the bridge on Tuesday."),
    ]
    rows = [
        (i, f"{i}.c", f"{generate_text(i, 3000)}\n{text}\n\nint x;")
        for i, (_, text) in enumerate(notices)
    ]
    assert collect_by_id(
        scan_licenses(table(spark, rows, FILE_SCHEMA)), "license"
    ) == dict(enumerate(spdx_id for spdx_id, _ in notices))


def test_files_inherit_from_nearest_licensed_ancestor(spark):
    files = [
        ("r/LICENSE", get_license_template("MIT"), ("MIT", "license_file", 0)),
        (
            "r/vendor/COPYING.txt",
            get_license_template("GPL-2.0"),
            ("GPL-2.0", "license_file", 1),
        ),
        (
            "r/vendor/LICENSE",
            get_license_template("GPL-2.0"),
            ("GPL-2.0", "license_file", 2),
        ),
        ("r/a/b/c.py", "pass", ("MIT", "inherited", 0)),
        ("/r//vendor/x/y.c", None, ("GPL-2.0", "inherited", 1)),
        ("r/vendor2/y.c", "", ("MIT", "inherited", 0)),
        ("r/vendor/z.c", get_license_template("ISC"), ("ISC", "notice", 6)),
        ("r/a/LICENSE", "Ask us.", ("MIT", "inherited", 0)),
        ("other/a.py", "pass", (None, "none", None)),
        (None, "pass", (None, "none", None)),
        ("", get_license_template("ISC"), ("ISC", "notice", 10)),
    ]
    licenses_df = scan_licenses(
        table(
            spark,
            [(i, path, text) for i, (path, text, _) in enumerate(files)],
            FILE_SCHEMA,
        )
    )
    assert collect_by_id(licenses_df, "license", "origin", "declared_in") == dict(
        enumerate(expected for *_, expected in files)
    )


def test_similarity_equals_tf_idf_cosine(spark):
    templates = [("A", "alpha license beta beta"), ("B", "gamma license")]
    notice = "license beta beta delta"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter(words + list(map(" ".join, zip(words, words[1:]))))

    def vectorize(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates) or 1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * math.log(1 + 2 / doc_freq[term])
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    licenses_df = scan_licenses(
        table(spark, [(1, "f", notice)], FILE_SCHEMA), templates
    )
    assert collect_by_id(licenses_df, "license", "similarity") == {
        1: ("A", pytest.approx(cosine))
    }


def test_detects_notices_without_legal_keywords(spark):
    notices = {
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
    }
    rows = [
        (i, f"r/{i}.txt", f"{generate_text(i, 200)}\n{text}\n{generate_text(9, 200)}")
        for i, text in enumerate(notices)
    ]
    licenses_df = scan_licenses(
        table(
            spark, [*rows, (-1, "r/LICENSE", get_license_template("MIT"))], FILE_SCHEMA
        )
    )
    assert collect_by_id(licenses_df, "license") == {
        -1: "MIT",
        **dict(enumerate(notices.values())),
    }


def test_german_word_mit_does_not_match_mit_license(spark):
    expected_by_text = {
        "Mit.": None,
        "mit mit": None,
        "MIT": "MIT",
        "licensed under the mit licence": "MIT",
    }
    licenses_df = scan_licenses(
        table(
            spark,
            [(i, "f", text) for i, text in enumerate(expected_by_text)],
            FILE_SCHEMA,
        )
    )
    assert collect_by_id(licenses_df, "license") == dict(
        enumerate(expected_by_text.values())
    )


def test_partial_match_never_outranks_full_header(spark):
    code = "\n".join(generate_text(i, 8) for i in range(200))
    headers = [
        BSD_LICENSE_TEXT,
        textwrap.indent(BSD_LICENSE_TEXT, "# ", lambda line: True),
        f"/*\n{BSD_LICENSE_TEXT}*/\n",
    ]
    rows = [(i, "f.c", header + code) for i, header in enumerate(headers)]
    rows += [
        (3, "r/LICENSE", BSD_LICENSE_TEXT),
        (4, "r/f.c", code),
        (5, "f.c", f"{code}\n{BSD_LICENSE_TEXT}".replace("\n", "\r\n")),
    ]
    bsd_2_clause_text = re.sub(
        r"(?s)3\. Neither.*?permission\.\n", "", BSD_LICENSE_TEXT
    )
    licenses_df = scan_licenses(
        table(spark, [*rows, (6, "f.c", bsd_2_clause_text + code)], FILE_SCHEMA)
    )
    assert collect_by_id(licenses_df, "license") == dict.fromkeys(
        range(6), "BSD-3-Clause"
    ) | {6: "BSD-2-Clause"}


def test_full_license_texts_are_matched_and_inherited(spark):
    rows, expected = [], {}
    for spdx_id, text in FULL_TEXTS.items():
        assert len(text) > 5000
        # The copyright holder is fictional.
        text = f"Copyright 2020 Example Ltd.\nAll rights reserved.\n\n{textwrap.fill(text)}"
        for path, content, origin in [
            ("LICENSE", text, "license_file"),
            ("src/a.py", "pass", "inherited"),
            ("src/b.py", textwrap.indent(text, "# ") + "\npass", "notice"),
        ]:
            expected[len(rows)] = (spdx_id, origin, pytest.approx(1, abs=0.02))
            rows.append((len(rows), f"{spdx_id}/{path}", content))
    assert (
        collect_by_id(
            scan_licenses(table(spark, rows, FILE_SCHEMA)),
            "license",
            "origin",
            "similarity",
        )
        == expected
    )


def test_matches_every_text_that_meets_similarity_threshold(spark):
    # The templates and texts are synthetic.
    templates = [("A", "alpha alpha alpha beta"), ("B", "gamma beta")]
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("alpha alpha beta gamma u v w x y".split(), k=1 + i % 12))
        for i in range(600)
    ]

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates) or 1
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * math.log(1 + 2 / doc_freq[term])
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def max_similarity(text):
        return max(
            sum(
                x * vectorize(template).get(term, 0)
                for term, x in vectorize(text).items()
            )
            for _, template in templates
        )

    licenses_df = scan_licenses(
        table(spark, [(i, "f", text) for i, text in enumerate(texts)], FILE_SCHEMA),
        templates,
    )
    expected = {
        i: max_similarity(text)
        for i, text in enumerate(texts)
        if round(max_similarity(text), 9) >= 0.5
    }
    assert collect_by_id(
        licenses_df.where("origin = 'notice'"), "similarity"
    ) == pytest.approx(expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_edge_case_rows_inherit_root_license_without_broadcast_joins(spark):
    rows = [(doc_id, "d/" * 50 + "f", text) for doc_id, text in EDGE_CASE_ROWS] + [
        (0, "LICENSE", get_license_template("MIT"))
    ]
    actual = collect_by_id(scan_licenses(table(spark, rows, FILE_SCHEMA)), "license")
    assert actual == dict.fromkeys([0, *texts_by_id(EDGE_CASE_ROWS)], "MIT")


def test_empty_table(spark):
    assert scan_licenses(table(spark, [], FILE_SCHEMA)).collect() == []
