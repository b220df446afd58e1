import math
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from textwrap import fill

import numpy as np
import pyarrow as pa
import pytest

from docktally.llm import license_matching
from docktally.llm.license_matching import TemplateIndex
from docktally.llm.license_templates import (
    RIGHTS_RESERVED,
    TEMPLATES,
    UNKNOWN,
    load_templates,
)
from docktally.llm.licenses import scan_licenses
from tests.llm.corpora import generate_prose

LONGEST_TEMPLATES = {
    name: text
    for name, text, *_ in sorted(TEMPLATES, key=lambda template: len(template.text))
}
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def format_as_comment(text: str) -> str:
    return fill(text, 60, initial_indent="# ", subsequent_indent="# ")


# Synthetic repository files: repo, path and text, followed by the expected license, origin and evidence_id.
FILES = [
    (
        "a",
        "LICENSE",
        f"Copyright 2025 Example\n\n{fill(LONGEST_TEMPLATES['MIT'])}",
        "MIT",
        "license_file",
        0,
    ),
    ("a", "src/main.py", generate_prose(1, 80), "MIT", "inherited", 0),
    (
        "a",
        "./src//vendor/COPYING.txt",
        LONGEST_TEMPLATES["BSD-3-Clause"],
        "BSD-3-Clause",
        "license_file",
        2,
    ),
    ("a", "src/vendor/deep/er/lib.py", None, "BSD-3-Clause", "inherited", 2),
    ("a", "src/vendored/lib.py", "", "MIT", "inherited", 0),
    (
        "a",
        "src/vendor/own.py",
        f"# All rights reserved.\n#\n{format_as_comment(LONGEST_TEMPLATES['GPL-2.0'])}\n\n{generate_prose(2, 80)}",
        "GPL-2.0",
        "notice",
        5,
    ),
    ("a", "docs/LICENSE.md", generate_prose(3, 80), UNKNOWN, "license_file", 6),
    (
        "a",
        "docs/end.txt",
        f"{generate_prose(4, 9000)}\nLicenced under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        7,
    ),
    (
        "a",
        "docs/next.txt",
        "They lost their driving licence, and need permission to park.",
        UNKNOWN,
        "inherited",
        6,
    ),
    (
        "b",
        "src/license.py",
        "// SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        "notice",
        9,
    ),
    ("b", "src/main.py", generate_prose(5, 80), None, "none", None),
    (
        "b",
        "page.html",
        "(c) Example. All rights reserved.",
        RIGHTS_RESERVED,
        "notice",
        11,
    ),
    ("c", "LICENSE-MIT", LONGEST_TEMPLATES["MIT"], "MIT", "license_file", 12),
    ("c", "LICENSE-ISC", LONGEST_TEMPLATES["ISC"], "ISC", "license_file", 13),
    ("c", "either.rs", generate_prose(6, 80), "ISC", "inherited", 13),
    (
        None,
        "LICENSE",
        LONGEST_TEMPLATES["BSD-2-Clause"],
        "BSD-2-Clause",
        "license_file",
        15,
    ),
    (None, "stray.py", generate_prose(7, 80), None, "none", None),
    ("a", None, generate_prose(8, 80), None, "none", None),
    (
        "a",
        "src/vendor/reserved.go",
        "// All rights reserved.\n// Use of this source code is governed by a BSD-style license.",
        "BSD-3-Clause",
        "inherited",
        2,
    ),
    ("a", "empty/LICENSE", None, UNKNOWN, "license_file", 19),
    (
        "a",
        "src/closed.c",
        "// SPDX-License-Identifier: Proprietary",
        UNKNOWN,
        "notice",
        20,
    ),
]


@pytest.fixture(scope="module")
def templates():
    return TemplateIndex()


def match_license_name(
    templates: TemplateIndex, text: str, is_license_file: bool = False
) -> str | None:
    (match,) = templates.licenses(pa.array([text]), np.array([is_license_file]))
    return match and match.license


def test_file_uses_own_notice_or_inherits_nearest_ancestor_license(spark, templates):
    rows = [(doc_id, *file[:3]) for doc_id, file in enumerate(FILES)]
    files_df = spark.createDataFrame(
        rows, "doc_id long, repo string, path string, text string"
    )
    actual_df = (
        scan_licenses(files_df, templates)
        .orderBy("doc_id")
        .select("license", "origin", "evidence_id")
    )
    assert actual_df.collect() == [file[3:] for file in FILES]


@pytest.mark.parametrize(
    ("notice", "license"),
    [
        ("SPDX-License-Identifier: Proprietary", UNKNOWN),
        (
            "SPDX-License-Identifier: Proprietary\n\nParts are licensed under the MIT License.",
            UNKNOWN,
        ),
        (
            "SPDX-License-Identifier: MIT AND LicenseRef-Example-Internal-Use-Only-1.0",
            UNKNOWN,
        ),
        ("SPDX-License-Identifier: CDDL-1.0", UNKNOWN),
        ("SPDX-License-Identifier: SSPL-1.0", "SSPL-1.0"),
        ("SPDX-License-Identifier: BUSL-1.1", "BUSL-1.1"),
        ("SPDX-License-Identifier: EPL-2.0", "EPL-2.0"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        ("Licensed under the Elastic License 2.0", "Elastic-2.0"),
        ("Licensed under the Example License 2.0", UNKNOWN),
        ("Licensed under the Apache License, Version 1.1", UNKNOWN),
        ("Licensed under CC BY-NC 3.0", UNKNOWN),
        ("Unauthorized copying of this file is prohibited.", "LicenseRef-Proprietary"),
        ("Proprietary and confidential.", "LicenseRef-Proprietary"),
        ("Kaffee mit Milch", None),
    ],
)
def test_notice_resolves_to_exact_license_or_unknown(templates, notice, license):
    assert (
        match_license_name(
            templates, f"{generate_prose(1, 50)}\n{notice}\n{generate_prose(2, 50)}"
        )
        == license
    )


def test_license_file_ignores_bundled_third_party_license(templates):
    bundled = f"{generate_prose(1, 200)}\n\nIt includes a library.\n\nMIT License\n\n{LONGEST_TEMPLATES['MIT']}"
    assert (
        match_license_name(
            templates, f"Example End User License Agreement\n\n{bundled}", True
        )
        == UNKNOWN
    )
    assert (
        match_license_name(
            templates, f"Mozilla Public License\nVersion 1.1\n\n{bundled}", True
        )
        == "MPL-1.1"
    )


@pytest.mark.parametrize(
    ("name", "license"),
    [
        *(
            (name, name)
            for name in (
                "Apache-2.0",
                "CC0-1.0",
                "GFDL-1.3",
                "LGPL-2.1",
                "MPL-1.1",
                "MPL-2.0",
            )
        ),
        *((name, f"{name}.0") for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")),
        ("BSD", "BSD-3-Clause"),
        ("Artistic", UNKNOWN),
        ("GFDL-1.2", UNKNOWN),
    ],
)
def test_full_text_resolves_to_exact_license_or_unknown(templates, name, license):
    if not (SYSTEM_LICENSES / name).exists():
        pytest.skip("this system keeps no copy of the licence")
    assert (
        match_license_name(templates, (SYSTEM_LICENSES / name).read_text(), True)
        == license
    )


def test_custom_template_matches_regardless_of_vocabulary_and_position(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(license_matching, "SLICE_BYTES", 50)
    (tmp_path / "House-Rules.txt").write_text(generate_prose(9, 20))
    custom_index = TemplateIndex([*TEMPLATES, *load_templates(str(tmp_path))])
    text = f"{generate_prose(1, 300)}\n\n{format_as_comment(generate_prose(9, 20))}\n\n{generate_prose(2, 300)}"
    assert custom_index.licenses(pa.array(["", text]), np.zeros(2, bool)) == [
        None,
        ("House-Rules", 1),
    ]


def test_inheritance_matches_reference_on_random_directory_trees(spark, templates):
    rng = random.Random(2)
    license_texts = {
        "MIT": LONGEST_TEMPLATES["MIT"],
        "ISC": LONGEST_TEMPLATES["ISC"],
        UNKNOWN: "Ask us first.",
    }
    folders = {
        (rng.choice("xyz"), *rng.choices("ab", k=rng.randrange(6))) for _ in range(200)
    }
    license_by_folder = {
        folder: rng.choice(list(license_texts))
        for folder in sorted(folders)
        if rng.random() < 0.25
    }
    files = [(folder, "main.c", "") for folder in folders]
    files += [
        (folder, "LICENSE", license_texts[license])
        for folder, license in license_by_folder.items()
    ]
    rows = [
        (n, repo, "/".join([*segments, name]), text)
        for n, ((repo, *segments), name, text) in enumerate(files)
    ]

    def find_nearest_license(folder: tuple) -> str | None:
        return (
            license_by_folder.get(folder) or find_nearest_license(folder[:-1])
            if folder
            else None
        )

    actual_df = scan_licenses(
        spark.createDataFrame(
            rows, "doc_id long, repo string, path string, text string"
        )
    )
    assert [row.license for row in sorted(actual_df.collect())] == [
        find_nearest_license(folder) for folder, _, _ in files
    ]


def test_cosine_similarities_match_reference_tfidf(templates):
    def count_terms(text: str) -> Counter:
        words = [
            word.removesuffix(".0")
            for word in re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())
        ]
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term for template in TEMPLATES for term in count_terms(template.text)
    )

    def idf(term) -> float:
        return 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq.get(term, 1)))

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(count)) * idf(term)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    passage = "This work, the whole work, is licensed under the GNU General Public License, version 3."
    passage_vector = vectorize(passage)
    actual = templates.cosines(passage)
    expected = [
        sum(
            weight * passage_vector.get(term, 0)
            for term, weight in vectorize(t.text).items()
        )
        for t in TEMPLATES
    ]
    assert actual == pytest.approx(expected, abs=1e-6)
    assert TEMPLATES[actual.argmax()].license == "GPL-3.0"


def test_only_earlier_unknown_grant_overrides_known_grant_in_license_file():
    known_grant = (
        "This work is licensed under the GNU General Public License, version 3."
    )
    texts = [
        f"Copyright 2025 Example\n{known_grant}",
        f"Licensed under the Example Shop License\n\n{known_grant}",
    ]
    matches = TemplateIndex().licenses(pa.array(texts), np.array([True, True]))
    assert [match.license for match in matches] == ["GPL-3.0", UNKNOWN]
