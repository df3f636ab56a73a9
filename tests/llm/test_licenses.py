"""Test license matching and inheritance on synthetic repositories and files."""

import random
import textwrap
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.llm.licenses import TemplateIndex, scan_licenses, with_detected_license
from holdfast.llm.queries import read_corpus_table
from tests.llm.corpus import sort_nulls_first, generate_text
from tests.support.compare import collect_tuples

FILES_SCHEMA = "doc_id bigint, path string, text string"
LICENSE_NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
TEMPLATE_INDEX = TemplateIndex()


def _detect_license(text):
    return TEMPLATE_INDEX.best_match(text.encode(), 0.7)[0]


def test_sparse_cosine_similarity_matches_dense():
    texts = ["a b c a b", "b c d", "d e", "x a b a b d"]
    counts = [
        Counter([*words, *zip(words, words[1:])]) for words in map(str.split, texts)
    ]
    matrix = np.array(
        [
            [term_counts[term] for term in sum(counts, Counter())]
            for term_counts in counts
        ]
    )
    vectors = np.sqrt(matrix) * (
        1 + np.log(3 / np.maximum((matrix[:3] > 0).sum(axis=0), 1))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = TemplateIndex(list(zip("ABC", texts)))
    words = texts[3].encode().split()
    np.testing.assert_allclose(index.cosines(words), vectors[:3] @ vectors[3])
    assert index.cosine_limit(words) >= index.cosines(words[1:3]).max()


def test_detects_every_template_in_wrapped_comment():
    for identifier, text in TEMPLATES:
        header = textwrap.indent(
            f"Copyright 2020 Someone\nAll rights reserved.\n\n{textwrap.fill(text, 60)}",
            " * ",
        )
        assert (
            _detect_license(f"/*\n{header}\n */\nint main() {{ return 0; }}")
            == identifier
        ), text


@pytest.mark.parametrize(
    "line", ["Copyright 2020 Acme Inc. {}", "{1} {0} {1}"], ids=["holder", "prose"]
)
def test_detects_every_template_inline_with_other_text(line):
    surrounding_text = " ".join(generate_text(4, 150).replace(".", "").split())
    for identifier, text in TEMPLATES:
        assert TEMPLATE_INDEX.best_match(
            line.format(text, surrounding_text).encode(), 0.7
        ) == (identifier, 1.0), text


def test_detects_reworded_inline_notices_and_ignores_incidental_mentions():
    assert (
        _detect_license(
            "Widget 4 by Acme Inc is available under the MIT license from our home page"
        )
        == "MIT"
    )
    assert (
        _detect_license(
            "Copyright 2020 Acme Inc. All rights reserved. The MIT License. Ask Jo for help."
        )
        == "MIT"
    )
    assert (
        _detect_license(
            "Our lawyers compared the MIT License with several others last spring"
        )
        is None
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("This code is released under the MIT license", "MIT"),
        (
            f"{generate_text(1, 30_000)}\n{LICENSE_NOTICES['GPL-3.0'].upper()}\n{generate_text(2, 100)}",
            "GPL-3.0",
        ),
        ("She studied at\nthe MIT\nand lost her driving license under the bed.", None),
        (generate_text(3, 500), None),
    ],
    ids=["reworded", "deep in a long text", "stray words", "no notice"],
)
def test_detects_notices_at_any_position_without_false_positives(text, expected):
    assert _detect_license(text) == expected


def test_detects_every_injected_notice_in_realistic_documents(spark, medium_dir):
    for row in with_detected_license(read_corpus_table(spark, medium_dir)).collect():
        assert row.stated_license == next(
            (name for name, notice in LICENSE_NOTICES.items() if notice in row.text),
            None,
        )


def test_files_inherit_license_from_nearest_ancestor_folder(table, as_if_large):
    rng = random.Random(0)
    folders = [
        "/".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(200)
    ] + ["a/b"] * 200
    license_by_folder = {
        folder: rng.choice(list(LICENSE_NOTICES))
        for folder in rng.sample(folders, 25)
        if folder != "c"
    }

    def find_nearest_license(folder):
        return license_by_folder.get(folder) or (
            find_nearest_license(folder.rpartition("/")[0]) if folder else None
        )

    files = [(n, f"{folder}/{n}.txt", "text") for n, folder in enumerate(folders)]
    license_files = [
        (-1, f"{folder}/LICENSE", LICENSE_NOTICES[name])
        for folder, name in license_by_folder.items()
    ]
    scanned_df = scan_licenses(table(FILES_SCHEMA, *files, *license_files)).filter(
        "doc_id >= 0"
    )
    assert collect_tuples(scanned_df.select("doc_id", "license")) == [
        (n, find_nearest_license(folder)) for n, folder in enumerate(folders)
    ]


def test_scan_handles_edge_case_files(table):
    mit = ("MIT", "r/LICENSE.md")
    apache = ("Apache-2.0", "r/dual/LICENSE-APACHE")
    cases = [
        ((1, mit[1], LICENSE_NOTICES["MIT"]), ("license_file", *mit)),
        ((2, "/r//./src/a.c", None), ("inherited", *mit)),
        ((2, "/r//./src/a.c", None), ("inherited", *mit)),
        (
            (None, "r/src/license_check.py", LICENSE_NOTICES["GPL-3.0"]),
            ("header", "GPL-3.0", "r/src/license_check.py"),
        ),
        ((4, "r/src/COPYING", "Ask us first."), ("inherited", *mit)),
        (
            (5, "r/dual/LICENSE-MIT", LICENSE_NOTICES["MIT"]),
            ("license_file", "MIT", "r/dual/LICENSE-MIT"),
        ),
        ((6, apache[1], LICENSE_NOTICES["Apache-2.0"]), ("license_file", *apache)),
        ((7, "r/dual/b.c", ""), ("inherited", *apache)),
        ((8, "r2/c.c", "code"), (None, None, None)),
        ((9, None, LICENSE_NOTICES["MIT"]), ("header", "MIT", None)),
        ((10, "", "code"), (None, None, None)),
    ]
    files = table(FILES_SCHEMA, *[file for file, _ in cases]).selectExpr(
        "*", "'mine' AS license", "0 AS folder"
    )
    scanned_df = scan_licenses(files).select(
        "doc_id", "origin", "license", "license_path"
    )
    assert collect_tuples(scanned_df) == sort_nulls_first(
        (file[0], *expected) for file, expected in cases
    )


def test_handles_empty_input_and_empty_template_index(table):
    assert scan_licenses(table(FILES_SCHEMA)).isEmpty()
    assert TemplateIndex([]).best_match(b"All rights reserved.", 0.7) == (None, None)
