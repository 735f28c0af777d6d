import random
import re
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from flowsieve.llm import licenses, queries
from flowsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from flowsieve.llm.licenses import scan_licenses
from flowsieve.llm.patience import align, lcs_length, longest_increasing_subsequence
from tests.llm import by_definition
from tests.llm.corpora import sort_rows, given, edge_case_docs, generate_text, table

MIT = TEMPLATES[0].text
CLAUSE = """Neither we nor the firm whose name is on top of all the pages, as copyright or trademark
holder, may ever be said or used by you to endorse or promote products or services from this inn."""
SCANNER = licenses._Scanner(TEMPLATES, 0.8, 40)
STANDALONE_TEMPLATES = [template for template in TEMPLATES if not template.is_sequel]
# All license grant paragraphs, plus a sample of the one-line notices.
SAMPLED_TEMPLATES = [
    t for n, t in enumerate(STANDALONE_TEMPLATES) if len(t.text) > 120 or n % 110 == 0
]
# License files shipped with Debian. The last three have no template, but one has an "all rights reserved" notice.
STANDARD_TEXTS = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")},
    **{name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
    "GPL-1": None,
    "GFDL-1.3": None,
    "MPL-1.1": "All-Rights-Reserved",
}


def notices(spark, texts, *args, **options):
    rows = sorted(
        scan_licenses(table(spark, enumerate(texts), 1), *args, **options).collect()
    )
    return [[(n.license, round(n.coverage, 2)) for n in row.notices] for row in rows]


def test_aligns_repeated_words_between_anchors():
    text = "x the A y the z B q the w C r".split()
    template = "the A the B the C".split()
    assert align(text, template) == [(1, 0), (2, 1), (4, 2), (6, 3), (8, 4), (10, 5)]
    assert align("x D A B C y".split(), "A B C D".split()) == [(2, 0), (3, 1), (4, 2)]


@settings(deadline=None, database=None)
@for_all(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    matches = align(text, template)
    assert all(text[a] == template[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(align(text, text)) == len(text)


@settings(deadline=None, database=None)
@for_all(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@for_all(st.text("abcd", max_size=9), st.text("abcd", max_size=9))
def test_lcs_length_is_exact_and_bounds_alignment_length(text, template):
    text_subseqs, template_subseqs = (
        {c for n in range(10) for c in combinations(s, n)} for s in (text, template)
    )
    expected_length = max(map(len, text_subseqs & template_subseqs))
    assert len(align(text, template)) <= lcs_length(text, template) == expected_length


def corrupt_notice(rng: random.Random, text: str) -> str:
    """Corrupt a notice by randomly deleting, replacing and inserting words."""
    words = text.split()
    corruption_rate = rng.random() / 4
    parts = []
    for word in words:
        replacement = " ".join(rng.choices(words, k=rng.randrange(3)))
        parts.append(replacement if rng.random() < corruption_rate else word)
        if rng.random() < 0.02:
            parts.append(generate_text(rng.randrange(99), rng.choice([3, 70, 400])))
    return " ".join(parts)


@settings(deadline=None, database=None, max_examples=150)
@for_all(st.integers(0, 2**32), st.integers(1, 4))
def test_scanner_matches_unoptimized_reference(seed, n_notices):
    rng = random.Random(seed)
    text = " ".join(
        corrupt_notice(rng, t.text)
        for t in rng.choices(rng.sample(SAMPLED_TEMPLATES, 3), k=n_notices)
    )
    (detected,) = (
        licenses._Scanner(SAMPLED_TEMPLATES, 0.8, 40)
        .notices(pa.array([text]))
        .to_pylist()
    )
    rows = [(n["license"], n["coverage"], n["start"], n["end"]) for n in detected]
    assert rows == by_definition.find_license_notices(text, SAMPLED_TEMPLATES)


@settings(deadline=None, database=None, max_examples=150)
@for_all(st.integers(0, 2**32))
def test_scanner_detects_every_notice_found_by_full_text_alignment(seed):
    text = f"{generate_text(1, 50)} {corrupt_notice(random.Random(seed), MIT)} {generate_text(2, 50)}"
    template = by_definition.plain_words(MIT)
    words = [word for word in by_definition.plain_words(text) if word in template]
    coverage = len(align(words, template)) / len(template)
    (detected,) = SCANNER.notices(pa.array([text])).to_pylist()
    assert coverage < 0.8 or detected[0]["coverage"] >= coverage


def test_insertions_of_any_length_do_not_reduce_coverage(spark):
    words = MIT.split()
    filler = "the rights to the software and all of the copies in this " * 90
    texts = [
        " ".join([*words[:45], generate_text(1, n), *words[45:]])
        for n in (70, 1000, 500_000)
    ]
    texts += [" ".join([filler, *words[:45], filler, *words[45:], filler])]
    texts += [" <span class=word> ".join(words)]
    assert notices(spark, texts) == [[("MIT", 1.0)]] * 5


def test_ignores_scrambled_license_words_and_detects_each_repeated_notice():
    scrambled = " ".join(random.Random(0).choices(MIT.split(), k=20_000))
    detected = SCANNER.notices(pa.array([scrambled, f"{MIT} " * 3000])).to_pylist()
    assert list(map(len, detected)) == [0, 3000]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Licensed under the GNU Lesser General Public License, version 2.1",
            ["LGPL-2.1"],
        ),
        ("Licensed under the GNU General Public License, version 2.1", []),
        ("Licensed under the GNU General Public License, version 2.0", ["GPL-2.0"]),
        ("Licensed under the Apache License, Version 1.2", []),
        ("SPDX-License-Identifier: GPL-3.0-only", ["GPL-3.0"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND ISC",
            ["GPL-2.0", "MIT", "ISC"],
        ),
        (
            "under either the MIT License or the Apache License, Version 2.0",
            ["MIT", "Apache-2.0"],
        ),
        ("It is distributed under GPLv3.", ["GPL-3.0"]),
        (
            "available under the Creative Commons Attribution-ShareAlike 4.0",
            ["CC-BY-SA-4.0"],
        ),
        ("We looked under every stone, and read about the MIT License.", []),
        ("All of us have rights, and some have reserved a table.", []),
        ("Licensed under the GNU GPL, version 2 or later", ["GPL-2.0"]),
        ("Licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        # The extra clause and the copyright holders are fictional.
        (f"{TEMPLATES[2].text} {CLAUSE}", ["BSD-2-Clause"]),
        (f"(c) Ann. All rights reserved. (c) Bo. All rights reserved. {MIT}", ["MIT"]),
        (
            f"All rights reserved. {generate_text(1, 41)} {MIT}",
            ["All-Rights-Reserved", "MIT"],
        ),
    ],
    ids=lambda value: str(value)[:60],
)
def test_license_names_versions_and_copyright_lines(text, expected):
    assert [
        n["license"] for n in SCANNER.notices(pa.array([text]))[0].as_py()
    ] == expected


@pytest.mark.parametrize("name", STANDARD_TEXTS)
def test_standard_text_matches_only_its_own_license(name):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("this system does not carry the text")
    (detected,) = SCANNER.notices(pa.array([path.read_text()])).to_pylist()
    assert {notice["license"] for notice in detected} == {STANDARD_TEXTS[name]} - {None}


def test_each_standalone_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(n, 40)}\n{t.text}\n{generate_text(n + 1, 40)}"
        for n, t in enumerate(STANDALONE_TEMPLATES)
    ]
    assert notices(spark, texts) == [
        [(template.license, 1.0)] for template in STANDALONE_TEMPLATES
    ]


def test_continuation_templates_match_only_after_license_grant():
    continuations = [template for template in TEMPLATES if template.is_sequel]
    texts = [
        f"This {t.text} is released under the ISC License {t.text}."
        for t in continuations
    ]
    detected = [
        [n["license"] for n in doc_notices]
        for doc_notices in SCANNER.notices(pa.array(texts)).to_pylist()
    ]
    assert detected == [["ISC", template.license] for template in continuations]


def test_reworded_repeated_and_partial_notices(spark):
    # The notices are intentionally modified.
    words = MIT.split()
    reworded = " ".join("blah" if n % 12 == 5 else word for n, word in enumerate(words))
    cases = {
        "\n# ".join(MIT.upper().split("\n")): [("MIT", 1.0)],
        reworded: [
            ("MIT", round(1 - reworded.count("blah") / len(re.findall(r"\w+", MIT)), 2))
        ],
        " ".join([*words[:40], generate_text(1, 20), *words[40:]]): [("MIT", 1.0)],
        f"{MIT} {MIT}": [("MIT", 1.0)] * 2,
        " ".join(words[:55]): [],
        " ".join(reversed(words)): [],
        "Released under the Acme License.": [],
        "Reserved rights, all of them. All": [],
        "rights reserved": [],
        "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0. All rights reserved.": [
            ("CC-BY-4.0", 1.0),
            ("CC-BY-NC-4.0", 1.0),
            ("All-Rights-Reserved", 1.0),
        ],
    }
    assert notices(spark, cases) == list(cases.values())


def test_edge_cases_and_notice_at_end_of_long_text(spark):
    long_text = f"Released under the MIT License. {generate_text(2, 50_000)} Licensed under CC BY-SA 4.0"
    rows = scan_licenses(table(spark, [*edge_case_docs(), (99, long_text)])).collect()
    assert sort_rows(r for r in rows if r.doc_id != 99) == sort_rows(
        (doc_id, [], [], None) for doc_id, _ in edge_case_docs()
    )
    (row,) = (row for row in rows if row.doc_id == 99)
    assert [(notice.start, notice.end) for notice in row.notices] == [
        (0, 5),
        (50_005, 50_012),
    ]
    assert (row.licenses, row.strictest_terms) == (["CC-BY-SA-4.0", "MIT"], "copyleft")
    assert scan_licenses(table(spark, [])).collect() == []


def test_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "restricted", "staff", "for our own staff only")
    ]
    assert notices(
        spark, ["For staff only", MIT], custom_templates, min_coverage=0.6
    ) == [[("House", 0.6)], []]
    with pytest.raises(ValueError, match="key words"):
        notices(spark, [], [custom_templates[0]._replace(key_words="guests")])


def test_query_on_sample_data(spark, sample_dir):
    notice_lines = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    licenses_by_doc = dict(
        queries.license_notices(spark, sample_dir)
        .select("doc_id", "licenses")
        .collect()
    )
    for doc_id, text in given(sample_dir, "documents", "doc_id", "text"):
        assert set(licenses_by_doc[doc_id]) >= {
            name for name, line in notice_lines.items() if line in text
        }
        assert (
            not licenses_by_doc[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
    assert any(licenses_by_doc.values())
