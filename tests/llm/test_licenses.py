import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm import license_templates as texts
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import get_final_plan


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def dice_coefficient(left: list, right: list) -> float:
    left, right = set(left), set(right)
    return 2 * len(left & right) / (len(left) + len(right))


def brute_force_license_match(text: str, threshold: float) -> tuple:
    templates = [(template.license, bigrams(template.text)) for template in TEMPLATES]
    passages = map(bigrams, [*text.split("\n"), *text.split("\n\n"), text])
    doc_bigrams = bigrams(text)
    candidate_scores = [
        [
            (-dice_coefficient(passage, template_bigrams), name)
            for name, template_bigrams in templates
        ]
        for passage in passages
    ]
    for start, first_bigram in enumerate(doc_bigrams):
        prefix_matches = [
            (name, template_bigrams)
            for name, template_bigrams in templates
            if template_bigrams[0] == first_bigram
        ]
        candidate_scores.append(
            [
                (
                    -dice_coefficient(
                        doc_bigrams[start : start + len(template_bigrams)],
                        template_bigrams,
                    ),
                    name,
                )
                for name, template_bigrams in prefix_matches
            ]
        )
    matches = [
        (neg_score, name)
        for neg_score, name in map(min, filter(None, candidate_scores))
        if -neg_score >= threshold
    ]
    neg_score, name = min(matches, default=(0, None))
    return name, -neg_score, tuple(dict.fromkeys(name for _, name in sorted(matches)))


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    notices = [
        apply_random_edits(rng, " ".join(template.text.split()), rng.randint(0, 2))
        for template in TEMPLATES
    ]
    doc_texts = [
        f"{generate_text(rng, 20)}\n{notice} {generate_text(rng, rng.randint(0, 3))}\n\n{generate_text(rng, 9)}"
        for notice in notices
    ]
    rows = [
        *enumerate([*doc_texts, f"{generate_text(rng, 100_000)}\nAll rights reserved"]),
        *EDGE_CASE_ROWS,
    ]
    actual = scan_licenses(
        create_documents_df(spark, rows), threshold=threshold
    ).collect()
    assert Counter(
        (id_, name, dice, tuple(names)) for id_, name, dice, names in actual
    ) == Counter(
        (id_, *brute_force_license_match(text or "", threshold)) for id_, text in rows
    )


def test_identifies_licenses_in_notices_headers_and_full_texts(spark):
    header = textwrap.indent(
        textwrap.fill(" ".join(texts.GPL_HEADER.format(version=2).split()), 40), "# "
    )
    cases = {
        "Some words.\nRELEASED UNDER THE MIT LICENCE!\nMore words.": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        f"# A tool\n#\n{header}\n\n{generate_text(random.Random(2), 200)}": ["GPL-2.0"],
        "Copyright 2020\n"
        + texts.BSD_TWO_CLAUSES
        + texts.BSD_DISCLAIMER: ["BSD-2-Clause"],
        texts.BSD_TWO_CLAUSES
        + texts.BSD_THIRD_CLAUSE
        + texts.BSD_DISCLAIMER: ["BSD-3-Clause"],
        "The fishing rights were reserved, and a license was released under protest.": [],
    }
    actual = (
        scan_licenses(create_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == list(cases.values())


def test_detects_licenses_embedded_in_longer_lines_and_files(spark):
    filler = generate_text(random.Random(3), 400)
    bsd_comment = textwrap.indent(
        texts.BSD_TWO_CLAUSES + texts.BSD_THIRD_CLAUSE + texts.BSD_DISCLAIMER, " * "
    )
    cases = {
        "Copyright 2020 Example Press and its authors. All rights reserved.": [
            "All-Rights-Reserved"
        ],
        f"{filler} The photo is licensed under CC BY-NC-SA 4.0, and {filler}": [
            "CC-BY-NC-SA-4.0"
        ],
        f"/*{bsd_comment}*/\n{filler}": ["BSD-3-Clause"],
        f"{filler} {texts.GPL_HEADER.format(version=3).replace('GNU', 'GNU Affero')} {filler}": [
            "AGPL-3.0"
        ],
        f"// SPDX-License-Identifier: GPL-2.0-only {filler} Released under the MIT License": [
            "GPL-2.0",
            "MIT",
        ],
        f"SPDX-License-Identifier: Zlib {filler} This work is licensed under the terms below {filler}": [],
    }
    actual = (
        scan_licenses(create_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == list(cases.values())


def test_threshold_and_size_bound_are_inclusive(spark):
    docs = create_documents_df(spark, [(1, "a b c"), (2, "a b")])
    actual = (
        scan_licenses(docs, [LicenseTemplate("Own", "a b c d")], threshold=0.8)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.dice) for row in actual] == [("Own", 0.8), (None, 0.0)]


def test_scan_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_final_plan(
        scan_licenses(
            spark.range(3).selectExpr("id as doc_id", "cast(id as string) as text")
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
