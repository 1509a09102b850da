import random
import re
from itertools import product

import pytest

from tallyhouse.llm.spotsigs import (
    ANCHORS,
    SEPARATORS,
    STOP_WORDS,
    SpotSigs,
    fingerprint,
    jaccard_similarity,
)
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    compute_expected_components,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


def reference_signatures(text: str | None, settings: SpotSigs) -> set:
    words = [
        word
        for word in re.split(f"[{re.escape(SEPARATORS)}]", (text or "").lower())
        if word
    ]
    anchor_positions = [i for i, word in enumerate(words) if word in ANCHORS] or range(
        len(words)
    )
    signatures = set()
    for position in anchor_positions:
        content_words = [
            word
            for word in words[position + 1 : position + 60]
            if word not in ANCHORS + STOP_WORDS
        ]
        signatures.add(
            (
                words[position],
                *content_words[settings.distance - 1 :: settings.distance][
                    : settings.chain_length
                ],
            )
        )
    return signatures or ({text} if text else set())


def random_sentences(rng: random.Random, count: int) -> str:
    prefixes = ["The", "is", "der", "with a"]
    return " ".join(
        f"{rng.choice(prefixes)} {generate_text(rng, rng.randint(1, 4))}."
        for _ in range(count)
    )


@pytest.mark.parametrize("settings", [SpotSigs(), SpotSigs(chain_length=3, distance=2)])
def test_signature_jaccard_similarity_matches_reference(spark, settings):
    rng = random.Random(1)
    article = random_sentences(rng, 40)
    long_text = random_sentences(rng, 8000)
    pairs = [
        (article, f"Home | News | Login\n{article.upper()}"),
        (article, apply_random_edits(rng, article, 10)),
        (article, article[:200]),
        (article, random_sentences(rng, 40)),
        (long_text, long_text[:-3000]),
        ("no anchor words here", "no anchor words there"),
        ("?!", "?!"),
        ("?!", "..."),
        (None, ""),
        ("", "the"),
    ]
    signatures_df = literal_frame(spark, pairs, "a string, b string").select(
        *map(settings.signatures, "ab")
    )
    metrics = (
        jaccard_similarity("a", "b"),
        jaccard_similarity("a", "b", at_least=0.5),
        fingerprint("a") == fingerprint("b"),
    )
    for texts, (similarity, pruned_similarity, fingerprints_match) in zip(
        pairs, signatures_df.toDF("a", "b").select(*metrics).collect(), strict=True
    ):
        a, b = (reference_signatures(text, settings) for text in texts)
        jaccard = len(a & b) / len(a | b) if a | b else 1
        assert (similarity, pruned_similarity, fingerprints_match) == (
            jaccard,
            jaccard * (jaccard >= 0.5),
            a == b,
        )


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    articles = [random_sentences(rng, count) for count in (3, 8, 12, 16, 21, 40)]
    variants = product(articles, (0, 2), (0, 1, 4))
    texts = [
        f"{apply_random_edits(rng, text, num_edits)} {random_sentences(rng, num_extra_sentences)}"
        for text, num_edits, num_extra_sentences in variants
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    groups_df = SpotSigs().matching_groups(create_documents_df(spark, rows))
    expected = compute_expected_components(
        [row[0] for row in rows],
        [reference_signatures(row[1], SpotSigs()) for row in rows],
        0.75,
    )
    assert (
        collect_row_counts(groups_df, "doc_id", "n_signatures", "component_id")
        == expected
    )


def test_empty_input_returns_no_signatures(spark):
    assert (
        create_documents_df(spark, []).select(SpotSigs().signatures("text")).collect()
        == []
    )
