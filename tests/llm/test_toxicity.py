import math
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.lexicon_learning import learn_lexicon
from tallyhouse.llm.toxicity import (
    SEED_LEXICON,
    TOXICITY_THRESHOLD,
    Lexicon,
    pattern_of,
)
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

# The insults in this file and their obfuscated spellings are synthetic test data.
LEXICON = Lexicon.of_terms(
    {"idiot*": 1.0, "idiots": 0.5, "loser": 0.5, "trash": 0.5, "go away": 0.25},
    ("trash can",),
)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOT!!!", ["idiot*"]),
        ("1d10t, іdіоt, ｉｄｉｏｔ, ídïot, id\u200biot and @idiot", ["idiot*"] * 6),
        ("l0$3r 1oser loser$$$ tr@sh", ["loser"] * 3 + ["trash"]),
        ("idiots", ["idiot*"]),
        ("closer losers antiidiot 10537", []),
        ("Go...\naway", ["go away"]),
        ("a tr4sh-can is not trash", ["trash"]),
        ("trash can idiot trash candle", ["idiot*", "trash"]),
    ],
)
def test_lexicon_matches_expected_terms(text, terms):
    assert LEXICON.hits(normalize_words(text)) == [pattern_of(term) for term in terms]


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalize_words("7357 $5 t357") == ["#", "#", "test"]


def test_scores_are_length_normalized_and_cover_full_text(spark):
    rows = [
        (1, "idiot loser"),
        (2, "word " * 399 + "idiot"),
        (3, "word " * 999_900 + "idiot " * 100),
        *EDGE_CASE_ROWS,
    ]
    scores = (
        create_documents_df(spark, rows)
        .select("doc_id", LEXICON.score("text"))
        .collect()
    )
    expected = {1: 1 - math.exp(-1.5), 2: 1 - math.exp(-0.5), 3: 1 - math.exp(-1)}
    assert len(scores) == len(rows)
    assert all(
        score == pytest.approx(expected.get(doc_id, 0)) for doc_id, score in scores
    )


def test_learned_lexicon_matches_unseen_forms_and_ignores_benign_words_in_near_duplicates(
    spark,
):
    rng = random.Random(1)

    def make_text(is_toxic: bool, suffix_chars: str) -> str:
        insults = [
            f"grobn{rng.choice(suffix_chars)}{rng.choice(suffix_chars)}"
            for _ in range(3 * is_toxic)
        ]
        return " ".join([generate_text(rng, 60), *insults])

    toxic_text = make_text(True, "abc") + " teapot"
    training_examples = [
        (make_text(n % 8 == 0, "abc"), int(n % 8 == 0)) for n in range(400)
    ]
    training_examples += [
        (apply_random_edits(rng, toxic_text[:100], 1) + toxic_text[100:], 1)
        for _ in range(100)
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(training_examples)]
    labels += [(None, 1), (900, 1), (901, None), (906, 0), (906, 0), (5000, 1)]
    docs_df = create_documents_df(
        spark, [*enumerate(text for text, _ in training_examples), *EDGE_CASE_ROWS]
    )
    lexicon = learn_lexicon(
        docs_df,
        literal_frame(spark, labels, LABELS_SCHEMA).withColumn("text", F.lit("extra")),
    )

    held_out = [(n, make_text(n % 4 == 0, "xyz") + " teapot") for n in range(200)]
    scores = (
        create_documents_df(spark, held_out)
        .select("doc_id", lexicon.score("text"))
        .collect()
    )
    assert {n for n, score in scores if score >= TOXICITY_THRESHOLD} == set(
        range(0, 200, 4)
    )


def test_falls_back_to_seed_lexicon_without_both_classes(spark):
    assert (
        learn_lexicon(
            create_documents_df(spark, []), literal_frame(spark, [], LABELS_SCHEMA)
        )
        is SEED_LEXICON
    )
    assert (
        learn_lexicon(
            create_documents_df(spark, EDGE_CASE_ROWS),
            literal_frame(spark, [(903, 0)], LABELS_SCHEMA),
        )
        is SEED_LEXICON
    )
    assert (
        create_documents_df(spark, []).select(SEED_LEXICON.score("text")).collect()
        == []
    )
