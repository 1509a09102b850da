import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import suffix_array
from tallyhouse.llm.passage_dedup import find_duplicate_spans, remove_duplicate_spans
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    apply_random_edits,
    generate_text,
    compute_expected_repeated_spans,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 11, b"banana"]),
        max_size=30,
    ),
    depth=st.sampled_from([1, 5, 8, 9, 30, 1000]),
    working_bytes=st.sampled_from([1, 1 << 20]),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(parts, depth, working_bytes):
    text = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "WORKING_BYTES", working_bytes)
        starts = suffix_array.build_suffix_array(np.frombuffer(text, np.uint8), depth)
        lcp = suffix_array.compute_lcp_array(
            np.frombuffer(text, np.uint8), starts, depth
        )
    prefixes = [text[start : start + depth] for start in starts]
    assert sorted(starts) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def corpus(length: int) -> list[tuple]:
    rng = random.Random(length)
    num_words = length // 5
    footer = generate_text(rng, 2 * num_words)
    short_passage = generate_text(rng, num_words)[: length // 2]
    base = generate_text(rng, 6 * num_words)
    min_length_passage = "".join(rng.choices("abcdefgh", k=length))
    texts = [
        *(
            f"{generate_text(rng, rng.randint(1, num_words))} {footer} {generate_text(rng, rng.randint(0, num_words))}"
            for _ in range(25)
        ),
        *(
            f"{generate_text(rng, num_words)} {short_passage} {generate_text(rng, num_words)}"
            for _ in range(25)
        ),
        *(apply_random_edits(rng, base, 2) for _ in range(10)),
        *[generate_text(rng, 2 * num_words)] * 3,
        f"<{min_length_passage}>",
        f"[{min_length_passage}]",
        f"({min_length_passage[:-1]})",
        min_length_passage[: length // 2],
        min_length_passage[length // 2 :],
        "z" * length,
        "y" * (length + 1),
        "né" * length,
        f"{generate_text(rng, 60_000)} {footer}",
    ]
    return [
        *enumerate(texts),
        *[(800, generate_text(rng, 2 * num_words))] * 2,
        (None, footer),
        (None, base),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 1 << 18), (400, 3000), (21, 1 << 18)]
)
def test_spans_match_brute_force(spark, length, shard_bytes):
    rows = corpus(length)
    actual = find_duplicate_spans(
        create_documents_df(spark, rows), length, shard_bytes
    ).collect()

    expected = Counter(
        (*row, tuple(doc_spans))
        for row, doc_spans in zip(
            rows, compute_expected_repeated_spans([row[1] for row in rows], length)
        )
    )
    assert (
        Counter(
            (doc.doc_id, doc.text, tuple(map(tuple, spans))) for doc, spans, _ in actual
        )
        == expected
    )
    for doc, spans, retained_segments in actual:
        content = bytearray((doc.text or "").encode())
        for start, end in reversed(spans):
            del content[start:end]
        assert b"".join(retained_segments) == content


def test_spans_with_word_ngrams_match_brute_force(spark):
    rows = [
        *corpus(100),
        (801, "a b c d e f g h i j k l"),
        (802, "x a b  c d\ne f g h i j k l y"),
        (803, "b c d e f"),
    ]
    texts = [row[1] for row in rows]
    word_matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    ngrams = [
        [
            tuple(word[0] for word in doc_words[i : i + 12])
            for i in range(len(doc_words) - 11)
        ]
        for doc_words in word_matches
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    expected = Counter()
    for row, doc_words, doc_ngrams, spans in zip(
        rows, word_matches, ngrams, compute_expected_repeated_spans(texts, 100)
    ):
        spans += [
            (doc_words[i].start(), doc_words[i + 11].end())
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
        ]
        duplicate_mask = bytearray(len((row[1] or "").encode()))
        for start, end in spans:
            duplicate_mask[start:end] = b"x" * (end - start)
        expected[
            *row, tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        ] += 1

    actual = find_duplicate_spans(
        create_documents_df(spark, rows), 100, words=12
    ).collect()
    assert (
        Counter(
            (doc.doc_id, doc.text, tuple(map(tuple, spans))) for doc, spans, _ in actual
        )
        == expected
    )


def test_removal_respects_character_boundaries_and_preserves_unaffected_documents(
    spark,
):
    rows = [
        (1, "one é-a shared passage-é"),
        (2, "two ©-a shared passage-è!"),
        (3, " -a shared passage- "),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (4, None), (5, ""), (None, "clean")]
    ).withColumn("n_chars", F.lit(99))
    cleaned_df = remove_duplicate_spans(docs_df, length=12, length_column="n_chars")
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_row_counts(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        [
            (1, "one ", 4),
            (2, "two !", 5),
            (4, None, 99),
            (5, "", 99),
            (None, "clean", 99),
        ]
    )


def test_removal_drops_invalid_utf8_with_one_python_worker_per_task(spark, capsys):
    # Synthetic corrupt text: valid UTF-8 characters of every width mixed with stray bytes and truncated or overlong sequences.
    valid_utf8 = [
        character.encode()
        for character in "\0a\x7f\x80éࠀ€퟿�\U00010000\U00040000\U0010ffff"
    ]
    invalid_utf8 = [
        *map(
            bytes.fromhex,
            "80 bf ff c3 e282 f09f98 c0af e09fbf eda080 f08fbfbf f4908080".split(),
        )
    ]
    rng, passage = random.Random(4), b"a b c d e f"
    fragments = [
        b"%d%b%d"
        % (number, b"".join(rng.choices(valid_utf8 + invalid_utf8, k=8)), number)
        for number in range(200)
    ]
    pairs = list(enumerate(zip(fragments[::2], fragments[1::2])))
    rows = [
        (doc_id, b" ".join([left, passage, right])) for doc_id, (left, right) in pairs
    ]
    docs_df = literal_frame(spark, rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )

    cleaned_df = remove_duplicate_spans(docs_df, words=6)
    expected = Counter(
        (doc_id, b"  ".join(pair).decode(errors="ignore").encode())
        for doc_id, pair in pairs
    )
    assert (
        collect_row_counts(cleaned_df.select("doc_id", F.col("text").cast("binary")))
        == expected
    )
    cleaned_df.explain("simple")
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("regexp_extract_all") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).isEmpty()
