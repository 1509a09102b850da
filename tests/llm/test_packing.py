import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, pack
from tallyhouse.llm.packing_plan import (
    find_best_configuration,
    plan_sequences,
    solve_configuration_program,
)
from tallyhouse.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tallyhouse.llm.word_cache import WordCache
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)


def count_sequences(histogram: dict[int, int], capacity: int) -> int:
    return sum(pattern.sequences for pattern in plan_sequences(histogram, capacity))


def test_knapsack_finds_highest_value_configuration():
    assert find_best_configuration(np.array([0, 0, 0, 4, 5.5, 0, 0, 9, 0, 0, 0])) == (
        4,
        3,
        3,
    )


def test_linear_program_covers_demand_and_is_near_optimal():
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600.0
    solution = solve_configuration_program(demand)
    covered = sum(
        np.bincount(configuration, minlength=101) * count
        for configuration, count in solution.items()
    )
    assert (covered >= demand - 1e-6).all()
    assert 900 <= sum(solution.values()) < 900 * 1.05


def test_plan_outperforms_best_fit_decreasing_on_its_worst_case():
    """Best-fit decreasing needs 1,100 sequences for these lengths; the optimum is 900."""
    assert count_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) <= 910


def test_plan_for_billions_of_pieces_is_compact_with_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 100_000).astype(int) % 4096 + 1
    histogram = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, 4096)
    assert len(plan) < 50_000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(pattern.sequences for pattern in plan) < 1.0005 * total_tokens / 4096


@settings(max_examples=40, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 64, 1000]))
def test_plan_assigns_each_piece_once_within_capacity(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**6), max_size=6)
    )
    assigned_counts = Counter()
    for lengths, num_sequences in plan_sequences(histogram, capacity):
        assert 0 < sum(lengths) <= capacity and num_sequences > 0
        assigned_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert assigned_counts == histogram


@pytest.mark.parametrize(
    "name, uncased_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, uncased_words):
    rng = random.Random(2)
    edge_case_text = "It's ΣΑΣ İ e\u0301 \u0301x J\u030c <|endoftext|> <|ENDOFTEXT|>. 'S 12\x0b3\x1c4\u00a0a\u2003b.. a.'s Ab,"
    fragments = [
        "A",
        "b",
        "é",
        "É",
        "'",
        "s",
        "ll",
        ".",
        ",",
        " ",
        "\n",
        "1",
        "\u0301",
        "<|endoftext|>",
        "!",
        "ß",
    ]
    texts = [
        edge_case_text,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 40_000),
        "".join(rng.choices(fragments, k=20_000)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            expected[
                doc_id,
                piece_index,
                start,
                len(ids[start : start + 64]),
                ids[start : start + 64].tobytes(),
            ] += 1
    assert (
        collect_row_counts(
            tokenize_into_pieces(
                create_documents_df(spark, rows),
                resolve_tokenizer_path(name),
                1,
                64,
                uncased_words,
            )
        )
        == expected
    )


def test_word_cache_returns_correct_ids_when_full():
    cache = WordCache(lambda words: map(list, words), capacity=3)
    for words in (["a", "bb", "a"], ["c", "dd", "e", "", "bb"], ["a", "x" * 99]):
        assert cache.ids(pa.array(words)).to_lists().to_pylist() == [
            list(word.encode()) for word in words
        ]


def test_word_cache_encodes_each_word_once_with_low_memory_usage():
    encode_counts = Counter()

    def encode(words: list[bytes]) -> list[list[int]]:
        encode_counts["words"] += len(words)
        return [[int(word), 7] for word in words]

    def get_allocated_bytes() -> int:
        return tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()

    cache, numbers = WordCache(encode), range(50_000)
    words = pa.array([f"{number:08}" for number in numbers])
    tracemalloc.start()
    try:
        baseline_bytes = get_allocated_bytes()
        cache.ids(words[::2])
        cache.ids(words)
        assert get_allocated_bytes() - baseline_bytes < 40 * len(words)
    finally:
        tracemalloc.stop()
    assert cache.ids(words[::-1]).to_lists().to_pylist() == [
        [number, 7] for number in reversed(numbers)
    ]
    assert cache.ids(words[:0]).to_lists().to_pylist() == []
    assert encode_counts["words"] == len(words)


def test_packs_pieces_contiguously_into_fewest_sequences(spark):
    rng = random.Random(3)
    lengths = [*(rng.randint(1, 60) for _ in range(400)), *[17] * 200, 100, 100]
    rows = [
        *((length, bytes([length]) * length) for length in lengths),
        (None, b""),
        (0, b""),
        (101, b""),
    ]
    pieces_df = literal_frame(spark, rows, "length long, ids binary").repartition(4)
    packed_df = pack(
        pieces_df.withColumns(
            {name: F.lit("extra") for name in ("offset", "rank", "piece")}
        ),
        100,
    )

    assert collect_row_counts(packed_df, "length", "ids") == Counter(rows)
    sequences = defaultdict(bytes)
    for row in packed_df.where("sequence_id is not null").orderBy("offset").collect():
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert (
        sum(map(len, sequences.values())) == sum(lengths)
        and max(map(len, sequences.values())) <= 100
    )
    assert len(sequences) == -(-sum(lengths) // 100)
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack(
            tokenize_into_pieces(
                create_documents_df(spark, []),
                resolve_tokenizer_path("word_bpe_49k.json"),
                1,
                64,
            ),
            64,
        ).collect()
        == []
    )
