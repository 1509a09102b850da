import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import set_join
from tallyhouse.llm.linking import linked_components
from tallyhouse.llm.ngram_join import (
    combination_postings,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.selection import mark_first_per_group, filter_by_decisions
from tallyhouse.llm.set_join import OrderedSets, Threshold
from tallyhouse.llm.spotsigs import length_partitioned_postings
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    compute_expected_components,
    create_documents_df,
    apply_random_edits,
    find_similar_pairs,
    generate_text,
    shingles,
)

INDEXES = {
    "single tokens": lambda sets, threshold: combination_postings(sets, threshold, []),
    "mixed classes": lambda sets, threshold: combination_postings(
        sets, threshold, [25, 40]
    ),
    "triples only": lambda sets, threshold: combination_postings(
        sets, threshold, [0, 1]
    ),
    "up to four": lambda sets, threshold: combination_postings(
        sets, threshold, [10, 25, 35]
    ),
    "length partitions": length_partitioned_postings,
}


def make_ordered_sets(token_sets: list[set[int]]) -> OrderedSets:
    counts = Counter(token for tokens in token_sets for token in tokens)
    shared_tokens = [
        sorted((counts[token], token) for token in tokens if counts[token] > 1)
        for tokens in token_sets
    ]
    frequencies, tokens = np.array(
        [entry for entries in shared_tokens for entry in entries]
    ).T.copy()
    lengths = np.array([len(entries) for entries in shared_tokens])
    return OrderedSets(
        np.array([len(token_set) for token_set in token_sets]),
        RaggedArray.of_lengths(tokens, lengths),
        frequencies,
    )


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.75, 0.9, 1])
@pytest.mark.parametrize("index", INDEXES)
def test_similar_pairs_share_signature_within_size_bounds(index, similarity):
    rng = random.Random(1)
    vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    bases = [
        rng.sample(vocabulary, size)
        for size in (1, 2, 3, 4, 5, 7, 8, 9, 15, 17, 30, 34, 63, 70, 130)
    ]
    token_sets = [
        {token for token in base if rng.random() > drop_rate}
        | set(rng.sample(vocabulary, rng.randint(0, 2)))
        | {base[0]}
        for base in bases
        for drop_rate in (0, 0.05, 0.1, 0.2) * 6
    ]
    max_sizes = defaultdict(dict)
    for row, signature, max_size in zip(
        *INDEXES[index](make_ordered_sets(token_sets), Threshold.of(similarity))
    ):
        max_sizes[row][signature] = max_size

    pairs = find_similar_pairs(token_sets, similarity)
    assert pairs
    for i, j in pairs:
        shared_signatures = max_sizes[i].keys() & max_sizes[j].keys()
        assert any(
            max_sizes[i][key] >= len(token_sets[j])
            and max_sizes[j][key] >= len(token_sets[i])
            for key in shared_signatures
        )


def test_frequent_token_postings_grow_linearly_with_set_size():
    def count_postings(size: int) -> int:
        rng = random.Random(2)
        tokens = {rng.getrandbits(63) for _ in range(size)}
        return len(
            combination_postings(
                make_ordered_sets([tokens, tokens]), Threshold.of(0.75), [0, 1]
            ).rows
        )

    assert count_postings(16 * 1250) < 1.25 * 16 * count_postings(1250)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_join, "PIVOT_GROWTH", 12)
    monkeypatch.setattr(set_join, "PIVOTS_PER_TASK", 5)
    rng = random.Random(3)
    base = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 80)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(110)),
        *(f"{generate_text(rng, rng.randint(2, 25))} {footer}" for _ in range(40)),
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(30)),
        *edit_chain,
        *[base.upper()] * 20,
        long_text,
        f"{generate_text(rng, 2000)} {long_text}",
        "a b c d e f g h",
        "a b c d e f g",
        "A\tB\nc\x0bd\x0ce\rf g\u00a0h",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), class_limits=(3, 30)
    )
    expected = compute_expected_components(
        [row[0] for row in rows], [shingles(row[1]) for row in rows], 0.75
    )
    assert (
        collect_row_counts(groups_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rng = random.Random(5)
    base = generate_text(rng, 100)
    texts = list(
        dict.fromkeys(
            apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(40)
        )
    )
    sets = [shingles(text) for text in texts]
    expected_pairs = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in find_similar_pairs(sets, 0.75)
    ]
    pairs_df = find_near_duplicate_pairs(
        create_documents_df(
            spark, [*enumerate(texts), (99, texts[0]), *EDGE_CASE_ROWS]
        ),
        class_limits=(3, 30),
    )
    assert expected_pairs and collect_row_counts(pairs_df) == Counter(
        [*expected_pairs, (0, 99, 1), (903, 904, 1)]
    )


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_match_in_single_task_and_distributed_modes(
    spark, links_per_task
):
    nodes = random.Random(4).sample(range(10**6), 30)
    path_nodes, star_nodes = nodes[:20], nodes[20:]
    star_edges = [(leaf, star_nodes[0]) for leaf in star_nodes[1:]]
    edges_df = literal_frame(
        spark, [*pairwise(path_nodes), *star_edges], "node long, neighbour long"
    )
    components_df = (
        linked_components(edges_df, links_per_task)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(row[1] for row in components_df.collect()) == sorted(
        [sorted(path_nodes), sorted(star_nodes)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (901, ""), (5, "a row  WITHOUT an id")]
    )
    deduplicated_df = filter_by_decisions(
        docs_df, mark_first_per_group(find_near_duplicate_groups(docs_df))
    )
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = [
        (904, "oNE"),
        (906, "the same row, twice over and no more"),
        (None, "a row without an id"),
    ]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == collect_row_counts(
        docs_df, "doc_id", "text"
    ) - Counter(dropped_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0, 1.5])
def test_rejects_out_of_range_threshold(similarity):
    with pytest.raises(ValueError):
        Threshold.of(similarity)
