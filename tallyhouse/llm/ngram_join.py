"""Find near duplicates by the Jaccard similarity of word shingles, using prefix filtering on token combinations.

A standard prefix filter indexes each of a set's rarest tokens. It loses selectivity when even those tokens are
frequent, as in formulaic text. Frequent tokens are therefore indexed in pairs or triples, and the prefix is
extended to compensate (the k-wise signatures of Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    change_mask,
    mix64,
    prefix_sums,
)
from tallyhouse.llm.set_join import (
    Indexer,
    OrderedSets,
    Postings,
    Threshold,
    Tokenizer,
    similar_groups,
    similar_pairs,
)
from tallyhouse.llm.words import shingle_sets

FREQUENCY_CLASS_LIMITS = (64, 4096)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    similarity: float = 0.75,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> DataFrame:
    """Link documents whose `shingle_size`-word shingle sets reach the Jaccard `similarity`, and group them by component.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component),
    and `group_key` and `row_key`, which identify the component and the row even when ids are null or duplicated.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than `shingle_size` words becomes a single shingle. Null, empty or blank text has no shingles, matches nothing and
    gets a null `group_key`. Repeated rows count as duplicates of each other. Rows that share only an id are compared
    independently. A row with a null id can connect other rows but contributes no id to the component.

    Args:
        class_limits: Shingles in up to `class_limits[0]` sets are indexed individually, those in up to
            `class_limits[1]` in pairs, and so on. The limits affect performance only, never the result.
    """
    return similar_groups(
        docs, *_build_join_strategy(shingle_size, similarity, class_limits)
    ).withColumnRenamed("size", "n_shingles")


def find_near_duplicate_pairs(
    docs: DataFrame,
    shingle_size: int = 5,
    similarity: float = 0.75,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> DataFrame:
    """Return the pairs underlying `find_near_duplicate_groups`, as `doc_id`, `other_id` and `similarity`.

    Documents with identical sets are represented by the smallest id, and the others are paired with it. All matching
    pairs of distinct sets are returned, so the output is quadratic in the size of a near-duplicate group. Rows with a
    null id are excluded.
    """
    return similar_pairs(
        docs, *_build_join_strategy(shingle_size, similarity, class_limits)
    )


def _build_join_strategy(
    shingle_size: int, similarity: float, class_limits: Sequence[int]
) -> tuple[Tokenizer, Indexer, Threshold]:
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")
    indexer = partial(combination_postings, class_limits=sorted(class_limits))
    return partial(shingle_sets, width=shingle_size), indexer, Threshold.of(similarity)


def combination_postings(
    sets: OrderedSets, threshold: Threshold, class_limits: Sequence[int]
) -> Postings:
    """Index the k-token combinations in each set's extended prefix that share a bucket of frequency class k.

    Each class is hashed into about as many buckets as a prefix has tokens, which keeps the number of combinations per
    set linear. Both sets in a pair must use the same buckets, so bucketing depends on the smaller set's size rounded
    down to a power of two, and each set is indexed at every size level a match could have. There are few enough buckets
    that a similar pair must share k tokens in one of them. Until that happens, each token added to a bucket already
    holding at least k - 1 implies one more token missing from the other set. The prefix ends when too many are missing.
    """
    min_partner_sizes = threshold.least_overlap(sets.sizes)
    levels = RaggedArray.of_ranges(
        _floor_log2(min_partner_sizes),
        _floor_log2(sets.sizes) - _floor_log2(min_partner_sizes) + 1,
    )
    rows = levels.rows()
    level_min_sizes = 1 << levels.values
    tokens = sets.tokens.take(rows)
    hashes = tokens.values.view(np.uint64)

    slack_per_bucket = sum(range(len(class_limits) + 1))
    num_buckets = tokens.spread(
        (threshold.least_overlap(level_min_sizes) - 1) // max(slack_per_bucket, 1)
    )
    frequencies = sets.tokens.holding(sets.frequencies).take(rows).values
    num_extra_tokens = np.where(
        num_buckets > 0, np.searchsorted(class_limits, frequencies), 0
    )
    bucket_keys = (
        tokens.rows() * (len(class_limits) + 1) + num_extra_tokens
    ) << 32 | tokens.values % np.maximum(num_buckets, 1)

    bucket_order = np.argsort(bucket_keys, kind="stable")
    positions = np.arange(len(bucket_keys))
    sorted_positions = np.empty_like(positions)
    bucket_starts = np.empty_like(positions)
    sorted_positions[bucket_order] = positions
    bucket_starts[bucket_order] = np.maximum.accumulate(
        positions * change_mask(bucket_keys[bucket_order])
    )

    completes_combination = sorted_positions - bucket_starts >= num_extra_tokens
    cumulative_misses = prefix_sums(completes_combination)
    miss_counts = cumulative_misses[:-1] + tokens.spread(
        sets.sizes[rows] - tokens.lengths - cumulative_misses[tokens.offsets[:-1]]
    )
    max_partner_sizes = threshold.largest_partner(
        tokens.spread(sets.sizes[rows]), miss_counts
    )
    last_indices = np.flatnonzero(
        completes_combination
        & (
            max_partner_sizes
            >= tokens.spread(np.maximum(min_partner_sizes[rows], level_min_sizes))
        )
    )

    signatures = mix64(
        hashes[last_indices]
        + tokens.spread(level_min_sizes)[last_indices].view(np.uint64)
    )
    first_positions = sorted_positions[last_indices]
    for num_added in range(len(class_limits)):
        needs_token = num_extra_tokens[last_indices] > num_added
        candidates = RaggedArray.of_ranges(
            bucket_starts[last_indices],
            np.where(needs_token, first_positions - bucket_starts[last_indices], 1),
        )
        last_indices = candidates.spread(last_indices)
        signatures = candidates.spread(signatures)
        first_positions = candidates.values
        signatures = np.where(
            candidates.spread(needs_token),
            signatures * GOLDEN_RATIO_64 + hashes[bucket_order[first_positions]],
            signatures,
        )
    return Postings(
        tokens.spread(rows)[last_indices], signatures, max_partner_sizes[last_indices]
    )


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
