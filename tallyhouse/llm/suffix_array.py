"""Per-shard suffix array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999), and LCP computation.

Suffixes are ordered by their first `depth` bytes only, which is sufficient to find repeats of that length.
Induced sorting preserves this order because it prepends one byte to suffixes that are already sorted.
"""

import numpy as np

from tallyhouse.llm.ragged import change_mask, prefix_sums

# Maximum number of bytes copied from the text in a single sort or comparison step.
WORKING_BYTES = 8 << 20


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `text`, sorted by their first `depth` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    is_s_type = _classify_s_type_suffixes(text)
    return _induced_sort(
        text, is_s_type, _sort_directly(text, np.flatnonzero(is_s_type), depth)
    )


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the one sorted before it, capped at `depth`.

    If adjacent suffixes i and j have the same first byte and i + 1 and j + 1 are also adjacent, then
    LCP(i, j) = LCP(i + 1, j + 1) + 1. Only the last pair in a long repeat is therefore compared directly
    (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    """
    prev_suffix = np.full(len(text), len(text))
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    padded = np.pad(text, (0, depth + 16))
    is_reducible = np.zeros(len(text), bool)
    is_reducible[:-1] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        padded[prev_suffix[:-1]] == text[:-1]
    )
    run_ends = np.flatnonzero(~is_reducible)
    mismatches = run_ends + _compute_pairwise_lcp(
        padded, run_ends, prev_suffix[run_ends], depth
    ).clip(max=len(text) - np.maximum(run_ends, prev_suffix[run_ends]))
    return (
        np.repeat(mismatches, np.diff(run_ends, prepend=-1))[suffixes] - suffixes
    ).clip(max=depth)


def _compute_pairwise_lcp(
    padded: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length for each pair of start offsets, comparing eight bytes at a time and stopping at `depth`."""
    words = _view_byte_windows(padded, 8).view("<u8")
    lcp = np.zeros(len(left_starts), np.int64)
    active_pairs = np.arange(len(left_starts))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[left_starts[active_pairs] + offset]
            ^ words[right_starts[active_pairs] + offset]
        )
        lcp[active_pairs] = (
            offset
            + np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
        )
        active_pairs = active_pairs[diff_bits == 0]
    return lcp


def _classify_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the suffix starting one byte later.

    A run of equal bytes gets its type from the byte after it. The final run has no following byte, so it is L-type.
    """
    run_starts = np.flatnonzero(change_mask(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _sort_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Stage 1: sort suffixes by their first eight bytes, then break ties on progressively more of the following bytes.

    The text is zero-padded. Remaining ties put the later offset first, so a suffix sorts before any it is a prefix of.
    """
    padded = np.pad(text, (0, depth + 16))
    starts = starts[::-1]
    prefixes = _view_byte_windows(padded, 8)[starts].view(">u8").astype(np.uint64)
    order = np.argsort(prefixes, kind="stable")
    starts = starts[order]
    is_group_start = change_mask(prefixes[order])
    indices, offset = np.arange(len(starts)), 8
    while offset < depth:
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        indices = indices[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied])
        if not len(indices):
            break
        num_words = max(
            min(-(-(depth - offset) // 8), WORKING_BYTES // 8 // len(indices)), 1
        )
        # Start each key eight bytes early. Those bytes are equal within a group, so the group id can overwrite them.
        keys = _view_byte_windows(padded, 8 + 8 * num_words)[
            starts[indices] + offset - 8
        ]
        keys.view(">u8")[:: 1 + num_words] = group_ids
        order = np.argsort(keys, kind="stable")
        starts[indices], offset = starts[indices[order]], offset + 8 * num_words
        if offset < depth:
            sorted_keys = keys[order].view(np.uint64).reshape(-1, 1 + num_words)
            is_group_start = np.append(
                True, (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
            )
    return starts


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage 2: scan the buckets in order, appending each suffix's L-type predecessor to that predecessor's bucket.

    A bucket holds all suffixes with the same first byte: L-type suffixes first, then the presorted S-type suffixes.
    """
    bucket_offsets = prefix_sums(np.bincount(text, minlength=256))
    cumulative_l_counts = np.cumsum(np.bincount(text[~is_s_type], minlength=256))
    suffixes = np.empty(len(text), np.int64)
    next_free = bucket_offsets[:-1].copy()
    suffixes[
        np.arange(len(sorted_s_suffixes)) + cumulative_l_counts[text[sorted_s_suffixes]]
    ] = sorted_s_suffixes

    def enqueue_predecessors(scanned: np.ndarray) -> None:
        predecessors = scanned[scanned > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        counts = np.bincount(text[predecessors], minlength=256)
        suffixes[
            np.arange(len(predecessors))
            + np.repeat(next_free - prefix_sums(counts)[:-1], counts)
        ] = predecessors
        next_free[:] += counts

    enqueue_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            pending = suffixes[cursor : next_free[byte]]
            cursor = next_free[byte]
            enqueue_predecessors(pending)
        enqueue_predecessors(suffixes[cursor : bucket_offsets[byte + 1]])
    return suffixes


def _view_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy view of all `width`-byte sliding windows, as items that compare like byte strings."""
    return np.ndarray(len(data) - width + 1, f"V{width}", data, strides=1)
