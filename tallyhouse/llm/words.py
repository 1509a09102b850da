"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import GOLDEN_RATIO_64, RaggedArray, hash_spans, mix64


def find_word_spans(
    texts: RaggedArray, separators: str = string.whitespace
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word start offsets in the batch's byte buffer, and the word lengths. Separators are ASCII."""
    word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
    is_word_byte = np.frombuffer(
        texts.values.tobytes().translate(word_byte_table), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        inclusive_ends - starts + 1,
    )


def hash_words(texts: pa.Array, separators: str = string.whitespace) -> RaggedArray:
    text_bytes = RaggedArray.of_bytes(texts)
    starts, lengths = find_word_spans(text_bytes, separators)
    return starts.holding(hash_spans(text_bytes.values, starts.values, lengths))


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct signed hashes of each text's `width`-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words produces one
    shingle, or none if it has no words.
    """
    word_hashes = hash_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        word_hashes.lengths - width + 1, word_hashes.lengths > 0
    )
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    starts = RaggedArray.of_ranges(
        word_hashes.offsets[:-1] + width * np.arange(len(shingle_counts)),
        shingle_counts,
    )
    return starts.holding(mix64(hashes[starts.values]).view(np.int64)).as_sets()
