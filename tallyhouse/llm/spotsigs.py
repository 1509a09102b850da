"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, SIGIR 2008).

Common words such as "the" are evenly distributed in prose but rare in menus and lists. The chains of content
words that follow them therefore capture a page's main content, regardless of the surrounding boilerplate.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_spans,
    mix64,
    prefix_sums,
)
from tallyhouse.llm.runtime import map_column
from tallyhouse.llm.set_join import OrderedSets, Postings, Threshold, similar_groups
from tallyhouse.llm.words import hash_words

SEPARATORS = string.whitespace + string.punctuation

# Articles, auxiliary verbs and the most common linking words of English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had do does did can will of and to in that
    der die das den dem des ein eine ist sind war hat wird und zu von
    le la les un une du est sont ont de et que
    el los las una es son fue del y en
""".split()
# Additional stop words in the same languages, skipped when building chains.
STOP_WORDS = """
    as at but by for from he his i it its not on or she they this we with you
    als auch auf für im mit nicht sich sie
    au avec ce dans il pas par pour qui sur
    al con lo no para por se su
""".split()


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures made of an anchor followed by `chain_length` content words, taken at a stride of `distance`.

    Words are case-insensitive and split on ASCII whitespace and punctuation. Chains are truncated at the end of the
    text. If a text has no anchors, every word is used as one. If it has no words, the whole text is hashed into a
    single signature. Only null and empty texts therefore have no signatures.
    """

    anchors: tuple[str, ...] = tuple(ANCHORS)
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)
    chain_length: int = 2
    distance: int = 1

    def signatures(self, text: ColumnOrName) -> Column:
        """Return the sorted, distinct 64-bit signatures of the whole text."""
        return map_column(
            lambda texts: self.signature_sets(texts).to_lists(),
            "array<long>",
            as_column(text),
        )

    def matching_groups(self, docs: DataFrame, similarity: float = 0.75) -> DataFrame:
        """Group documents into connected components, linking pairs with `jaccard_similarity` of at least `similarity`.

        Returns one row per input row: `doc_id`, `n_signatures`, `component_id` (the minimum non-null id in the
        component) and `group_key`. Duplicate rows match each other. Null and empty texts match nothing.
        """
        groups = similar_groups(
            docs,
            self.signature_sets,
            length_partitioned_postings,
            Threshold.of(similarity),
        )
        return groups.withColumnRenamed("size", "n_signatures")

    def signature_sets(self, texts: pa.Array) -> RaggedArray:
        words = hash_words(pc.utf8_lower(texts), SEPARATORS)
        is_anchor = _is_in_word_list(words.values, self.anchors)
        is_content = ~(is_anchor | _is_in_word_list(words.values, self.stop_words))
        is_anchor |= words.spread(words.where(is_anchor).lengths == 0)

        content = words.where(is_content)
        anchors = words.where(is_anchor)
        chain_words = np.append(content.values, np.uint64(0))
        text_end = anchors.spread(content.offsets[1:])
        signatures = anchors.values
        word_indices = prefix_sums(is_content)[1:][is_anchor] - 1
        for _ in range(self.chain_length):
            word_indices = word_indices + self.distance
            signatures = (
                signatures * GOLDEN_RATIO_64
                + chain_words[np.where(word_indices < text_end, word_indices, -1)]
            )

        text_bytes = RaggedArray.of_bytes(texts)
        needs_fallback = (words.lengths == 0) & (text_bytes.lengths > 0)
        fallback_hashes = hash_spans(
            text_bytes.values,
            text_bytes.offsets[:-1][needs_fallback],
            text_bytes.lengths[needs_fallback],
        )
        signatures = np.insert(
            signatures, anchors.offsets[:-1][needs_fallback], fallback_hashes
        )
        return RaggedArray.of_lengths(
            mix64(signatures).view(np.int64), anchors.lengths + needs_fallback
        ).as_sets()


def fingerprint(signatures: ColumnOrName) -> Column:
    """Concatenate the signatures into one string, using 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `at_least`. Two empty sets score 1.

    The size ratio is an upper bound on the similarity, so the intersection is skipped when sizes differ too much.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    overlap = F.array(F.size(F.array_intersect(left, right)))
    jaccard = F.transform(
        overlap,
        lambda shared_count: shared_count / (min_size + max_size - shared_count),
    )
    thresholded = F.coalesce(
        F.get(F.filter(jaccard, lambda value: value >= at_least), 0), F.lit(0.0)
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < at_least, 0.0)
        .otherwise(thresholded)
    )


def length_partitioned_postings(sets: OrderedSets, threshold: Threshold) -> Postings:
    """Build a prefix-filtered inverted index, partitioned by set length. Any match must share an indexed signature.

    Each partition is as narrow as possible while all longer matches of its sets fall in it or in the next. A pair is
    found in its shorter set's partition, so each set is indexed in its own partition and, if needed, the previous one.
    """
    boundaries = [1]
    while boundaries[-1] <= sets.sizes.max(initial=0):
        boundaries.append(threshold.largest_partner(boundaries[-1], 0) + 1)
    boundaries, min_match_sizes = np.array(boundaries), threshold.least_overlap(
        sets.sizes
    )
    first_partition, last_partition = (
        np.searchsorted(boundaries, sizes, "right") - 1
        for sizes in (min_match_sizes, sets.sizes)
    )
    partitions = RaggedArray.of_ranges(
        first_partition, last_partition - first_partition + 1
    )

    tokens = sets.tokens.take(partitions.rows())
    rows = tokens.spread(partitions.rows())
    partition_ids = tokens.spread(partitions.values)
    num_missing = RaggedArray.of_ranges(
        sets.sizes[partitions.rows()] - tokens.lengths, tokens.lengths
    ).values
    max_match_sizes = threshold.largest_partner(sets.sizes[rows], num_missing)
    in_prefix = max_match_sizes >= np.maximum(
        min_match_sizes[rows], boundaries[partition_ids]
    )
    return Postings(
        rows[in_prefix],
        (tokens.values ^ partition_ids)[in_prefix],
        max_match_sizes[in_prefix],
    )


def _is_in_word_list(hashes: np.ndarray, words: tuple[str, ...]) -> np.ndarray:
    word_list_hashes = hash_words(
        pa.array([" ".join(words).lower()]), SEPARATORS
    ).values
    return pc.is_in(hashes, pa.array(word_list_hashes)).to_numpy(zero_copy_only=False)
