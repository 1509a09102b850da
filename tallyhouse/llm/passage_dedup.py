"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is any substring of the minimum duplicate length. The corpus is sharded by content, so identical windows
always end up in the same suffix array:

1. Every window has an *anchor* (a minimizer): the short substring whose prefix has the lowest hash. Consecutive
   windows usually share an anchor, and together form a *segment* (see the `stretches` column). A segment with a unique
   anchor contains no duplicates, so only its position is shuffled.
2. The remaining segments are deduplicated, with a count of their copies, and partitioned into shards by anchor.
3. A skewed anchor whose segments exceed the shard size, such as one in a common footer, is extended with the
   surrounding bytes until its segments are spread across shards.

Word-level duplicates are found the same way, after replacing each word with a fixed-width hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    change_mask,
    read_uint64_windows,
    hash_spans,
)
from tallyhouse.llm.runtime import (
    Batches,
    map_batches,
    map_column,
    row_key,
    store,
    stores_result,
    text_or_empty,
)
from tallyhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from tallyhouse.llm.words import hash_words, find_word_spans
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import skew_join

SHARD_BYTES = 1 << 18
# Maximum number of parts that each segment of a skewed anchor is split into per recursion level.
FAN_OUT = 7
WORD_HASH_DTYPE = np.dtype(np.uint32)
# Matches well-formed UTF-8 (RFC 3629, section 4) in bytes decoded as Latin-1.
VALID_UTF8_PATTERN = (
    r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def find_duplicate_spans(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Find all spans of the UTF-8 texts covered by a `length`-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross a document boundary.
    Returns one row per input row: `document` (a struct of all input columns), `spans` (the maximal duplicate spans, as
    `start` and `end` byte offsets) and `kept` (the bytes before, between and after them).

    If `words` is set, any repeated run of that many words is also a duplicate, regardless of its byte length or the
    ASCII whitespace between the words. Words are compared by 32-bit hash.

    Null texts are treated as empty, and texts below the minimum length have no spans. Duplicate rows match each other.
    IDs may be null or non-unique. `shard_bytes` controls the size of the suffix arrays and never affects the result.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte")
    if words is not None and words < 1:
        raise ValueError("A repeat needs at least one word")
    texts = docs.select(
        *alias_columns(owner=row_key(), content=text_or_empty().cast("binary"))
    )
    keyed_docs = docs.select(*alias_columns(document=F.struct("*"), owner=row_key()))
    duplicates = _find_duplicate_spans_by_doc(texts, length, shard_bytes)
    if words:
        duplicates = duplicates.join(
            _find_duplicate_word_runs(texts, words, shard_bytes), "owner", "full"
        )
    content = text_or_empty("document.text").cast("binary")
    keyed_docs = skew_join(keyed_docs, duplicates, "owner", "left")
    keyed_docs = keyed_docs.withColumns(
        {"spans": F.coalesce("spans", F.array()), "content": content}
    )
    if words:
        keyed_docs = _merge_word_runs_into_spans(keyed_docs)
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("content"))
    retained_parts = F.zip_with(
        starts, ends, lambda start, end: F.substring("content", start + 1, end - start)
    )
    return keyed_docs.select("document", "spans", retained_parts.alias("kept"))


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 400,
    length_column: str | None = None,
    words: int | None = None,
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each `text`, preserving all columns of `docs`.

    A character split by a span boundary is removed entirely. Documents reduced to nothing but whitespace are dropped.
    Documents without duplicates are unchanged, even if their text is null or empty. If `docs` has a column named
    `length_column`, it is set to the remaining character count of each modified text.
    """
    span_docs = find_duplicate_spans(docs, length, words=words)
    remainder = F.when(
        F.size("spans") > 0, F.array_join(F.transform("kept", _strip_invalid_utf8), "")
    )
    # The optimizer doesn't inline an exploded value into a filter, so the remainder is evaluated only once per text.
    span_docs = span_docs.select("document", F.explode(F.array(remainder)))
    span_docs = span_docs.toDF("document", "remainder").where(
        F.col("remainder").isNull() | F.col("remainder").rlike(r"\S")
    )
    document = F.col("document").withField(
        "text", F.coalesce("remainder", "document.text")
    )
    if length_column in docs.columns:
        new_length = F.length("remainder").cast(docs.schema[length_column].dataType)
        document = document.withField(
            length_column, F.coalesce(new_length, F.col("document")[length_column])
        )
    return span_docs.select(document.alias("document")).select("document.*")


def _strip_invalid_utf8(part: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes. Uses built-ins, as a UDF would need a second Python worker per task."""
    characters = F.regexp_extract_all(
        F.decode(part, "ISO-8859-1"), F.lit(VALID_UTF8_PATTERN), 0
    )
    valid_bytes = F.encode(F.array_join(characters, ""), "ISO-8859-1")
    return F.coalesce(
        F.try_validate_utf8(part.cast("string")), valid_bytes.cast("string")
    )


@stores_result
def _find_duplicate_word_runs(
    texts: DataFrame, words: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate word `runs` for each `owner`, with `start` and `end` as word offsets."""
    hashed_texts = store(
        texts.withColumn("content", map_column(_hash_words, "binary", F.col("content")))
    )
    width = WORD_HASH_DTYPE.itemsize
    return _find_duplicate_spans_by_doc(
        hashed_texts, words * width, shard_bytes, width
    ).withColumnRenamed("spans", "runs")


def _hash_words(content: pa.Array) -> pa.Array:
    hashes = hash_words(content)
    return hashes.holding(hashes.values.astype(WORD_HASH_DTYPE)).to_bytes()


def _merge_word_runs_into_spans(df: DataFrame) -> DataFrame:
    """Merge word `runs` into byte `spans`. Sorting starts and ends separately keeps coverage and removes nesting."""
    content = F.when(F.isnotnull("runs"), F.col("content"))
    byte_spans = map_column(
        _word_runs_to_byte_spans,
        "array<struct<start: int, end: int>>",
        content,
        F.col("runs"),
    )
    df = df.withColumn("spans", F.concat("spans", byte_spans))
    df = df.withColumns(
        {bound: F.sort_array(f"spans.{bound}") for bound in ("start", "end")}
    )
    return df.withColumn("spans", F.arrays_zip("start", "end")).withColumn(
        "spans", _merge_adjacent_spans(F.col("spans"))
    )


def _word_runs_to_byte_spans(content: pa.Array, runs: pa.Array) -> pa.Array:
    texts = RaggedArray.of_bytes(content)
    bounds = runs.flatten()
    starts, lengths = find_word_spans(texts)
    doc_runs = RaggedArray.of_lengths(
        bounds, runs.value_lengths().fill_null(0).to_numpy()
    )
    word_base = doc_runs.spread(starts.offsets[:-1])
    byte_base = doc_runs.spread(texts.offsets[:-1])
    first_word = word_base + bounds.field("start").to_numpy()
    last_word = word_base + bounds.field("end").to_numpy() - 1
    positions = starts.values[first_word], starts.values[last_word] + lengths[last_word]
    offsets = [(position - byte_base).astype(np.int32) for position in positions]
    return doc_runs.holding(
        pa.StructArray.from_arrays(offsets, ["start", "end"])
    ).to_lists()


@stores_result
def _find_duplicate_spans_by_doc(
    texts: DataFrame, length: int, shard_bytes: int, unit: int = 1
) -> DataFrame:
    """Return the duplicate `spans` for each `owner`, in units of `unit` bytes. Unaligned windows are ignored."""
    reach = length - max(length // 4, 1) + 1
    texts = texts.where(F.length("content") >= length)
    candidates = skew_join(
        texts, _find_candidate_segments(texts, length, reach), "owner"
    )
    content = _slice_windows(F.col("start"), F.col("windows"), length)
    segments = candidates.select("owner", "content", F.inline("stretches")).select(
        "owner",
        "start",
        "anchor",
        "lead",
        *alias_columns(content=content, copies=F.lit(1)),
    )
    spans = _find_duplicates_in_segments(segments, length, reach, shard_bytes)
    if unit > 1:
        aligned = alias_columns(
            start=F.ceil(F.col("start") / unit).cast("int"),
            end=F.floor(F.col("end") / unit).cast("int"),
        )
        spans = spans.select("owner", *aligned).where(
            F.col("end") - F.col("start") >= length // unit
        )
    spans = spans.groupBy("owner").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return spans.select("owner", _merge_adjacent_spans(F.col("spans")).alias("spans"))


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. They cover distinct equal-length windows, so ends are sorted too."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(
            *alias_columns(start=first["start"], end=last["end"])
        ),
    )


@stores_result
def _find_candidate_segments(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Collect into `stretches`, for each `owner`, the segments whose anchor occurs more than once in the corpus."""
    schema = "owner string, start int, windows int, lead int, anchor long"
    segments = store(
        map_batches(
            texts, partial(_split_into_anchored_segments, length, reach), schema
        )
    )
    duplicate_anchors = (
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    candidates = skew_join(segments, duplicate_anchors, "anchor", "left_semi")
    segment = F.struct("start", "windows", "lead", "anchor")
    return candidates.groupBy("owner").agg(F.collect_set(segment).alias("stretches"))


def _split_into_anchored_segments(length: int, reach: int, batches: Batches) -> Batches:
    """Split texts into segments. An anchor starts in a window's first `reach` bytes, at offset `lead` in its segment."""
    anchor_length = length - reach + 1
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["content"])
        ranks = (
            read_uint64_windows(texts.values) << 8 * max(8 - anchor_length, 0)
        ) * GOLDEN_RATIO_64
        ranks = ranks >> 32 << 32 | np.arange(len(ranks), dtype=np.uint64)
        window_anchors = _sliding_minimum(ranks, reach).astype(np.uint32)

        is_segment_start = change_mask(window_anchors)
        is_segment_start[texts.offsets[:-1]] = True
        starts = np.flatnonzero(is_segment_start[: len(texts.values) - length + 1])
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        num_windows = (
            np.minimum(
                np.append(starts[1:], len(ranks)), texts.offsets[rows + 1] - length + 1
            )
            - starts
        )
        starts = starts[num_windows > 0]
        rows = rows[num_windows > 0]
        num_windows = num_windows[num_windows > 0]
        anchors = window_anchors[starts].astype(np.int64)
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(rows),
                "start": (starts - texts.offsets[rows]).astype(np.int32),
                "windows": num_windows.astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "anchor": hash_spans(
                    texts.values, anchors, np.full(len(anchors), anchor_length)
                ).view(np.int64),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@stores_result
def _find_duplicates_in_segments(
    segments: DataFrame, length: int, reach: int, shard_bytes: int
) -> DataFrame:
    """Return each run of duplicate windows in the segments as `start` and `end` offsets within its `owner`."""
    segments = store(
        segments.withColumn(
            "digest", F.substring(F.unhex(F.sha2("content", 256)), 1, 16)
        )
    )
    distinct_segments = store(
        segments.groupBy("anchor", "lead", "digest", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    anchor_sizes = store(
        distinct_segments.groupBy("anchor").agg(
            F.sum(F.length("content")).alias("load")
        )
    )
    skewed_anchors = anchor_sizes.where(F.col("load") > shard_bytes).select("anchor")
    num_shards = (anchor_sizes.agg(F.sum("load")).first()[0] or 0) // shard_bytes + 1

    if reach == 1 or skewed_anchors.isEmpty():
        duplicates = _search_shards(distinct_segments, length, num_shards)
    else:
        next_reach = -(-reach // FAN_OUT)
        subsegments = _extend_anchors(
            skew_join(distinct_segments, skewed_anchors, "anchor", "left_semi"),
            length,
            next_reach,
        )
        duplicates = _search_shards(
            skew_join(distinct_segments, skewed_anchors, "anchor", "left_anti"),
            length,
            num_shards,
        )
        duplicates = duplicates.union(
            _find_duplicates_in_segments(subsegments, length, next_reach, shard_bytes)
        )
    matches = skew_join(
        segments.select("owner", "start", "digest"), duplicates, "digest"
    )
    return matches.select(
        "owner",
        *alias_columns(
            start=F.col("start") + F.col("first"), end=F.col("start") + F.col("beyond")
        ),
    )


def _extend_anchors(segments: DataFrame, length: int, reach: int) -> DataFrame:
    """Split segments into subsegments of up to `reach` windows, each anchored on all the bytes such windows share.

    Split points are at fixed offsets from the old anchor, so identical windows always get the same new anchor.
    """
    lead, min_lead = F.col("lead"), F.col("nearest")
    last_lead = lead - (F.length("content") - length)
    subsegments = segments.withColumn(
        "nearest",
        F.explode(F.sequence(last_lead - last_lead % reach, lead, F.lit(reach))),
    )
    new_lead = F.least(lead, min_lead + reach - 1)
    shared_bytes = F.substring(
        "content", lead - min_lead + 1, F.lit(length - reach + 1)
    )
    return subsegments.select(
        *alias_columns(
            owner=F.col("digest"),
            start=lead - new_lead,
            anchor=F.xxhash64("anchor", min_lead, shared_bytes),
            lead=new_lead,
            content=_slice_windows(
                lead - new_lead, new_lead - F.greatest(last_lead, min_lead) + 1, length
            ),
            copies=F.col("copies"),
        )
    )


def _slice_windows(start: Column, num_windows: Column, length: int) -> Column:
    return F.substring("content", start + 1, num_windows + length - 1)


def _search_shards(segments: DataFrame, length: int, num_shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        """Find duplicates as adjacent suffixes sharing `length` bytes, ignoring windows that cross a segment boundary."""
        texts = RaggedArray.of_bytes(shard["content"].combine_chunks())
        positions = RaggedArray.of_ranges(0, texts.lengths).values
        copies = texts.spread(shard["copies"].to_numpy()) * (
            positions + length <= texts.spread(texts.lengths)
        )

        suffixes = build_suffix_array(texts.values, length)
        group_ids = np.cumsum(
            compute_lcp_array(texts.values, suffixes, length) < length
        )
        occurrences = np.empty(len(suffixes))
        occurrences[suffixes] = np.bincount(group_ids, copies[suffixes])[group_ids]

        is_duplicate = (copies > 0) & (occurrences > 1)
        extends_run = is_duplicate & np.roll(is_duplicate, 1) & (positions > 0)
        first_idx = np.flatnonzero(is_duplicate & ~extends_run)
        last_idx = np.flatnonzero(is_duplicate & ~np.roll(extends_run, -1))
        return pa.table(
            {
                "digest": shard["digest"].take(
                    np.searchsorted(texts.offsets, first_idx, "right") - 1
                ),
                "first": positions[first_idx].astype(np.int32),
                "beyond": (positions[last_idx] + length).astype(np.int32),
            }
        )

    sharded = segments.select(
        "digest",
        "content",
        "copies",
        F.pmod("anchor", F.lit(num_shards)).alias("shard"),
    )
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "digest binary, first int, beyond int"
    )
