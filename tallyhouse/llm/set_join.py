"""Exact Jaccard set-similarity join that groups documents without enumerating all pairs within a group.

The caller supplies the tokenizer and the indexing scheme. This module implements the common stages:

1. Prune documents with too many unshared tokens to match any other document. This removes most of a corpus.
2. Deduplicate identical sets into one node, and sort each node's tokens by ascending frequency.
3. Verify nodes that share an index signature against a few pivots, and merge matches into connected components.
   Repeat with more pivots for signatures that still span multiple components, until all pairs are resolved.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.linking import linked_components
from tallyhouse.llm.ragged import RaggedArray, change_mask, mix64
from tallyhouse.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    row_key,
    store,
    stores_result,
)
from tallyhouse.operators.frames import literal_frame, alias_columns
from tallyhouse.operators.joins import skew_join

TOKENS_PER_BUCKET = 1 << 21
PIVOT_GROWTH = 32
PIVOTS_PER_TASK = 256
PACKET_SCHEMA = "bucket int, owners array<long>, numbers array<int>"


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as a fraction so that derived bounds use integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        ratio = Fraction(similarity).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(ratio.numerator, ratio.denominator)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.numerator // self.denominator)

    def largest_partner(self, sizes: np.ndarray, num_missing: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can meet the threshold while lacking `num_missing` of the tokens."""
        return (sizes - num_missing) * (
            self.numerator + self.denominator
        ) // self.numerator - sizes


class OrderedSets(NamedTuple):
    """A batch of sets: their sizes, their shared tokens (rarest first), and the number of sets containing each token."""

    sizes: np.ndarray
    tokens: RaggedArray
    frequencies: np.ndarray


class Postings(NamedTuple):
    """Inverted index entries. Two similar sets must share a signature where each is within the other's size bound."""

    rows: np.ndarray
    signatures: np.ndarray
    largest_partners: np.ndarray


Tokenizer = Callable[[pa.Array], RaggedArray]
Indexer = Callable[[OrderedSets, Threshold], Postings]


@stores_result
def similar_groups(
    docs: DataFrame, tokenizer: Tokenizer, indexer: Indexer, threshold: Threshold
) -> DataFrame:
    """Return each row's `doc_id`, token set `size`, and `component_id` (the minimum id in its connected component).

    `group_key` identifies the component and `row_key` the row, even if ids are null or duplicated. An empty set
    matches nothing and has a null `group_key`.
    """
    doc_sets, nodes = _build_rows_and_nodes(docs, tokenizer, threshold)
    components = _find_components(
        nodes, _build_postings(nodes, indexer, threshold), threshold
    )

    labels = nodes.join(components, "node").select("digest", "component")
    group_key = F.when(
        F.col("size") > 0,
        F.coalesce(F.col("component").cast("string"), F.hex("digest")),
    )
    members = skew_join(doc_sets, labels, "digest", "left")
    members = store(
        members.select("doc_id", "size", "row_key", group_key.alias("group_key"))
    )
    min_ids = members.groupBy("group_key").agg(F.min("doc_id").alias("first_id"))
    return skew_join(members, min_ids, "group_key", "left").select(
        "doc_id",
        "size",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        "group_key",
        "row_key",
    )


@stores_result
def similar_pairs(
    docs: DataFrame, tokenizer: Tokenizer, indexer: Indexer, threshold: Threshold
) -> DataFrame:
    """Return all matching pairs of distinct sets as `doc_id`, `other_id` and `similarity`, using each set's minimum id.

    Other documents with an identical set are paired only with that minimum id, with a similarity of 1.
    """
    doc_sets, nodes = _build_rows_and_nodes(
        docs.dropna(subset="doc_id"), tokenizer, threshold
    )
    postings = store(
        _filter_unresolved_postings(
            _build_postings(nodes, indexer, threshold).withColumn(
                "component", F.col("node")
            )
        )
    )
    max_group_size = postings.agg(F.max("members")).first()[0] or 1
    edges = _verify_pairs(
        _generate_candidate_pairs(postings, max_group_size), nodes, threshold
    )

    min_ids = store(
        doc_sets.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    node_doc_ids = nodes.join(min_ids, "digest").select("node", "first")
    edges = skew_join(
        skew_join(edges, node_doc_ids, "node"),
        node_doc_ids.toDF("neighbour", "other"),
        "neighbour",
    )
    duplicates = (
        skew_join(doc_sets, min_ids, "digest")
        .where("doc_id != first")
        .select("first", "doc_id", F.lit(1.0))
    )
    pair_columns = alias_columns(
        doc_id=F.least("first", "other"), other_id=F.greatest("first", "other")
    )
    return edges.select(*pair_columns, "similarity").union(duplicates.distinct())


def _build_rows_and_nodes(
    docs: DataFrame, tokenizer: Tokenizer, threshold: Threshold
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their token set's `digest` and `size`, and the distinct sets that may have a match."""
    owner = F.coalesce("doc_id", F.lit(0)).alias("owner")
    texts = select_id_and_text(docs).select("*", owner, row_key().alias("row_key"))
    doc_sets = store(_build_token_sets(texts, tokenizer, with_tokens=False))
    texts = texts.select("owner", "text")
    candidate_texts = skew_join(
        texts,
        _find_candidate_sets(texts, doc_sets, tokenizer, threshold),
        "owner",
        "left_semi",
    )
    return doc_sets, _order_tokens_by_frequency(
        _build_token_sets(candidate_texts.select("text"), tokenizer, with_tokens=True)
    )


def _build_token_sets(
    texts: DataFrame, tokenizer: Tokenizer, with_tokens: bool
) -> DataFrame:
    """Replace `text` with its token set's `digest`, `size` and, optionally, `tokens`."""

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = tokenizer(batch["text"])
            digests = [
                blake2b(sets.values[start:end], digest_size=16).digest()
                for start, end in pairwise(sets.offsets.tolist())
            ]
            result = batch.drop_columns("text").append_column(
                "digest", pa.array(digests)
            )
            result = result.append_column("size", pa.array(sets.lengths))
            yield (
                result.append_column("tokens", sets.to_lists())
                if with_tokens
                else result
            )

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    ]
    added_fields = ["digest binary", "size long"] + ["tokens array<long>"] * with_tokens
    return map_batches(
        texts, tokenize_batches, ", ".join(passthrough_fields + added_fields)
    )


def _find_candidate_sets(
    texts: DataFrame, doc_sets: DataFrame, tokenizer: Tokenizer, threshold: Threshold
) -> DataFrame:
    """Return one `owner` for each set that shares enough tokens with the rest of the corpus to possibly match.

    This is the only step that shuffles every token, so tokens and the resulting counts are packed as 32-bit values
    into per-bucket packets. Token hash collisions and documents that share an owner can only add false positives,
    never drop a valid candidate.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_tokens = doc_sets.agg(F.sum("size")).first()[0] or 0
    num_buckets = num_partitions * (
        total_tokens // (num_partitions * TOKENS_PER_BUCKET) + 1
    )

    def apply_per_bucket(
        packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            packets.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    token_packets = map_batches(
        texts, partial(_build_token_packets, tokenizer, num_buckets), PACKET_SCHEMA
    )
    count_packets = apply_per_bucket(
        token_packets,
        lambda packets: _count_unshared_tokens(packets, num_partitions),
        PACKET_SCHEMA,
    )
    unshared_counts = apply_per_bucket(
        count_packets, _sum_unshared_counts, "owner long, private long"
    )
    token_counts = doc_sets.select("owner", "size").unionByName(
        unshared_counts, allowMissingColumns=True
    )
    shared_count = F.sum("size") - F.coalesce(F.sum("private"), F.lit(0))
    has_min_overlap = (
        shared_count * threshold.denominator >= F.min("size") * threshold.numerator
    )
    eligible_owners = (
        token_counts.groupBy("owner").agg(has_min_overlap.alias("able")).where("able")
    )
    candidates = skew_join(
        doc_sets.where("size > 0"), eligible_owners, "owner", "left_semi"
    )
    return store(
        candidates.groupBy("digest").agg(F.min("owner").alias("owner")).select("owner")
    )


def _build_token_packets(
    tokenizer: Tokenizer, num_buckets: int, batches: Batches
) -> Batches:
    """Pack tokens by bucket, emitting each at most twice per batch, which is enough to show that it is shared."""
    for batch in batches:
        sets = tokenizer(batch["text"])
        order = np.argsort(sets.values)
        emit_indices = np.sort(order[change_mask(sets.values[order], distance=2)])
        tokens = sets.values[emit_indices]
        yield _encode_packets(
            (tokens >> 32) % num_buckets,
            sets.spread(batch["owner"].to_numpy())[emit_indices],
            tokens,
        )


def _count_unshared_tokens(packets: pa.Table, num_buckets: int) -> pa.Table:
    """Count each owner's unshared tokens in one bucket, and return the counts as packets bucketed by owner."""
    owners, tokens = _decode_packets(packets)
    tokens, indices = _sort_pairs(tokens.astype(np.int64), np.arange(len(tokens)))
    is_run_start = change_mask(tokens)
    owners, counts = np.unique(
        owners[indices[is_run_start & np.append(is_run_start[1:], True)]],
        return_counts=True,
    )
    return pa.table(
        _encode_packets(
            mix64(owners.view(np.uint64)).view(np.int64) % num_buckets, owners, counts
        )
    )


def _sum_unshared_counts(packets: pa.Table) -> pa.Table:
    owners, counts = _decode_packets(packets)
    owners, owner_indices = np.unique(owners, return_inverse=True)
    return pa.table(
        {
            "owner": owners,
            "private": np.bincount(owner_indices, counts).astype(np.int64),
        }
    )


def _encode_packets(
    buckets: np.ndarray, owners: np.ndarray, payload: np.ndarray
) -> pa.RecordBatch:
    buckets, order = _sort_pairs(buckets, np.arange(len(buckets)))
    offsets = np.append(np.flatnonzero(change_mask(buckets)), len(order))
    list_arrays = [
        RaggedArray(values[order], offsets).to_lists()
        for values in (owners, payload.astype(np.int32))
    ]
    return pa.record_batch(
        [pa.array(buckets[offsets[:-1]], pa.int32()), *list_arrays],
        ["bucket", "owners", "numbers"],
    )


def _decode_packets(packets: pa.Table) -> list[np.ndarray]:
    return [
        packets[name].combine_chunks().flatten().to_numpy()
        for name in ("owners", "numbers")
    ]


def _sort_pairs(keys: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of 32-bit integers by packing them into 64 bits, which is several times faster than an argsort."""
    packed = np.sort(keys << 32 | indices)
    return packed >> 32, packed & 0xFFFFFFFF


@stores_result
def _order_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return a `node` per distinct set with its `digest`, `size`, shared `tokens` (rarest first) and `frequencies`."""
    sets = store(
        sets.dropDuplicates(["digest"]).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    node_tokens = sets.select("node", F.explode("tokens").alias("token"))
    frequencies = (
        node_tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("frequency", "token")))
    shared_tokens = (
        skew_join(node_tokens, frequencies, "token")
        .groupBy("node")
        .agg(sorted_tokens.alias("ranked"))
    )
    return shared_tokens.join(sets.drop("tokens"), "node").select(
        "node",
        "digest",
        "size",
        *alias_columns(
            tokens=F.col("ranked.token"), frequencies=F.col("ranked.frequency")
        ),
    )


def _build_postings(
    nodes: DataFrame, indexer: Indexer, threshold: Threshold
) -> DataFrame:
    """Build the inverted index. `typicality` (mean log token frequency) peaks at a near-duplicate cluster's centre."""

    def index_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            tokens = RaggedArray.of_lists(batch["tokens"])
            frequencies = batch["frequencies"].flatten().to_numpy()
            typicality = (
                np.bincount(tokens.rows(), np.log2(frequencies), len(sizes)) / sizes
            )
            rows, signatures, max_match_sizes = indexer(
                OrderedSets(sizes, tokens, frequencies), threshold
            )
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "typicality": typicality.astype(np.float32)[rows],
                    "node": batch["node"].to_numpy()[rows],
                    "size": sizes[rows],
                    "largest_partner": max_match_sizes,
                }
            )

    schema = (
        "signature long, typicality float, node long, size long, largest_partner long"
    )
    return store(map_batches(nodes.drop("digest"), index_batches, schema))


def _find_components(
    nodes: DataFrame, postings: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the `component` of every matched `node`. A pair is skipped only if it is already in the same component."""
    edges = literal_frame(nodes.sparkSession, [], "node long, neighbour long")
    components = edges.toDF("node", "component")
    num_pivots = 1
    while not postings.isEmpty():
        labelled = skew_join(postings, components, "node", "left")
        unresolved = store(
            _filter_unresolved_postings(
                labelled.withColumn("component", F.coalesce("component", "node"))
            )
        )
        if unresolved.isEmpty():
            break
        new_edges = store(
            _verify_pairs(
                _generate_candidate_pairs(unresolved, num_pivots), nodes, threshold
            ).drop("similarity")
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = linked_components(edges)
        postings = unresolved.where(F.col("members") > num_pivots + 1).select(
            postings.columns
        )
        num_pivots *= PIVOT_GROWTH
    return components


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose signature spans multiple components and that pass the signature group's size filter."""
    signature_stats = postings.groupBy("signature").agg(
        *alias_columns(
            members=F.count("*"),
            divided=F.min("component") < F.max("component"),
            main=F.max_by("component", "typicality"),
            least_size=F.min("size"),
            most_admitted=F.max("largest_partner"),
        )
    )
    within_size_bounds = (F.col("largest_partner") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_admitted")
    )
    return skew_join(postings, signature_stats.where("divided"), "signature").where(
        within_size_bounds
    )


def _generate_candidate_pairs(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Pair nodes outside a signature's main component with its pivots. In a small group, every member is a pivot."""
    pivot_bucket = F.when(F.col("members") <= num_pivots + 1, F.col("node")).otherwise(
        F.pmod(F.xxhash64("node"), F.lit(num_pivots))
    )
    num_salts = F.ceil(F.least("members", F.lit(num_pivots)) / PIVOTS_PER_TASK)
    most_typical = F.max(
        F.struct("typicality", "node", "size", "largest_partner", "component")
    )
    pivots = postings.groupBy("signature", "members", pivot_bucket).agg(
        most_typical.alias("pivot")
    )
    pivots = pivots.select(
        "signature", "pivot", F.pmod(F.hash("pivot.node"), num_salts).alias("salt")
    )
    probes = postings.where("component != main").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    pairs = skew_join(probes, pivots, ["signature", "salt"]).where(
        "component != pivot.component and size <= pivot.largest_partner and pivot.size <= largest_partner"
    )
    pair_columns = alias_columns(
        node=F.least("node", "pivot.node"), neighbour=F.greatest("node", "pivot.node")
    )
    return pairs.select(*pair_columns).distinct()


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: Threshold
) -> DataFrame:
    sets = nodes.select("node", "size", "tokens")
    joined = skew_join(
        skew_join(pairs, sets, "node"),
        sets.toDF("neighbour", "other_size", "other_tokens"),
        "neighbour",
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    total_size = F.col("size") + F.col("other_size")
    matches = joined.where(
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return matches.select(
        "node", "neighbour", (overlap / (total_size - overlap)).alias("similarity")
    )
