"""Learn a toxicity lexicon from labelled documents in any language.

A *marker* is a word or stem that rarely occurs in non-toxic text. A term's weight is the posterior probability that it
is a marker, given its counts in toxic and non-toxic examples, discounted if it only co-occurs with much stronger terms.
Finally, all weights are calibrated to minimize training error at the default threshold.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    map_column,
    map_rows,
    store,
)
from tallyhouse.llm.toxicity import SEED_LEXICON, TOXICITY_THRESHOLD, Lexicon
from tallyhouse.llm.words import shingle_sets
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.scratch import working_space

STEM_LENGTHS = (4, 5, 6, 7)
# Priors: the fraction of terms that are markers, and the fraction of documents containing a marker that are toxic.
MARKER_PRIOR = 0.001
MARKER_PRECISION = 0.9
# A term keeps its full weight if its evidence averages at least this fraction of the strongest co-occurring term's.
RELATIVE_EVIDENCE_SATURATION = 0.25
MIN_WEIGHT = 0.05
# Number of score buckets between 0 and 1 used in the threshold search.
SCORE_STEPS = 100


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = 200_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend `seed_lexicon` with terms that predict `toxic` = 1, and update its weights from the labels.

    Labels with a null id, a null value or no matching document are ignored, and conflicting labels resolve to toxic.
    Exact duplicates and most near duplicates count as one example, so that their incidental words don't appear
    predictive. If either class has no examples, `seed_lexicon` is returned unchanged.

    Args:
        max_examples: Maximum number of labelled ids to train on. Larger inputs are sampled by hash.
        max_terms: Maximum number of new terms, ranked by evidence. With `seed_lexicon`, this bounds the lexicon size.
    """
    with working_space():
        examples = store(_build_training_examples(docs, labels, max_examples))
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return seed_lexicon
        evidence = _compute_log_likelihood_ratios(
            examples,
            class_counts[True] / sum(class_counts.values()),
            seed_lexicon,
            max_terms,
        )
        candidate_lexicon = Lexicon(
            {term: value for term, value in evidence.items() if value > 0},
            seed_lexicon.exceptions,
        )
        relative_evidence = map_rows(
            examples.where("toxic"),
            partial(_compute_relative_evidence, candidate_lexicon),
            "term string, standing double",
        )
        relative_evidence = dict(
            relative_evidence.groupBy("term").agg(F.avg("standing")).collect()
        )
        return _calibrate_lexicon(
            Lexicon(
                _compute_term_weights(evidence, relative_evidence, seed_lexicon),
                seed_lexicon.exceptions,
            ),
            examples,
        )


def _compute_term_weights(
    evidence: dict[str, float],
    relative_evidence: dict[str, float],
    seed_lexicon: Lexicon,
) -> dict[str, float]:
    learned_weights = {
        term: _compute_posterior(MARKER_PRIOR, evidence[term])
        * min(ratio / RELATIVE_EVIDENCE_SATURATION, 1)
        for term, ratio in relative_evidence.items()
    }
    updated_seed_weights = {
        term: _compute_posterior(min(weight, 1), evidence.get(term, 0))
        for term, weight in seed_lexicon.weights.items()
    }
    return {
        term: round(weight, 6)
        for term, weight in (learned_weights | updated_seed_weights).items()
        if weight >= MIN_WEIGHT
    }


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Rescale weights so the cutoff with the fewest errors maps to `TOXICITY_THRESHOLD`; ties go to the closest cutoff."""
    scored = examples.select(
        "toxic", F.floor(lexicon.score("text") * SCORE_STEPS).alias("step")
    )
    histogram = scored.groupBy("toxic", "step").count().collect()

    def compute_cost(cutoff: int) -> tuple[int, float]:
        misclassified = sum(
            count for toxic, step, count in histogram if toxic != (step >= cutoff)
        )
        return misclassified, abs(cutoff / SCORE_STEPS - TOXICITY_THRESHOLD)

    scale = math.log(1 - TOXICITY_THRESHOLD) / math.log(
        1 - min(range(1, SCORE_STEPS), key=compute_cost) / SCORE_STEPS
    )
    return Lexicon(
        {term: weight * scale for term, weight in lexicon.weights.items()},
        lexicon.exceptions,
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.withColumn(
        "family", map_column(_compute_minhashes, "long", F.col("text"))
    )
    text = F.min(F.col("text").cast("binary")).alias("text")
    return examples.groupBy("family", "toxic").agg(text).drop("family")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text. Two texts collide with probability equal to their Jaccard similarity."""
    shingles = shingle_sets(texts, 5)
    return pa.array(
        np.append(shingles.values, 0)[
            np.where(shingles.lengths > 0, shingles.offsets[:-1], -1)
        ]
    )


def _compute_log_likelihood_ratios(
    examples: DataFrame, toxic_rate: float, seed_lexicon: Lexicon, max_terms: int
) -> dict[str, float]:
    """Compute each term's evidence: the log-likelihood ratio of its counts for a marker versus a neutral term."""
    precision = max(MARKER_PRECISION, (1 + toxic_rate) / 2)
    example_evidence = F.when(F.col("toxic"), math.log(precision / toxic_rate))
    example_evidence = example_evidence.otherwise(
        math.log((1 - precision) / (1 - toxic_rate))
    )
    counts = map_batches(
        examples,
        partial(_count_terms, seed_lexicon),
        "term string, toxic boolean, examples long",
    )
    terms = counts.groupBy("term").agg(
        *alias_columns(evidence=F.sum(F.col("examples") * example_evidence))
    )
    is_seed_term = F.col("term").isin(list(seed_lexicon.weights))
    terms = terms.where(
        is_seed_term | (F.col("evidence") >= math.log(MIN_WEIGHT / MARKER_PRIOR))
    )
    ranked_terms = terms.orderBy(
        is_seed_term.desc(), F.round("evidence", 6).desc(), "term"
    )
    return dict(ranked_terms.limit(len(seed_lexicon.weights) + max_terms).collect())


def _count_terms(seed_lexicon: Lexicon, batches: Batches) -> Batches:
    """Count terms by class. Within an example, a word counts once and a stem counts once per distinct word form."""
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for example in batch.to_pylist():
            words = _tokenize_example(example)
            whole_words = {f" {word} " for word in set(words)}.difference(
                seed_lexicon.weights
            )
            stems = [
                word[: length + 1]
                for length in STEM_LENGTHS
                for word in whole_words
                if len(word) > length + 1
            ]
            counts[example["toxic"]].update(
                term
                for term in chain(whole_words, stems)
                if term not in seed_lexicon.weights
            )
            counts[example["toxic"]].update(set(seed_lexicon.hits(words)))
        for toxic, term_counts in counts.items():
            yield pa.record_batch(
                {
                    "term": pa.array(list(term_counts), pa.string()),
                    "toxic": np.full(len(term_counts), toxic),
                    "examples": np.fromiter(term_counts.values(), np.int64),
                }
            )


def _compute_relative_evidence(
    candidate_lexicon: Lexicon, examples: Iterator[dict]
) -> Iterator[dict]:
    """Yield each term's evidence as a fraction of the maximum evidence in the same example."""
    for example in examples:
        term_evidence = {
            term: candidate_lexicon.weights[term]
            for term in candidate_lexicon.hits(_tokenize_example(example))
        }
        max_evidence = max(term_evidence.values(), default=0)
        yield from (
            {"term": term, "standing": evidence / max_evidence}
            for term, evidence in term_evidence.items()
        )


def _tokenize_example(example: dict) -> list[str]:
    return normalize_words(example["text"].decode(errors="replace"))


def _compute_posterior(prior: float, evidence: float) -> float:
    """Apply Bayes' rule, with `evidence` given as a log-likelihood ratio."""
    inverse_likelihood_ratio = math.exp(min(-evidence, 500))
    return prior / (prior + (1 - prior) * inverse_likelihood_ratio) if prior else 0.0
