"""Turn a raw corpus into packed training sequences: toxicity filtering, three deduplication stages, then packing.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, including any extra ones. Null and empty texts are treated as equal, non-toxic and having
no words. Repeated rows count as duplicates, ids may be null or non-unique, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, jobs, ngram_join, passage_dedup
from tallyhouse.llm.runtime import stores_result
from tallyhouse.llm.selection import mark_first_per_group, filter_by_decisions
from tallyhouse.llm.toxicity import TOXICITY_THRESHOLD

# Spans with more words than this count as passages even if the words are short, as they don't repeat by chance.
MAX_PHRASE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on the corpus's labelled documents."""
    lexicon = jobs.learn_corpus_lexicon(spark, sf_dir)
    return docs.where(lexicon.score("text") < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the one with the largest id."""
    return filter_by_decisions(docs, exact_dedup.duplicate_groups_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return filter_by_decisions(
        docs, mark_first_per_group(ngram_join.find_near_duplicate_groups(docs))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that still occurs more than once, and drop documents left empty."""
    return passage_dedup.remove_duplicate_spans(
        docs, length_column="n_chars", words=MAX_PHRASE_WORDS + 1
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet for the next stage to read."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs
