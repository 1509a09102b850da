"""Jobs that run each operator with its default parameters on a full table in a corpus directory.

The directory contains `documents.parquet`, `pages.parquet` and `labels.parquet`, each a file or a directory of part files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    exact_dedup,
    licenses,
    ngram_join,
    packing,
    passage_dedup,
    tokens,
    warc,
)
from tallyhouse.llm.lexicon_learning import learn_lexicon
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.piece_codec import SentencePieceCodec
from tallyhouse.llm.runtime import store, stores_result, text_or_empty
from tallyhouse.llm.toxicity import TOXICITY_THRESHOLD, Lexicon
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.scratch import new_temp_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096

# Equivalent DuckDB queries, used as reference implementations in tests.
ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest from pages
), judged as (
    select *, payload_bytes >= 100 and row_number() over same > 1 as is_revisit, first(page_id) over same as original
    from payloads window same as (partition by payload_digest order by page_id nulls last)
)
select page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') as record_type,
    if(is_revisit, original, null) as refers_to
from judged
"""
EXACT_DUPLICATES_SQL = """
with texts as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
)
select doc_id, max(doc_id) over (partition by text) as keep_id, count(*) over (partition by text) as group_size,
    row_number() over (partition by text order by doc_id desc nulls last) = 1 as kept, sha256(text) as text_sha256
from texts
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


@stores_result
def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's payload size, digest and revisit target."""
    archive_dir = f"{new_temp_folder(spark)}/archives"
    warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    page_id = F.col("fields")[warc.PAGE_ID_FIELD.lower()].cast("long")
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        *alias_columns(page_id=page_id, holder=page_id, **payload_columns),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder")).alias(
        "refers_to"
    )
    resolved = warc.resolve_revisits(store(records), ["holder", *payload_columns])
    return resolved.select("page_id", *payload_columns, "record_type", refers_to)


def piece_ids(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    codec = SentencePieceCodec(
        spark, tokens.resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    docs = read_table(spark, corpus_dir, "documents")
    encoded = docs.select(
        "doc_id", codec.encode_and_verify("text").alias("coded")
    ).select("doc_id", "coded.*")
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents"))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate group."""
    groups = ngram_join.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    groups = exact_dedup.duplicate_groups(spark, f"{corpus_dir}/documents.parquet")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def packed_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document's tokens in the packed training sequences."""
    return build_packing_manifest(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document piece with its start position, token id checksum, sequence id and offset."""
    tokenizer_path = tokens.resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH, uncased_words=True
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return duplicate passage metrics for each document, with a digest of the text left after removing those passages."""
    metrics = alias_columns(
        n_bytes=F.octet_length(text_or_empty("document.text")).cast("long"),
        n_removed=F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2(F.array_join(F.col("kept").cast("array<string>"), ""), 256),
    )
    return passage_dedup.find_duplicate_spans(
        read_table(spark, corpus_dir, "documents")
    ).select("document.doc_id", *metrics)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, corpus_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents held out from training for evaluation."""
    docs = read_table(spark, corpus_dir, "documents")
    score = learn_corpus_lexicon(spark, corpus_dir).score("text")
    scored = docs.select("doc_id", *alias_columns(held_out=is_held_out(), score=score))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def learn_corpus_lexicon(spark: SparkSession, corpus_dir: str) -> Lexicon:
    """Learn a lexicon from the corpus labels, excluding the holdout set."""
    labels = read_table(spark, corpus_dir, "labels").where(~is_held_out())
    return learn_lexicon(read_table(spark, corpus_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 25% of ids and is false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
