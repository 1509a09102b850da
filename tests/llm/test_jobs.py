"""Tests for the jobs and the pipeline, using a synthetic corpus with known cases and the sample corpus."""

import html
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tallyhouse.llm import cli, jobs
from tallyhouse.llm.runtime import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    apply_random_edits,
    generate_text,
    compute_expected_repeated_spans,
)
from tests.support import assert_frame_equal, data_dir, run_sql


def build_test_corpus() -> list[tuple]:
    rng = random.Random(1)
    exact_dup_text = generate_text(rng, 100)
    near_dup_text = generate_text(rng, 200)
    passage = generate_text(rng, 90)
    return [
        (1, f"{generate_text(rng, 30)} you stup1d m0ron"),
        (2, exact_dup_text),
        (3, exact_dup_text.replace("a", "A")),
        (4, near_dup_text),
        (5, apply_random_edits(rng, near_dup_text, 2)),
        (6, f"{generate_text(rng, 80)} ü{passage}é"),
        (7, f"{generate_text(rng, 80)} ¼{passage}è"),
        (8, passage),
        (9, generate_text(rng, 6000)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*build_test_corpus())
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "labels": {"doc_id": [1, 2, 4, 9, None], "toxic": [1, 0, 0, None, 1]},
        "pages": {
            "page_id": [*ids, 0, 10],
            "url": ["u"] * len(ids) + [None] * 2,
            "html": [*texts, *texts[:2]],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.archived_pages, jobs.ARCHIVED_PAGES_SQL),
        (jobs.exact_duplicates, jobs.EXACT_DUPLICATES_SQL),
    ],
    ids=["archived_pages", "exact_duplicates"],
)
def test_jobs_match_reference_sql(spark, corpus_dir, job, statement):
    assert_frame_equal(
        job(spark, corpus_dir), run_sql(statement, corpus_dir, ["documents", "pages"])
    )


def test_repeated_passages_hashes_retained_bytes(spark, corpus_dir):
    rows, expected = build_test_corpus(), Counter()
    for (doc_id, text), spans in zip(
        rows, compute_expected_repeated_spans([text for _, text in rows], 400)
    ):
        content = (text or "").encode()
        retained = bytes(
            byte
            for offset, byte in enumerate(content)
            if not any(start <= offset < end for start, end in spans)
        )
        expected[
            doc_id,
            len(content),
            len(content) - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        ] += 1
    assert collect_row_counts(jobs.repeated_passages(spark, corpus_dir)) == expected


def test_tokenization_round_trips_all_texts(spark, corpus_dir):
    encoded = jobs.piece_ids(spark, corpus_dir).selectExpr(
        "doc_id", "round_trip", "n_tokens > 0 as has_ids"
    )
    assert collect_row_counts(encoded) == Counter(
        (doc_id, True, bool(text)) for doc_id, text in build_test_corpus()
    )


def test_cli_writes_output_and_refuses_to_overwrite(spark, corpus_dir, tmp_path):
    args = ["page_texts", "--corpus", corpus_dir, "--to", str(tmp_path / "texts")]
    cli.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
    assert collect_row_counts(spark.read.parquet(args[-1])) == collect_row_counts(
        jobs.page_texts(spark, corpus_dir)
    )


def test_toxicity_error_rates_on_held_out_labels(spark):
    """5% of the sample's toxic documents are garbled text with no insults, which a lexicon cannot detect."""
    sample_dir = data_dir("sf0.1")
    scored_rows = (
        jobs.toxicity_scores(spark, sample_dir)
        .join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion_matrix[0, 1] <= 0.03 * confusion_matrix[1, 1]
        and confusion_matrix[1, 0] <= 0.08 * confusion_matrix[1, 1]
    )


def test_extracts_article_text_from_sample_pages(spark):
    pages = pq.read_table(f"{data_dir('sf0.1')}/pages.parquet").to_pylist()

    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*?)(</article>|$)", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    actual = dict(
        jobs.page_texts(spark, data_dir("sf0.1")).select("page_id", "text").collect()
    )
    assert [
        page["page_id"]
        for page in pages
        if actual[page["page_id"]] != extract_article(page["html"])
    ] == []


def test_each_stage_affects_only_expected_documents(spark, corpus_dir):
    docs = create_documents_df(spark, build_test_corpus())
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = []
    for _, stage in filter_stages:
        input_docs, docs = docs, store(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(input_docs, "doc_id")
                - collect_row_counts(docs, "doc_id")
            }
        )
    assert dropped_ids_by_stage == [{1}, {2, 900, 903, 906, None}, {5}, {8}]
    assert {
        doc_id
        for doc_id, _ in collect_row_counts(docs, "doc_id", "text")
        - Counter(build_test_corpus())
    } == {6, 7}
    assert collect_row_counts(
        pack_stage(spark, docs, corpus_dir).where("piece = 0"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(
    spark, corpus_dir
):
    long_passage, short_passage = (
        " ".join(f"{prefix}{n}" for n in range(num_words))
        for prefix, num_words in [("p", 51), ("q", 50)]
    )
    unchanged_rows = [
        (3, f"five {short_passage} six"),
        (4, f"seven {short_passage} eight"),
    ]
    docs = create_documents_df(
        spark,
        [
            (1, f"one {long_passage} two"),
            (2, f"three {long_passage} four"),
            *unchanged_rows,
        ],
    )
    actual = corpus_pipeline.cut_repeated_passages(spark, docs, corpus_dir)
    assert collect_row_counts(actual, "doc_id", "text") == Counter(
        [(1, "one  two"), (2, "three  four"), *unchanged_rows]
    )


def test_empty_corpus_returns_no_sequences(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
