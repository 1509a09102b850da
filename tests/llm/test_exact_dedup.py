import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from tallyhouse.llm.exact_dedup import (
    ExactDeduplicator,
    duplicate_groups,
    duplicate_groups_of,
)
from tallyhouse.llm.selection import filter_by_decisions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    to_lowercase_bytes,
    generate_text,
)


def write_input_file(path: Path, rows: list[tuple]) -> str:
    path.parent.mkdir(exist_ok=True)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "digest": ids, "_metadata": ids}),
        path,
        row_group_size=4,
    )
    return str(path)


def expected_groups(rows: list[tuple]) -> Counter:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(to_lowercase_bytes(text), []).append(doc_id)
    decisions = Counter()
    for ids in ids_by_text.values():
        *dropped_ids, keep_id = sorted(
            ids, key=lambda doc_id: (doc_id is not None, doc_id)
        )
        decisions.update(
            [
                (keep_id, keep_id, len(ids), True),
                *((doc_id, keep_id, len(ids), False) for doc_id in dropped_ids),
            ]
        )
    return decisions


def test_groups_duplicates_in_single_file(spark, tmp_path):
    long_text = generate_text(random.Random(1), 300_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text),
        (3, long_text + "."),
        (4, "É"),
        (5, "é"),
        (6, "one "),
    ]
    groups = duplicate_groups(
        spark, write_input_file(tmp_path / "odd [name], 100%.parquet", rows)
    )
    assert collect_row_counts(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(rows)
    assert collect_row_counts(groups, "doc_id", "digest") == Counter(
        (id_, sha256(to_lowercase_bytes(text)).hexdigest()) for id_, text in rows
    )


def test_recovers_state_after_failure_and_handles_hash_collisions(
    spark, tmp_path, stop_before_commit
):
    first_batch = [(5, "aaa"), (6, "bbb"), (7, "AAA")]
    second_batch = [(1, "aaa"), (9, "BBB"), (2, "ccc"), (3, "dddd")]
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "state"), digest=lambda content: str(len(content))
    )
    input_dir = tmp_path / "inbox"

    write_input_file(input_dir / "z.parquet", first_batch)
    deduplicator.start(str(input_dir)).awaitTermination()
    write_input_file(input_dir / "a.parquet", second_batch)
    stop_before_commit("log")
    with pytest.raises(StreamingQueryException):
        deduplicator.start(str(input_dir)).awaitTermination()
    deduplicator.start(str(input_dir)).awaitTermination()

    assert collect_row_counts(
        deduplicator.groups(), "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(first_batch + second_batch)
    assert collect_row_counts(
        deduplicator.log.read().where("is_copy"), "doc_id", "first_id"
    ) == Counter([(7, 5), (1, 5)])


def test_completed_stream_closes_state_stores(spark, tmp_path):
    def list_open_state_stores() -> set[Path]:
        return set(Path(SparkFiles.getRootDirectory()).parent.glob("StateStoreId*"))

    rows = [(1, "aaa"), (2, "AAA"), (3, "bbb")]
    initial_stores = list_open_state_stores()
    source_path = write_input_file(tmp_path / "documents.parquet", rows)
    groups = duplicate_groups(spark, source_path)
    assert list_open_state_stores() <= initial_stores
    assert collect_row_counts(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(rows)

    running_query = ExactDeduplicator(spark, str(tmp_path / "state")).start(
        source_path, interval="1 second"
    )
    try:
        running_query.processAllAvailable()
        assert list_open_state_stores() - initial_stores
    finally:
        running_query.stop()


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated = filter_by_decisions(docs, duplicate_groups_of(docs))
    assert deduplicated.columns == docs.columns
    dropped_rows = [
        (900, None),
        (None, None),
        (903, "One"),
        (906, "the same row, twice over and no more"),
    ]
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) - Counter(dropped_rows)


def test_empty_input_returns_no_groups(spark):
    assert duplicate_groups_of(create_documents_df(spark, [])).isEmpty()
