from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources.scratch import materialize, get_shared_folder, working_space
from tallyhouse.sources.table import (
    Batch,
    Layout,
    MissingTableError,
    SchemaChangeError,
    Table,
)
from tests.support import Stopped, collect_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2018, 1, day) for day in (1, 2, 3))
DAILY_LAYOUT = Layout("day", ("id",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/new folder/sales")


@pytest.fixture
def sales(spark):
    return lambda *rows: literal_frame(
        spark, rows, "id string, day date, amount bigint"
    )


def read_sorted_rows(table):
    return sorted(collect_tuples(table.read()), key=repr)


def test_missing_table_error_includes_table_name(table):
    assert not table.exists()
    with pytest.raises(MissingTableError, match="sales"):
        table.read()


def test_write_modes(table, sales):
    row = ("a", MONDAY, 1)
    assert table.load(sales(), "empty") and table.load(sales(row), "empty")
    assert not table.load(sales(("b", MONDAY, 2)), "empty")
    assert table.load(sales(row), "append") and read_sorted_rows(table) == [row, row]
    assert table.load(sales(row), "truncate") and read_sorted_rows(table) == [row]
    with pytest.raises(ValueError, match="overwrite"):
        table.load(sales(row), "overwrite")


@pytest.mark.parametrize("mode", ["append", "truncate"])
def test_failed_or_interrupted_write_leaves_table_unchanged(
    table, sales, stop_before_commit, mode
):
    table.replace(sales(("a", MONDAY, 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.load(
            sales(("b", MONDAY, 1), ("c", MONDAY, 0)).withColumn(
                "amount", F.expr("1 div amount")
            ),
            mode,
        )
    stop_before_commit("sales")
    with pytest.raises(Stopped):
        table.load(sales(("d", MONDAY, 1)), mode)
    assert read_sorted_rows(table) == [("a", MONDAY, 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(table, sales):
    table.replace(sales(("a", MONDAY, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") + 1))
    assert (snapshot_df.first().amount, table.read().first().amount) == (1, 2)


def test_merge_rewrites_only_affected_partitions(table, sales):
    table.replace(
        sales(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3), ("d", None, 4)),
        DAILY_LAYOUT,
    )
    initial_folders = set(table.folders())
    table.merge(
        sales(("b", WEDNESDAY, 20), ("e", WEDNESDAY, 5)),
        ["id"],
        displaced=sales(("c", None, None)),
    )

    assert read_sorted_rows(table) == [
        ("a", MONDAY, 1),
        ("b", WEDNESDAY, 20),
        ("d", None, 4),
        ("e", WEDNESDAY, 5),
    ]
    unchanged_folders = initial_folders & set(table.folders())
    assert [folder.split("/")[1] for folder in unchanged_folders] == ["day=2018-01-01"]
    assert set(table.superseded_folders()) == initial_folders - unchanged_folders
    assert all(Path(table.path, folder).exists() for folder in initial_folders)


def test_empty_partitioned_table_preserves_schema_and_layout(table, sales):
    table.replace(sales(), DAILY_LAYOUT)
    assert table.read().dtypes == sales().dtypes and read_sorted_rows(table) == []
    table.merge(sales(("a", MONDAY, 1)), ["id"])
    assert table.folders()[0].endswith("day=2018-01-01")


@pytest.mark.parametrize("change", ["string(amount) as amount", "amount as renamed"])
def test_schema_changes_are_rejected(table, sales, change):
    table.replace(sales(("a", MONDAY, 1)))
    changed_df = sales(("b", MONDAY, 2)).selectExpr("id", "day", change)
    with pytest.raises(SchemaChangeError, match="amount"):
        table.merge(changed_df, ["id"])
    with pytest.raises(SchemaChangeError, match="amount"):
        table.append(changed_df)
    assert read_sorted_rows(table) == [("a", MONDAY, 1)]


def test_append_with_add_columns_evolves_schema(table, sales):
    table.append(sales(("a", MONDAY, 1)))
    table.append(
        sales(("b", MONDAY, 2)).selectExpr("id", "'x' as note"), add_columns=True
    )
    assert read_sorted_rows(table) == [("a", MONDAY, 1, None), ("b", None, None, "x")]


def test_batch_append_is_idempotent_per_feed(table, sales):
    for batch in [
        Batch("left", 0),
        Batch("left", 1),
        Batch("right", 0),
        Batch("left", 1),
        Batch("left", 0),
    ]:
        table.append(sales((batch.feed, MONDAY, batch.number)), batch)
    assert read_sorted_rows(table) == [
        ("left", MONDAY, 0),
        ("left", MONDAY, 1),
        ("right", MONDAY, 0),
    ]


def test_materialize_writes_to_shared_folder(spark, sales):
    materialized_df = materialize(sales(("a", MONDAY, 1)))
    assert materialized_df.count() == 1
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_working_space_cleans_up_only_its_own_files(sales):
    def check_files_exist(df):
        return [Path(path.removeprefix("file://")).exists() for path in df.inputFiles()]

    before_df = materialize(sales(("a", MONDAY, 1)))
    with working_space():
        scoped_df = materialize(before_df)
    after_df = materialize(before_df)
    assert (
        all(check_files_exist(before_df))
        and all(check_files_exist(after_df))
        and not any(check_files_exist(scoped_df))
    )


def test_read_returns_latest_version_after_each_commit(table, sales):
    for version in range(1, 10):
        table.replace(sales(("a", MONDAY, version)))
        assert read_sorted_rows(table) == [("a", MONDAY, version)]


def test_read_last_day_ignores_null_partition(table, sales):
    table.replace(
        sales(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)), DAILY_LAYOUT
    )
    table.append(sales(("d", TUESDAY, 4)))
    assert sorted(collect_tuples(table.read_last_day())) == [
        ("b", TUESDAY, 2),
        ("d", TUESDAY, 4),
    ]


def test_small_appends_are_compacted(table, sales, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.table.APPENDS_PER_COMPACTION", 3)
    for number in range(5):
        table.append(sales(("a", MONDAY, number)))
    assert len(table.folders()) == 2
    assert read_sorted_rows(table) == [("a", MONDAY, number) for number in range(5)]


def test_truncate_preserves_layout(table, sales):
    table.replace(sales(("a", MONDAY, 1)), DAILY_LAYOUT)
    table.load(sales(("b", TUESDAY, 2)), "truncate")
    assert [folder.split("/")[1] for folder in table.folders()] == ["day=2018-01-02"]


def test_merge_with_remote_filesystem_settings(table, sales, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.files.Folder.is_local", lambda _: False)
    table.replace(
        sales(("a", MONDAY, 1), ("b", MONDAY, 2), ("c", None, 3)), DAILY_LAYOUT
    )
    table.merge(sales(("c", MONDAY, 4)), ["id"])
    assert read_sorted_rows(table) == [
        ("a", MONDAY, 1),
        ("b", MONDAY, 2),
        ("c", MONDAY, 4),
    ]
    assert len(table.read().inputFiles()) == 1
