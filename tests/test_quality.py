import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.frames import literal_frame
from tallyhouse.quality import guards, jobs
from tallyhouse.quality.declarations import ALL_CHECKS
from tallyhouse.sources.jobs import raw_table_profile
from tallyhouse.sources.table import MissingTableError, Table
from tests.support import collect_tuples, write_tables


@pytest.fixture
def lookup(spark):
    parcels = [
        ("a", 1, 5),
        ("a", 1, 11),
        ("a", None, None),
        ("a", None, 0),
        ("b", 2, -1),
        (None, 3, 10),
        (None, 4, 10),
    ]
    return {
        "parcels": literal_frame(
            spark, parcels, "depot string, slot bigint, kilos bigint"
        ),
        "depots": literal_frame(spark, [("b",), ("b",), (None,)], "depot string"),
    }.__getitem__


def test_declared_checks_have_unique_keys():
    key_counts = Counter(
        (model, check.column, check.name)
        for model, checks in ALL_CHECKS.items()
        for check in checks
    )
    assert len(key_counts) == key_counts.total() == 199


def test_full_suite_includes_results_of_subset_jobs(spark, built):
    full_df = jobs.full_check_suite(spark, built.raw_dir, built.root)
    assert collect_tuples(full_df.groupBy("error", "suite_verdict").count()) == [
        (None, "fail", 199)
    ]
    for job in (jobs.warehouse_checks, jobs.mart_range_checks):
        subset_df = job(spark, built.raw_dir, built.root)
        assert subset_df.exceptAll(full_df.select(subset_df.columns)).isEmpty()


def test_audit_results_are_stored(spark, odd_dir, tmp_path):
    orphans_df = jobs.dq_orphan_keys(spark, odd_dir, str(tmp_path))
    assert (
        Table(spark, f"{tmp_path}/check_failures/dq_orphan_keys").read().count()
        == orphans_df.count()
        > 0
    )


def test_guard_errors_identify_dataframe_and_violation(lookup):
    parcels = lookup("parcels")
    assert (
        guards.require_no_nulls(
            guards.require_rows(parcels.dropna(), "parcels"), ["slot"], "parcels"
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="parcels is empty"):
        guards.require_rows(parcels.limit(0), "parcels")
    with pytest.raises(ValueError, match="parcels lacks the required columns colour"):
        guards.require_columns(parcels, ["slot", "colour"], "parcels")
    with pytest.raises(ValueError, match=r"slot \(2\), kilos \(1\)"):
        guards.require_no_nulls(parcels, ["slot", "kilos"], "parcels")


def test_profiling_warns_on_bad_data_and_raises_on_missing_columns_or_tables(
    spark, tmp_path, caplog
):
    raw_dir = write_tables(tmp_path, sellers_raw=[{"seller_city": "rio"}])
    raw_table_profile(spark, raw_dir)
    assert "orders_raw is empty" in caplog.text
    assert "sellers_raw has 1 nulls in the required column seller_id" in caplog.text

    pq.write_table(
        pa.table({"seller_id": ["s"]}),
        tmp_path / "sellers_raw.parquet" / "part-0.parquet",
    )
    with pytest.raises(
        ValueError,
        match="sellers_raw lacks the required columns seller_zip_code_prefix",
    ):
        raw_table_profile(spark, raw_dir)
    with pytest.raises(MissingTableError, match="orders_raw"):
        raw_table_profile(spark, str(tmp_path / "nowhere"))
