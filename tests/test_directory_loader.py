import gzip
import hashlib

import pytest

from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources import exports
from tallyhouse.sources.raw import RAW_SCHEMAS
from tests.support import at, rows

SELLERS_CSV = "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01310,são paulo,SP\ns2,,,\n"

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded\t",
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    'say "hi", twice',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#no comment",
    "007",
    "ação 😍",
    "\N{BYTE ORDER MARK}x",
    "x" * 20_000,
]


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "csv").mkdir()
    return tmp_path / "csv", str(tmp_path / "raw")


@pytest.fixture
def awkward_reviews(spark):
    reviews = [
        (text, "o", -(2**63), text, text, at("2018-01-02 03:04:05.000006"), None)
        for text in EDGE_CASE_STRINGS
    ]
    return literal_frame(spark, reviews * 2, RAW_SCHEMAS["order_reviews_raw"])


def get_load_statuses(loads):
    return {load.table_name: load.status for load in loads}


def test_backup_reports_round_trip_mismatch(spark, tmp_path):
    """In a single-column CSV, a null row is indistinguishable from an empty line."""
    notes_df = literal_frame(spark, [("a",), (None,)], "note string")
    (backup,) = exports.back_up(
        spark, lambda _: notes_df, ["notes"], str(tmp_path), "raw"
    )
    assert "differ" in backup.error
