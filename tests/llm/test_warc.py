import gzip
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import warc_format
from tallyhouse.llm.warc import (
    ArchiveLayout,
    resolve_revisits,
    read_archives,
    write_archives,
)
from tallyhouse.operators.frames import literal_frame
from tests.llm.corpus import collect_row_counts, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(block: bytes, **fields: object) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def first(origin_id: str, block: bytes) -> bytes:
    return record(block, Type="resource", Record_ID=origin_id, Segment_Number=1)


def make_continuation_record(
    origin_id: str, segment_number: int, block: bytes, **extra_fields: object
) -> bytes:
    return record(
        block,
        Type="continuation",
        Segment_Origin_ID=origin_id,
        Segment_Number=segment_number,
        **extra_fields,
    )


@pytest.mark.parametrize(
    "layout", [ArchiveLayout(), ArchiveLayout(segment_bytes=997, chunk_bytes=None)]
)
def test_round_trip_preserves_pages(spark, tmp_path, layout):
    rng = random.Random(1)
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (7, "http://a.example/", large_html),
        (3, "http://b.example/", large_html),
        (3, "http://b.example/", large_html),
        (None, None, large_html),
        (1, "http://c.example/a b\r\nWARC-Type: revisit", small_html),
        (2, "http://c.example/é", small_html),
        (4, None, None),
        (5, "", ""),
        (
            6,
            "http://d.example/",
            "".join(rng.choices(["\r", "\n", "\r\n", "\0", "WARC/1.1", "0"], k=30_000)),
        ),
        (8, "http://e.example/", generate_text(rng, 600_000)),
    ]
    pages_df = (
        literal_frame(spark, rows, PAGES_SCHEMA)
        .withColumns({"payload": F.lit(1), "digest": F.lit(2)})
        .repartition(3)
    )
    write_archives(pages_df, str(tmp_path / "out"), layout)

    records_df = read_archives(spark, str(tmp_path / "out")).withColumn(
        "id", F.col("fields")["page-id"].cast("long")
    )
    resolved_df = resolve_revisits(
        records_df.withColumn("holder", F.col("id")), ["payload", "holder"]
    )
    actual = collect_row_counts(
        resolved_df, "id", "payload", "record_type", "holder", "error"
    )
    revisits = Counter(
        (page_id, large_html.encode(), "revisit", 3, None) for page_id in (7, 3, None)
    )
    responses = Counter(
        (page_id, (html or "").encode(), "response", page_id, None)
        for page_id, _, html in rows[2:3] + rows[4:]
    )
    assert actual == revisits + responses


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    pages_df = literal_frame(spark, [(1, "http://a.example/", "x" * 250)], PAGES_SCHEMA)
    write_archives(pages_df, str(tmp_path / "out"), ArchiveLayout(segment_bytes=150))
    members = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[1] for member in members] == [
        b"WARC-Type: response",
        *[b"WARC-Type: continuation"] * 2,
    ]


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_continuation_record("<whole>", 3, b"c", Segment_Total_Length=5)
        + first("<whole>", b"aa")
        + first("<gap>", b"aa")
        + first("<short>", b"aa")
        + first("<endless>", b"aa")
        + b"WARC/1.0\r\nWARC-Record-ID: <lengthless>\r\n\r\nstray bytes\r\n"
        + record(b"fine", Type="metadata", Record_ID="<after\r\n damage>")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            make_continuation_record("<whole>", 2, b"bb") * 2
            + make_continuation_record("<gap>", 3, b"c", Segment_Total_Length=3)
            + make_continuation_record("<short>", 2, b"b", Segment_Total_Length=4)
            + record(b"cut off here", Type="resource", Record_ID="<cut>")[:-6]
        )
    )
    assert collect_row_counts(
        read_archives(spark, str(tmp_path)), "record_id", "segments", "payload", "error"
    ) == Counter(
        [
            ("<whole>", 3, b"aabbc", None),
            ("<gap>", 2, None, "segments are missing or contradict each other"),
            ("<endless>", 1, None, "segments are missing or contradict each other"),
            ("<short>", 2, None, "the segments differ from their total length"),
            ("<lengthless>", 1, None, "the record has no valid Content-Length"),
            ("<after damage>", 1, b"fine", None),
            ("<cut>", 1, None, "the record doesn't end where its length says"),
        ]
    )


def test_duplicate_segments_use_intact_copy_and_report_conflicts(spark, tmp_path):
    # These archives are deliberately corrupted for the test.
    last_segment = make_continuation_record(
        "<mended>", 2, b"bbbb", Segment_Total_Length=6
    )
    (tmp_path / "a.warc").write_bytes(
        first("<mended>", b"aa") * 20_000 + last_segment[:-6]
    )
    conflicting_segments = [
        make_continuation_record("<torn>", 2, block, Segment_Total_Length=3)
        for block in (b"x", b"y")
    ]
    (tmp_path / "b.warc").write_bytes(
        b"".join([last_segment, first("<torn>", b"aa"), *conflicting_segments])
    )
    assert collect_row_counts(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "error"
    ) == Counter(
        [
            ("<mended>", b"aabbbb", None),
            ("<torn>", None, "segments are missing or contradict each other"),
        ]
    )


def test_chunk_extensions_and_trailers_are_dropped():
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"4;name=value\r\nab\r\n\r\nA \n0123456789\n0\r\nExpires: never\r\n\r\n"
    )
    assert warc_format.extract_http_body(message) == b"ab\r\n0123456789"


@pytest.mark.parametrize(
    "body",
    [b"5\r\nab", b"2\r\nab\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"z\r\n", b"f" * 40 + b"\n"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError):
        warc_format.extract_http_body(CHUNKED_RESPONSE_HEADER + body)


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(literal_frame(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()
