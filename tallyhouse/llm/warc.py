"""Write pages to WARC archives and read archives, reassembling segmented records.

All file I/O goes through Spark, so archives can be on any file system that Spark supports, and a failed task leaves
no partially written archive behind.
"""

import gzip
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import warc_format
from tallyhouse.llm.runtime import Batches, map_batches, map_rows, store, text_or_empty
from tallyhouse.llm.warc_format import BLANK_LINE, WarcRecord, get_int_field, record_id
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.scratch import working_space

PAGE_ID_FIELD = "Page-ID"
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, refers_to string, fields map<string, string>, "
    "segments long, payload binary, error string"
)
SEGMENT_SCHEMA = "origin string, number long, archive string, fields map<string, string>, block binary, error string"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Storage options for WARC archives.

    Attributes:
        revisit_bytes: Payloads of at least this size are deduplicated, with duplicates written as revisit records.
        segment_bytes: Blocks larger than this are split into a first segment and continuation records.
        chunk_bytes: Chunk size for HTTP chunked transfer encoding, or None to disable it.
        compression_level: The gzip level, from 1 (fastest) to 9 (smallest).
    """

    revisit_bytes: int = 100
    segment_bytes: int = 1 << 15
    chunk_bytes: int | None = 1 << 13
    compression_level: int = 1


def write_archives(
    pages: DataFrame,
    output_path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each row of `pages` as a record in `.warc.gz` files under a new `output_path`, one gzip member per record.

    The payload is `html` encoded as UTF-8, or empty if null. Payloads of at least `layout.revisit_bytes` are
    deduplicated: the row with the smallest `page_id` (nulls last) becomes a response and the rest become revisits,
    including exact duplicates of that row. The page ID is stored in `PAGE_ID_FIELD`. A null `url` is written as
    about:blank, and spaces and control characters are percent-encoded. Empty input gives a directory with no records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with working_space():
        members = map_batches(
            _plan_captures(pages, layout),
            partial(_build_gzip_members, layout, date),
            "member binary",
        )
        members.select(F.col("member").cast("string")).write.text(
            output_path, compression="none", lineSep="\0"
        )
    output_dir = Folder(pages.sparkSession, output_path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `.warc.gz` and `.warc` files into one `RECORD_SCHEMA` row per logical record.

    Segments are grouped by origin ID across files and ordered by segment number. Duplicate segments are dropped,
    preferring an intact copy to a truncated one. `payload` is the dechunked body for HTTP messages and the raw block
    otherwise. It is null for revisits (see `resolve_revisits`) and for records with an `error`: those that are
    truncated, have invalid framing, are missing a segment or don't match their declared total length.

    Compressed files are streamed. Uncompressed files are loaded whole, subject to Spark's 2 GB limit.
    """
    escaped_path = escape_glob(path)
    compressed = spark.read.text(
        escaped_path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(
        escaped_path, format="binaryFile", pathGlobFilter="*.warc"
    )
    archive = F.col("_metadata.file_path").alias("archive")
    fragments = compressed.select(
        archive,
        F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE)).alias("content"),
    )
    fragments = fragments.union(uncompressed.select(archive, "content"))

    segments = map_rows(fragments, _read_segments, SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "archive"
    )
    return map_rows(fragments, _read_unsegmented_records, RECORD_SCHEMA).union(
        map_rows(sorted_segments, _reassemble_segments, RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` from the record it refers to, or with nulls if that isn't in `records`."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"), *columns
    )
    revisits = records.where(is_revisit).drop(*columns)
    resolved = skew_join(
        revisits, originals.dropDuplicates(["refers_to"]), "refers_to", "left"
    )
    return records.where(~is_revisit).unionByName(resolved)


def _plan_captures(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Identify revisits using only page metadata, so that just one copy of each large payload is shuffled."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    is_small = F.length("payload") < layout.revisit_bytes
    page_index = pages.withColumn("payload", F.when(is_small, F.col("payload")))
    page_index = store(page_index.withColumn("serial", F.monotonically_increasing_id()))

    large_pages = page_index.where(F.col("payload").isNull()).drop("payload")
    precedence = F.struct(
        F.col("page_id").isNull().alias("nameless"), "page_id", "url", "serial"
    )
    originals = store(
        large_pages.groupBy("digest").agg(F.min(precedence).alias("original"))
    )
    revisits = skew_join(large_pages, originals, "digest").where(
        "serial != original.serial"
    )
    payloads = (
        pages.where(~is_small).select("digest", "payload").dropDuplicates(["digest"])
    )
    responses = (
        payloads.join(originals, "digest")
        .select("digest", "payload", "original.*")
        .drop("nameless")
    )
    responses = responses.unionByName(page_index.where(F.col("payload").isNotNull()))
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_gzip_members(layout: ArchiveLayout, date: str, batches: Batches) -> Batches:
    for batch in batches:
        members = [
            _gzip_without_trailing_zero(record, layout.compression_level)
            for capture in batch.to_pylist()
            for record in _serialize_capture(capture, layout, date)
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that isn't zero, an empty member
    is appended first.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _serialize_capture(
    capture: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(
            date, capture["digest"], capture["url"], capture["serial"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        PAGE_ID_FIELD: capture["page_id"],
    }
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = record_id(
            date, capture["digest"], original["url"], original["serial"]
        )
        fields["WARC-Refers-To-Target-URI"] = _sanitize_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
        block = b""
    else:
        fields["Content-Type"] = "application/http; msgtype=response"
        block = warc_format.build_http_response(capture["payload"], layout.chunk_bytes)
    return warc_format.serialize_record(fields, block, layout.segment_bytes)


def _sanitize_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _scan_archives(fragments: Iterable[dict]) -> Iterator[tuple[str, WarcRecord]]:
    """Yield (archive path, record) pairs. Neither archive format is split, so a task reads whole files in sequence."""
    for archive, rows in groupby(fragments, itemgetter("archive")):
        for record in warc_format.parse_records(row["content"] for row in rows):
            yield archive, record


def _is_segment(record: WarcRecord) -> bool:
    return (
        "warc-segment-number" in record.fields
        or "warc-segment-origin-id" in record.fields
    )


def _read_unsegmented_records(fragments: Iterable[dict]) -> Iterator[dict]:
    return (
        _decode_record(archive, record, 1)
        for archive, record in _scan_archives(fragments)
        if not _is_segment(record)
    )


def _read_segments(fragments: Iterable[dict]) -> Iterator[dict]:
    for archive, record in _scan_archives(fragments):
        if _is_segment(record):
            origin_id = record.fields.get(
                "warc-segment-origin-id"
            ) or record.fields.get("warc-record-id", archive)
            segment_number = get_int_field(record.fields, "warc-segment-number") or 0
            yield {
                "origin": origin_id,
                "number": segment_number,
                "archive": archive,
                **record._asdict(),
            }


def _deduplicate_segment_copies(copies: Iterable[dict]) -> list[dict]:
    """One of the copies of a segment, an intact one if there is any, or two intact ones that contradict each other."""
    selected = None
    for candidate in copies:
        if selected is None or (selected["error"] and not candidate["error"]):
            selected = candidate
        elif not candidate["error"] and candidate["block"] != selected["block"]:
            return [selected, candidate]
    return [selected]


def _reassemble_segments(sorted_segments: Iterable[dict]) -> Iterator[dict]:
    """Reassemble records from a sorted stream of segments, holding one record in memory regardless of duplicates."""
    for _, group in groupby(sorted_segments, itemgetter("origin")):
        segments = [
            version
            for _, copies in groupby(group, itemgetter("number"))
            for version in _deduplicate_segment_copies(copies)
        ]
        block = b"".join(segment["block"] for segment in segments)
        total_length = get_int_field(
            dict(segments[-1]["fields"]), "warc-segment-total-length"
        )
        if [segment["number"] for segment in segments] != list(
            range(1, len(segments) + 1)
        ) or total_length is None:
            error = "segments are missing or contradict each other"
        elif total_length != len(block):
            error = "the segments differ from their total length"
        else:
            error = next(
                (segment["error"] for segment in segments if segment["error"]), None
            )
        yield _decode_record(
            segments[0]["archive"],
            WarcRecord(dict(segments[0]["fields"]), block, error),
            len(segments),
        )


def _decode_record(archive: str, record: WarcRecord, segment_count: int) -> dict:
    fields, payload, error = record
    if error or fields.get("warc-type") == "revisit":
        payload = None
    elif payload and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        try:
            payload = warc_format.extract_http_body(payload)
        except ValueError as exc:
            payload, error = None, str(exc)
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
        "segments": segment_count,
        "payload": payload,
        "error": error,
    }
