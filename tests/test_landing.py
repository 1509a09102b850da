from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import literal_frame
from tallyhouse.sources import csv_text, jobs, landing
from tallyhouse.sources.raw import FEED_SCHEMAS
from tallyhouse.sources.table import Table
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    rows,
    collect_tuples,
    write_tables,
)


def parse_csv_reference(text):
    """Parse strict CSV character by character and return its records, or None if the quoting is malformed."""
    records = []
    record = []
    field = ""
    state = "start"
    chars = [*text, "end"]
    for char, next_char in zip(chars, [*chars[1:], None]):
        if state == "quoted":
            if char == "end":
                return None
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == "\r" and next_char == "\n":
            continue
        elif char in (",", "\n", "end"):
            if char == "," or record or state != "start":
                record.append(field or None)
            if char != "," and record:
                records, record = [*records, record], []
            field, state = "", "start"
        elif char == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return records


def make_landing_files_df(spark, *files):
    file_rows = [
        (file_id, f"drop/{name}", at("2018-01-01"), text)
        for file_id, (name, text) in enumerate(files)
    ]
    return literal_frame(spark, file_rows, FEED_SCHEMAS["landing_files"])


def test_csv_parsing_matches_reference_parser_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n\r', repeat=length)
    ]
    parsed = {text: parse_csv_reference(text) for text in texts}
    expected = {
        text: records
        for text, records in parsed.items()
        if records and len(set(map(len, records))) == 1
    }

    files_df = literal_frame(
        spark, [(text, text) for text in texts], "text string, content string"
    ).repartition(4)
    valid_df = csv_text.validate_files(files_df).where(F.isnull("problem"))
    counts = dict(valid_df.select("text", "record_count").collect())
    assert counts == {text: len(records) - 1 for text, records in expected.items()}
    actual_rows = (
        csv_text.split_records(valid_df)
        .select("text", "record_number", csv_text.fields("record"))
        .collect()
    )
    assert {
        (text, record_number): fields for text, record_number, fields in actual_rows
    } == {
        (text, record_number): fields
        for text, records in expected.items()
        for record_number, fields in enumerate(records)
    }
    malformed_rows = (
        csv_text.split_records(files_df)
        .where(~csv_text.has_valid_quoting("record"))
        .select("text")
        .collect()
    )
    assert {text for (text,) in malformed_rows} == {
        text for text, records in parsed.items() if records is None
    }


def test_megabyte_sized_field_is_not_truncated(spark):
    message = 'a ""quoted"" word,\n' * 100_000
    tables = landing.parse_records_by_table(
        make_landing_files_df(spark, ("notes.csv", f'note\n"{message}"'))
    )
    assert tables["notes_raw"].first().note == message.replace('""', '"')


def test_review_file_load_is_idempotent_and_records_rejection_reasons(
    spark, odd_dir, tmp_path, stop_before_commit
):
    stop_before_commit("delivered_reviews_raw")
    with pytest.raises(Stopped):
        jobs.load_review_files(spark, odd_dir, str(tmp_path))
    jobs.load_review_files(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        jobs.load_review_files(spark, odd_dir, str(tmp_path)),
        "load_review_files",
        odd_dir,
    )

    rejects = Table(spark, f"{tmp_path}/rejected_review_files").read().collect()
    assert len(rejects) == len({reject.file_id for reject in rejects})
    assert {reject.reason for reject in rejects} == {
        "no header",
        "broken quoting",
        "not 7 fields",
        "review_score doesn't parse",
        "review_creation_date doesn't parse",
        "review_answer_timestamp doesn't parse",
    }


def test_schema_inference_uses_all_values_and_skips_invalid_files(spark, tmp_path):
    header = "n,x,zip,flag,day,at,bad_day,none\n"
    contents = [
        header + '-5,1,13000,TRUE,2016-02-29,2018-01-02 03:04:05,2018-02-28,""\n',
        header + "0,-2.50,01310,false,,,2018-02-30,\n",
        "n\n1\n",
        header + "1,2\n",
    ]
    files = [
        {"file_id": n, "source_file": "a/things.csv", "content": text}
        for n, text in enumerate(contents)
    ]
    report_df = jobs.load_inferred_types(
        spark, write_tables(tmp_path / "raw", landing_files=files), str(tmp_path)
    )
    assert collect_tuples(
        report_df.select("data_type", "row_count", "null_count", "value_sum")
    ) == [
        ("bigint", 2, 0, -5),
        ("double", 2, 0, -1.5),
        ("string", 2, 0, None),
        ("boolean", 2, 0, None),
        ("date", 2, 1, None),
        ("timestamp", 2, 1, None),
        ("string", 2, 0, None),
        ("string", 2, 2, None),
    ]
    assert sorted(
        row.file_id
        for row in Table(spark, f"{tmp_path}/files_left_out").read().collect()
    ) == [2, 3]


@pytest.mark.parametrize(
    "skipped, content, name",
    [(0, "1\n2", "column_1"), (2, '"a\ntitle",x\n\nn\n1\n2', "n")],
)
def test_leading_rows_are_skipped(spark, tmp_path, skipped, content, name):
    raw_dir = write_tables(
        tmp_path,
        landing_files=[{"file_id": 1, "source_file": "things.csv", "content": content}],
    )
    report_df = jobs.load_inferred_types(spark, raw_dir, skip_leading_rows=skipped)
    assert collect_tuples(report_df) == [("things_raw", 1, name, "bigint", 2, 0, 3)]
