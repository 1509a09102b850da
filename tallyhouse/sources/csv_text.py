"""Strict RFC 4180 parsing of CSV file contents stored in a string column, using native Spark expressions.

Spark's `from_csv` parses a single record and tolerates stray and unclosed quotes, which a loader must reject. Here
LF or CRLF ends a record outside quotes, and a leading byte-order mark and empty lines are ignored. All regex
quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampType

from tallyhouse.functions.columns import ColumnOrName, as_column

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^",]*+)'
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FRACTIONAL_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def _content_without_bom() -> Column:
    return F.regexp_replace(F.coalesce("content", F.lit("")), r"\A\x{FEFF}", "")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each file's `content`, adding `problem` (null if well formed) and `record_count` columns.

    Properly quoted fields are masked with a placeholder, so any remaining quote is invalid and lines and commas
    can be counted directly. The record count excludes the header.
    """
    masked = F.regexp_replace(
        _content_without_bom(), rf"(?<![^,\n]){QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)", "q"
    )
    lines = F.array_remove(F.split("_bare", r"\r?\n"), "")
    comma_counts = F.transform(
        lines,
        lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))),
    )
    error = (
        F.when(F.size("_commas") == 0, "no header")
        .when(F.col("_bare").contains('"'), "broken quoting")
        .when(
            F.array_min("_commas") != F.array_max("_commas"),
            "a record's field count differs from the header's",
        )
    )
    return (
        files_df.withColumn("_bare", masked)
        .withColumn("_commas", comma_counts)
        .withColumns(
            {
                "problem": error,
                "record_count": F.greatest(F.size("_commas") - 1, F.lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop("_bare", "_commas")
    )


def parse_header() -> Column:
    """Parse the first record of a well-formed `content` column into an array of fields."""
    return fields(F.regexp_extract(_content_without_bom(), RECORD_PATTERN, 0))


def default_column_names(count: int) -> list[str]:
    return [f"column_{position}" for position in range(1, count + 1)]


def content_from_header(skip_leading_rows: int) -> Column:
    """Return `content` starting at its header, which is the last skipped row.

    If no rows are skipped, prepend a header of `default_column_names`.
    """
    if skip_leading_rows > 0:
        preamble_pattern = (
            rf"\A(?:(?:\r?\n)*+{RECORD_PATTERN}){{0,{skip_leading_rows - 1}}}+"
        )
        return F.regexp_replace(_content_without_bom(), preamble_pattern, "")
    names = F.transform(
        parse_header(),
        lambda _, index: F.concat(F.lit("column_"), (index + 1).cast("string")),
    )
    return F.when(
        _content_without_bom().rlike(RECORD_PATTERN),
        F.concat(F.array_join(names, ","), F.lit("\n"), _content_without_bom()),
    )


def split_records(files_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Explode `content` into one row per `record`, with its `record_number` (0 for the header).

    Records are rebalanced, so a very large file is parsed and written by many tasks. Records with the same values
    in `partition_cols` go to the same task where size allows.
    """
    records = F.posexplode(
        F.regexp_extract_all(_content_without_bom(), F.lit(RECORD_PATTERN), 0)
    ).alias("record_number", "record")
    return (
        files_df.select("*", records).drop("content").hint("rebalance", *partition_cols)
    )


def has_valid_quoting(record: ColumnOrName) -> Column:
    return as_column(record).rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def fields(record: ColumnOrName, keep_empty_strings: bool = False) -> Column:
    """Split a record with valid quoting into unquoted fields.

    Empty fields become null, as does `""` unless `keep_empty_strings` is set.
    """
    null_values = [""] if keep_empty_strings else ["", '""']

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin(null_values), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
        ),
        unquote,
    )


def cast_field(
    field: ColumnOrName, data_type: DataType, timestamp_pattern: str = TIMESTAMP_PATTERN
) -> Column:
    """Cast a field to `data_type`, returning null for invalid values. Timestamps are parsed as UTC."""
    field = as_column(field)
    if data_type == LongType():
        field = F.when(field.rlike(INTEGER_PATTERN), field)
    elif data_type == TimestampType():
        field = F.when(field.rlike(timestamp_pattern), F.concat(field, F.lit("Z")))
    return field.try_cast(data_type)
