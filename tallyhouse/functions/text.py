"""Expressions for text cleaning and hash key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Code points with the Unicode White_Space property. Spark's built-in trim only removes the ASCII space.
WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code_point)
    for first, last in WHITESPACE_RANGES
    for code_point in range(first, last + 1)
)

# The null placeholder used by dbt_utils, so that surrogate keys match those generated in SQL warehouses.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def surrogate_key(*key_cols: ColumnOrName) -> Column:
    """Return the hex MD5 of the natural key columns joined by '-'. Nulls are replaced with a placeholder."""
    key_parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_KEY_PART))
        for column in key_cols
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def set_digest(column: ColumnOrName) -> Column:
    """Aggregate function: return an order-independent 128-bit hash of a set, or null if empty. Values must be distinct."""
    column = as_column(column)
    low, high = (
        F.hex(F.bit_xor(F.when(column.isNotNull(), F.xxhash64(F.lit(seed), column))))
        for seed in (1, 2)
    )
    return F.concat(F.lit("#"), low, F.lit("-"), high)
