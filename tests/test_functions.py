import hashlib
from datetime import date, timedelta

from pyspark.sql import functions as F

from tallyhouse import functions as fn
from tallyhouse.operators.frames import literal_frame
from tests.support import at


def evaluate_expression(spark, expression, data_type, values):
    df = literal_frame(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_whole_days_are_truncated_toward_zero(spark):
    start = at("2018-01-01 23:00:00")
    end_times = [
        start + timedelta(hours=hours)
        for hours in (-25, -24, -23, 2, 23.999999, 24, 216)
    ]
    assert evaluate_expression(
        spark, fn.whole_days(F.lit(start), "x"), "timestamp", [*end_times, None]
    ) == [-1, -1, 0, 0, 0, 1, 9, None]


def test_utc_day_rolls_over_at_midnight_including_before_epoch(spark):
    timestamps = [
        "2018-01-01 23:59:59.999999",
        "2018-01-02",
        "1969-12-31 23:59:59",
        "9999-12-30 23:59:59.999999",
    ]
    assert evaluate_expression(
        spark, fn.utc_day("x"), "timestamp", map(at, timestamps)
    ) == [at(text).date() for text in timestamps]


def test_sunday_week_matches_strftime(spark):
    days = [date(2015, 12, 20) + timedelta(days=n) for n in range(7 * 366)]
    assert evaluate_expression(spark, fn.sunday_week("x"), "date", days) == [
        int(day.strftime("%U")) for day in days
    ]


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    texts = [
        "\t\N{NO-BREAK SPACE} a  b\r\n\N{IDEOGRAPHIC SPACE}",
        " ",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    assert evaluate_expression(spark, fn.trim_whitespace("x"), "string", texts) == [
        "a  b",
        "",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_surrogate_keys_are_md5_and_never_null(spark):
    key_for_value, key_for_null = evaluate_expression(
        spark, fn.surrogate_key("x", F.lit(7)), "string", ["ação", None]
    )
    assert key_for_value == hashlib.md5("ação-7".encode()).hexdigest()
    assert len(key_for_null) == 32 and key_for_null != key_for_value


def test_money_sum_is_exact(spark):
    assert evaluate_expression(
        spark, fn.money_sum("x"), "double", [0.1, 0.2, -0.3, None]
    ) == [0.0]
    assert evaluate_expression(
        spark, fn.money_sum("x"), "double", [0.01] * 1000 + [1e12]
    ) == [1e12 + 10]
    assert evaluate_expression(spark, fn.money_sum("x"), "double", [None]) == [None]


def test_division_by_zero_returns_null(spark):
    assert evaluate_expression(
        spark, fn.percent(F.lit(1), "x"), "bigint", [0, 4, None]
    ) == [None, 25.0, None]
    assert evaluate_expression(
        spark, fn.growth_pct(F.lit(3), "x"), "bigint", [0, 2]
    ) == [None, 50.0]


def test_threshold_rules_use_first_match_and_default_on_null(spark):
    values = [10, 9, 5, 4, None]
    assert evaluate_expression(
        spark, fn.at_least("x", {10: "a", 5: "b"}, "c"), "bigint", values
    ) == list("abbcc")
    assert evaluate_expression(
        spark, fn.above("x", {9: "a", 5: "b"}, "c"), "bigint", values
    ) == list("abccc")
    assert evaluate_expression(
        spark, fn.below("x", {5: "a", 10: "b"}, "c"), "bigint", values
    ) == list("cbbac")


def test_set_digest_ignores_order_and_nulls(spark):
    sets = [["a", "b"], ["b", None, "a"], ["a"], [None]]
    original, reordered, subset, empty = (
        evaluate_expression(spark, fn.set_digest("x"), "string", members)[0]
        for members in sets
    )
    assert original == reordered != subset
    assert empty is None
