from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from aislewise.functions import text, times
from aislewise.functions.ratios import rounded_percent, rounded_ratio
from tests.support import utc_time, get_query_plan, collect_sorted_rows, table


def evaluate(spark, expression, schema, rows):
    return table(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()


def test_ratio_rounds_half_to_even(spark):
    cases = {
        (2675, 1000): 2.68,
        (2665, 1000): 2.66,
        (1, 8): 0.12,
        (3, 8): 0.38,
        (-1, 8): -0.12,
        (5, 0): None,
    }
    assert evaluate(
        spark, rounded_ratio(col("n"), col("d")), "n long, d long", list(cases)
    ) == list(cases.values())


def test_ratio_just_above_half_rounds_up_beyond_bigint_range(spark):
    rows = [(Decimal(10**29 + 125 * 10**14 + offset), 10**17) for offset in (0, 1)]
    ratios = evaluate(
        spark, rounded_ratio(col("n"), col("d")), "n decimal(32,0), d long", rows
    )
    assert ratios == [10**12 + 0.12, 10**12 + 0.13]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 80_000)), min_size=50
    )
)
def test_percentages_match_exact_fractions(spark, pairs):
    expected = [
        float(round(Fraction(100 * numerator, denominator), 2))
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(spark, rounded_percent(col("n"), col("d")), "n long, d long", pairs)
        == expected
    )


def test_date_conversion_and_timestamp_formatting_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc)
    rows = [
        (utc_time("04-05 13:59:59.999"),),
        (utc_time("03-31 23:59:59.999"),),
        (before_epoch,),
    ]
    assert evaluate(spark, times.utc_date("t"), "t timestamp", rows) == [
        ts.date() for (ts,) in rows
    ]
    assert evaluate(spark, times.format_utc_timestamp("t"), "t timestamp", rows) == [
        f"{ts:%F %T}" for (ts,) in rows
    ]
    assert evaluate(
        spark, times.instant(date(2025, 2, 1)), "t timestamp", rows[:1]
    ) == [utc_time("02-01 00:00:00")]


def test_counts_minute_boundaries_crossed(spark):
    rows = [
        (utc_time("01-01 10:00:59"), utc_time("01-01 10:05:00")),
        (utc_time("01-01 10:01:00"), utc_time("01-01 10:00:59")),
    ]
    assert evaluate(
        spark, times.count_minute_boundaries("a", "b"), "a timestamp, b timestamp", rows
    ) == [5, -1]


def test_parse_signed_int(spark):
    cases = {" +007 ": 7, "-3": -3, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "7.0", "\t7", "7\n", "-"]
    )
    assert evaluate(
        spark, text.parse_signed_int(col("s")), "s string", list(zip(cases))
    ) == list(cases.values())


def test_parse_csv_line(spark):
    long_field = 'a""' * 50_000
    cases = {
        "a, b ,": ["a", " b ", ""],
        '"x, ""y""",""': ['x, "y"', ""],
        '5" pot,\\': ['5" pot', "\\"],
        '"open,1': None,
        '"a"b,1': None,
        f'"{long_field}",1': ['a"' * 50_000, "1"],
    }
    assert evaluate(
        spark, text.parse_csv_line(col("s")), "s string", list(zip(cases))
    ) == list(cases.values())


def test_split_list_strips_only_spaces(spark):
    assert evaluate(
        spark, text.split_list(col("s")), "s string", [(" a ,, ,\tb,a",)]
    ) == [["a", "\tb", "a"]]


def test_ratios_are_exact_across_decimal_fallback_threshold(spark):
    pairs = [
        (numerator, denominator)
        for numerator in (-2675, 0, 2675, 2665, 10**16, 10**16 + 1, 2**63 - 1)
        for denominator in (1000, 2**60)
    ]
    df = table(spark, pairs, "top long, bottom long").repartition(1)
    ratios_df = df.withColumn("ratio", rounded_ratio(col("top"), col("bottom")))
    assert collect_sorted_rows(ratios_df) == sorted(
        (a, b, float(round(Fraction(100 * a, b))) / 100) for a, b in pairs
    )
    assert "as bigint) * 100" in get_query_plan(ratios_df)
