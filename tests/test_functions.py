from datetime import date, datetime
from fractions import Fraction
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgersync.functions import codes, contacts, dates, money
from ledgersync.functions.positions import SOURCE_KEY, is_after, is_not_after
from ledgersync.storage.frames import create_literal_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, data_type, *rows, names="abc"):
    """Evaluate the expression on each row, given as a scalar or a tuple for columns a, b, c."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_literal_df(spark, rows, dict.fromkeys(names[: len(rows[0])], data_type))
    return [value for (value,) in df.select(expression).collect()]


def test_to_date_matches_python_dates(spark):
    def expected_date(key):
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    years = [999, 1000, 1582, 1900, 2000, 2024, 2026, 9999, 10000]
    keys = [
        y * 10_000 + m * 100 + d for y, m, d in product(years, range(14), range(100))
    ]
    keys += [0, -20260101, 2**31 - 1, -(2**31)]
    assert evaluate(spark, dates.to_date("a"), "int", *keys) == list(
        map(expected_date, keys)
    )


def test_parse_date_accepts_only_two_formats(spark):
    texts = [
        "20260105",
        "2026-01-05",
        "2026015",
        "2026-0105",
        "2026-02-30",
        "20260105\n",
        "",
        None,
    ]
    parsed = evaluate(spark, dates.parse_date("a"), "string", *texts)
    assert parsed == [date(2026, 1, 5)] * 2 + [None] * 6


def test_event_time_is_valid_during_dst_gap(spark):
    rows = [(20260308, 9000), (20260308, 86400), (20260308, -1), (20260230, 0)]
    timestamps = evaluate(spark, dates.event_time("a", "b"), "int", *rows)
    assert timestamps == [datetime(2026, 3, 8, 2, 30), None, None, None]


def test_round_half_even_uses_doubles_and_avoids_negative_zero(spark):
    rounded = evaluate(
        spark, money.round_half_even("a", 2), "double", 0.125, 1.015, -8.345, -0.001
    )
    assert list(map(str, rounded)) == ["0.12", "1.01", "-8.35", "0.0"]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(0, 10**7)), min_size=30
    )
)
def test_sale_cents_is_exact_when_intermediate_product_overflows(spark, rows):
    rows = [*rows, (500, 1), (1500, 1), (-2500, 1), (7_891_234_567_890_500, 19_991)]
    expected = [round(Fraction(qty * price, 1000)) for qty, price in rows]
    assert evaluate(spark, money.sale_cents("a", "b"), "bigint", *rows) == expected


@few_examples
@given(st.lists(st.tuples(*[st.integers(-(10**13), 10**13)] * 3), min_size=30))
def test_movement_value_is_the_nearest_double(spark, rows):
    expected = [
        (qty * price - 1000 * abs(discount)) / 100_000 for qty, price, discount in rows
    ]
    assert evaluate(spark, money.movement_value(*"abc"), "bigint", *rows) == expected


def test_is_after_uses_lexicographic_order(spark):
    keys = list(product(range(3), repeat=3))
    cursor = (1, 1, 1)
    actual = evaluate(spark, is_after(cursor), "int", *keys, names=SOURCE_KEY)
    assert actual == [key > cursor for key in keys]


def test_null_key_column_matters_only_when_preceding_columns_tie(spark):
    keys = [(2, None, None), (1, 2, None), (1, None, 9), (1, 1, None), (None, 9, 9)]
    actual = evaluate(spark, is_not_after((1, 1, 1)), "int", *keys, names=SOURCE_KEY)
    assert actual == [False, False, True, True, True]


def test_return_order_code(spark):
    cases = {
        "500/123": "500/12",
        "12345": "/12",
        "7/1/9": "7/1/",
        "": "/",
        "5/": "5/",
        None: None,
    }
    assert evaluate(spark, codes.return_order_code("a"), "string", *cases) == list(
        cases.values()
    )


def test_product_number_accepts_only_digits(spark):
    cases = {"  101": 101, "0101 ": 101, "0" * 30 + "7": 7}
    cases |= dict.fromkeys(
        ["101A", "+101", "101\n", "\t101", "1.0", "9" * 30, "", None]
    )
    assert evaluate(spark, codes.product_number("a"), "string", *cases) == list(
        cases.values()
    )


def test_format_phone_truncates_parts_and_propagates_nulls(spark):
    rows = [("119", "9876543210"), ("", ""), (None, "1")]
    formatted = evaluate(spark, contacts.format_phone("a", "b"), "string", *rows)
    assert formatted == ["(11)987654321", "()", None]


def test_name_key_ignores_case_whitespace_and_precomposed_or_combining_accents(spark):
    names = ["Jos\u00e9 A\u00e7o", " JOSE\u0301  AC\u0327O, "]
    assert (
        evaluate(spark, contacts.name_key(col("a")), "string", *names)
        == ["joseaco"] * 2
    )
