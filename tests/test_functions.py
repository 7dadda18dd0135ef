import re
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, source
from tillhouse.functions import money, parsing, text
from tillhouse.functions.hashing import concat_fields

pytestmark = pytest.mark.usefixtures("spark")


def assert_parses(parser, expected):
    input_df = make_df("cell string", [(cell,) for cell in expected])
    assert dict(input_df.select("cell", parser("cell")).collect()) == expected


def test_read_integer_accepts_only_plain_32_bit_integers():
    invalid = ["2147483648", "2.5", "2.", "1e2", "two", "\t2", "2\n", "٣", "", None]
    valid = {"007": 7, " +3 ": 3, "-2": -2, "2147483647": 2**31 - 1}
    assert_parses(parsing.read_integer, valid | dict.fromkeys(invalid))


def test_read_price_rounds_half_up_to_cents():
    valid = {
        ".5": "0.50",
        "1.005": "1.01",
        "1.004" + "9" * 50: "1.00",
        "-0.004": "0.00",
    }
    invalid = ["99999999.995", "$5", "1,50", "NaN", "."]
    expected = {cell: Decimal(price) for cell, price in valid.items()}
    assert_parses(parsing.read_price, expected | dict.fromkeys(invalid))


def test_read_discount_accepts_fractions_and_percentages():
    valid = {
        "10%": "0.1",
        "7.5%": "0.075",
        "100%": "1",
        "-5%": "0.05",
        "save 12.345 %": "0.1235",
        "0.33335": "0.3334",
        "-0.05": "-0.05",
    }
    expected = {cell: Decimal(fraction) for cell, fraction in valid.items()}
    invalid = ["15", "1000%", "%", "none", None]
    assert_parses(parsing.read_discount, expected | dict.fromkeys(invalid))


def test_date_and_timestamp_parsing_rejects_invalid_values_and_formats():
    invalid = [
        "2023-02-29 10:00:00",
        "0000-01-01 10:00:00",
        "2024-02-29T10:00:00",
        "2024-02-29",
    ]
    leap_day = {"2024-02-29 10:00:00": datetime(2024, 2, 29, 10)}
    assert_parses(parsing.read_timestamp, leap_day | dict.fromkeys(invalid))
    assert_parses(
        parsing.read_date, {"2024-02-29": date(2024, 2, 29), "2024-2-9": None}
    )


def reference_parse_decimal(cell, scale, limit, shift=0):
    """Parse a plain number with Python's decimal module; return None if invalid or out of range."""
    if not re.fullmatch(r" *[+-]?[0-9.]+ *", cell):
        return None
    context = Context(prec=200, rounding=ROUND_HALF_UP)
    with suppress(ArithmeticError):
        number = context.quantize(
            context.scaleb(Decimal(cell), shift), Decimal(10) ** -scale
        )
        return number if abs(number) < limit else None


def test_numeric_parsing_matches_python_decimal_for_any_length():
    integer_parts = [
        "",
        "0",
        "9",
        "999",
        "99999999",
        "2147483647",
        "2147483649",
        "0" * 45 + "7",
        "8" * 45,
    ]
    fractional_parts = [
        "",
        ".",
        ".0",
        ".005",
        ".994" + "9" * 45,
        ".99995",
        "." + "0" * 45 + "1",
        ".1.2",
    ]
    combinations = product(
        ["", " ", "+", " -", "--"],
        integer_parts,
        fractional_parts,
        ["", " ", "%", "e1"],
    )
    cells = list(map("".join, combinations))

    def reference_parse_discount(cell):
        if "%" not in cell:
            return reference_parse_decimal(cell, 4, 10)
        first_number = re.search(r"[0-9]+(\.[0-9]+)?", cell)
        return first_number and reference_parse_decimal(
            first_number[0], 4, 10, shift=-2
        )

    expected_integers = {
        cell: None if "." in cell else reference_parse_decimal(cell, 0, 2**31)
        for cell in cells
    }
    assert_parses(parsing.read_integer, expected_integers)
    assert_parses(
        parsing.read_price,
        {cell: reference_parse_decimal(cell, 2, 10**8) for cell in cells},
    )
    assert_parses(
        parsing.read_discount, {cell: reference_parse_discount(cell) for cell in cells}
    )


def test_read_timestamp_matches_python_datetime():
    years = ["0000", "0002", "1582", "1900", "2000", "9999"]
    days = ["00-10", "02-28", "02-29", "04-31", "10-10", "12-00", "12-31", "13-01"]
    times = ["00:00:00", "23:59:59", "23:59:60", "23:60:00", "24:00:00"]
    expected = dict.fromkeys(
        f"{year}-{day} {time}" for year, day, time in product(years, days, times)
    )
    for cell in expected:
        with suppress(ValueError):
            expected[cell] = datetime.fromisoformat(cell)
    assert_parses(parsing.read_timestamp, expected)


def test_standard_status_normalizes_known_aliases():
    expected = {
        " Done ": "completed",
        "In Transit": "shipped",
        "WEIRD": "weird",
        None: None,
    }
    assert_parses(text.standard_status, expected)


def test_standard_segment_uses_default_without_exact_match():
    assert_parses(
        text.standard_segment,
        {"Gold": "Gold", "gold": "New", "VIP": "New", None: "New"},
    )


def test_proper_name_splits_words_only_on_spaces():
    expected = {
        " o'neil MC-DONALD ": "O'neil Mc-donald",
        "éva\tb": "Éva\tb",
        " ": "",
        None: None,
    }
    assert_parses(text.proper_name, expected)


def test_proper_name_uses_unicode_title_case():
    assert_parses(text.proper_name, {"ǆemal ǄEMAL": "ǅemal ǅemal", "ßa": "Ssa"})


def test_concat_fields_treats_nulls_as_empty_or_skips_them():
    input_df = make_df("a string, b string, c string", [("x", None, "")])
    result_df = input_df.select(
        concat_fields("abc"), concat_fields("abc", skip_nulls=True)
    )
    assert tuple(result_df.first()) == ("x||", "x|")


def test_sales_totals_are_exact_at_max_quantity_and_price():
    quantity = 2**31 - 1
    price = Decimal("99999999.99")
    discount_rate = Decimal("0.3333")
    order = {"quantity": quantity, "unit_price": price, "discount_pct": discount_rate}
    totals = source("order_history", order, order).agg(*money.sales_totals()).first()
    assert totals.net_amount == 2 * quantity * price * (1 - discount_rate)
    assert totals.tax_amount == totals.net_amount * Decimal("0.08")


def test_safe_divide_returns_null_for_zero_or_null_denominator():
    input_df = make_df("top int, bottom int", [(1, 4), (1, 0), (1, None)])
    assert [
        row[0]
        for row in input_df.select(money.safe_divide("top", F.col("bottom"))).collect()
    ] == [
        0.25,
        None,
        None,
    ]
