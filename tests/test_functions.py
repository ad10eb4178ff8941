from __future__ import annotations

import math
import random
import sys
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.domain import TYPE_RULES
from rooftally.functions import dates, hashing, listings, numbers, text


@pytest.fixture
def evaluate(frame):
    """Evaluate a column expression on scalar inputs or argument tuples of a single SQL type."""

    def evaluate_expression(expression, inputs, sql_type="string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        column_names = [f"c{index}" for index in range(len(rows[0]))]
        df = frame(rows, ", ".join(f"{name} {sql_type}" for name in column_names))
        return [
            row[0] for row in df.select(expression(*map(F.col, column_names))).collect()
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases, sql_type="string"):
        assert (
            dict(zip(cases, evaluate(expression, cases, sql_type), strict=True))
            == cases
        )

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    padded = {
        f"{left}a{space}b{right}": f"a{space}b"
        for space in spaces
        for left, right in ((space, ""), ("", space))
    }
    check(
        text.strip,
        {
            **padded,
            "": "",
            None: None,
            "\u200bx": "\u200bx",
            "à": "à",
            "~x~": "~x~",
            " 🏡 ": "🏡",
        },
    )


def test_title_case_capitalizes_after_any_non_letter(check):
    cases = {
        "semi-detached house": "Semi-Detached House",
        "l'hospitalet": "L'Hospitalet",
        "KING'S LYNN": "King'S Lynn",
        "ÁVILA": "Ávila",
        "3rd st.john": "3Rd St.John",
        "a\u0301vila": "A\u0301Vila",
        " two  spaces\n": " Two  Spaces\n",
        "alfonso-Ⅻ": "Alfonso-Ⅻ",
        "": "",
        None: None,
    }
    check(text.title_case, cases)
    check(lambda value: text.title_case(value, ["KING'S LYNN"]), cases)


def test_title_case_matches_python_on_random_text(evaluate):
    rng = random.Random(1)
    samples = [
        "".join(rng.choices("abZYñÉ -'.3\t\xa0\u0301🏡", k=rng.randrange(12)))
        for _ in range(2000)
    ]
    samples.append("Long Text-" * 20_000 + "x y")
    assert evaluate(text.title_case, samples) == [sample.title() for sample in samples]


def test_marker_to_null_requires_exact_match(check):
    unchanged = {value: value for value in (" NA", "none", "NAN", None)}
    check(
        lambda _: text.marker_to_null("c0"),
        {**dict.fromkeys(["", "N/A", "nan", *text.MISSING_MARKERS]), **unchanged},
    )


def test_parse_number_accepts_only_plain_finite_decimals(check):
    invalid = [
        "85 m²",
        "1,5",
        "3d",
        "2f",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "0x1p3",
        ".",
        "",
        "\xa012",
        "١",
        None,
    ]
    check(
        numbers.parse_number,
        {
            " 12 ": 12.0,
            "1e3": 1000.0,
            "-.5": -0.5,
            "+8.": 8.0,
            **dict.fromkeys(invalid),
        },
    )


def test_parse_amount_keeps_only_digits(check):
    cases = {
        "€ 525.000": 525_000.0,
        "£1,250,000": 1_250_000.0,
        "85 m²": 85.0,
        "1.234,56": 123_456.0,
        "-5": 5.0,
    }
    check(numbers.parse_amount, {**cases, "on request": None, "": None, None: None})


def test_round_to_cents_matches_numpy(evaluate):
    amounts = (np.arange(-2000, 2000) * 0.005).tolist()
    assert (
        evaluate(numbers.round_to_cents, amounts, "double")
        == np.round(amounts, 2).tolist()
    )


def test_unit_price_rounds_half_even_and_is_null_for_zero_area(check):
    check(
        numbers.unit_price,
        {(1.0, 8.0): 0.12, (3.0, 8.0): 0.38, (1.0, 0.0): None, (None, 2.0): None},
        "double",
    )


def test_finite_maps_nan_and_infinity_to_null(evaluate):
    assert evaluate(
        numbers.finite, [math.nan, math.inf, -math.inf, None, -1e308], "double"
    ) == [None] * 4 + [-1e308]


def test_round_mean_rounds_half_up_despite_floating_point_error(check):
    check(
        numbers.round_mean,
        {math.nextafter(812_345.675, 0): 812_345.68, 0.004999: 0.0, -1.005: -1.01},
        "double",
    )


def test_exact_percent_rounds_half_even(check):
    cases = {
        (1, 800): "0.12",
        (3, 800): "0.38",
        (1, 3): "33.33",
        (0, 0): "0",
        (10**15 + 1, 8 * 10**17): "0.13",
    }
    check(
        numbers.exact_percent,
        {counts: Decimal(percent) for counts, percent in cases.items()},
        "bigint",
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    day = date(1995, 8, 18)
    invalid = [
        "2019-02-30",
        "17/03/2021",
        "1995-8-18",
        "1995-08-18x",
        "0000-01-01",
        "1995",
        None,
    ]
    check(
        dates.parse_date,
        {
            "1995-08-18 00:00": day,
            "\t1995-08-18\n": day,
            "1995-08-18Tx": day,
            **dict.fromkeys(invalid),
        },
    )
    check(lambda value: dates.parse_date(value, day), dict.fromkeys(invalid, day))


def test_parse_timestamp_ignores_session_time_zone(check):
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30, 0, 250_000)
    check(
        dates.parse_timestamp,
        {"2024-03-31T02:30:00.25": dst_gap_timestamp, "2024": None, "now": None},
    )


def test_calendar_attributes(evaluate):
    def build_struct(day):
        return F.struct(*dates.calendar_attributes(day).values())

    assert [
        tuple(row)
        for row in evaluate(build_struct, [date(2024, 1, 6), date(2024, 9, 30)], "date")
    ] == [
        (2024, 1, 1, 6, "Saturday", True),
        (2024, 3, 9, 30, "Monday", False),
    ]


def test_property_category_uses_first_matching_rule(check):
    cases = {
        "S": "Semi-Detached House",
        "semi-detached": "Detached House",
        "flat with terrace": "Terraced House",
        "Penthouse apartment": "Apartment",
        "Casa o chalet": "Villa",
        "Ático": "Penthouse",
        "Eengezinswoning": "House",
    }
    check(
        listings.property_category,
        {**cases, "O": "Other", " d": "Other", None: "Other"},
    )
    check(
        lambda value: listings.property_category(value, TYPE_RULES[::-1]),
        {"semi-detached": "Semi-Detached House"},
    )


def test_typical_size_falls_back_to_other_for_unknown_category(check):
    check(
        lambda category: listings.typical_size(category)["area_m2"],
        {"Villa": 220.0, "Castle": 100.0, None: 100.0},
    )


def test_pseudonyms_are_distinct_for_similar_keys_and_depend_on_secret(evaluate):
    keys = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "-"),
        (None, None),
        ("1:a", ""),
    ]
    unkeyed = evaluate(listings.pseudonym, keys)
    # Dummy secret, used only in this test.
    keyed = evaluate(
        lambda source, property_id: listings.pseudonym(
            source, property_id, "not-a-real-secret"
        ),
        keys,
    )
    assert len({*unkeyed, *keyed}) == 2 * len(keys)
    assert all(pseudonym.removeprefix("PROP_").isdigit() for pseudonym in unkeyed)
    assert evaluate(listings.pseudonym, keys[::-1]) == unkeyed[::-1]


def test_fingerprint_is_sensitive_to_null_position(evaluate):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        (None, None),
    ]
    fingerprints = evaluate(
        lambda *_: F.array(*hashing.fingerprint(["c0", "c1"], "row")), rows + rows
    )
    assert len(
        {hash_value for hash_pair in fingerprints for hash_value in hash_pair}
    ) == 2 * len(rows)
