"""DuckDB SQL equivalents of the column expressions, used to compute the queries' expected results."""

from __future__ import annotations

from rooftally.functions.text import MISSING_MARKERS

RUN_DATE = "DATE '2025-01-15'"

_WHITE_SPACE = r"[\p{Z}\t\n\v\f\r\x{85}]"
_ASCII_SPACE = r"[ \t\n\v\f\r]"


def finite(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def strip_to_null(text: str) -> str:
    """Trim whitespace and replace empty strings with null."""
    return f"nullif({strip(text)}, '')"


def unmarked(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def title_case(text: str) -> str:
    """Capitalize each sequence of letters."""
    segments = rf"regexp_extract_all({text}, '\pL+|\PL+')"
    return (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {segments}], '')"
    )


def number(text: str) -> str:
    """Parse a plain, finite decimal number."""
    numeric_text = rf"regexp_extract({text}, '^{_ASCII_SPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_ASCII_SPACE}*$', 1)"
    return finite(f"TRY_CAST({numeric_text} AS DOUBLE)")


def parse_amount(text: str) -> str:
    """Parse an amount by removing all non-digit characters."""
    return finite(f"TRY_CAST(regexp_replace({text}, '[^0-9]', '', 'g') AS DOUBLE)")


def day(text: str) -> str:
    """Parse a valid ISO date, ignoring any time component."""
    date_text = rf"regexp_extract({text}, '^{_ASCII_SPACE}*(\d{{4}}-\d\d-\d\d)([ T]|{_ASCII_SPACE}*$)', 1)"
    return f"CASE WHEN {date_text} >= '0001' THEN TRY_CAST({date_text} AS DATE) END"


def round_to_cents(value: str) -> str:
    """Round half to even to two decimal places, using floating-point arithmetic."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Divide two integers and round half to even. A zero denominator yields 0."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    should_round_up = f"{twice_remainder} > ({denominator}) OR ({twice_remainder} = ({denominator}) AND {quotient} % 2 = 1)"
    return f"CASE WHEN ({denominator}) = 0 THEN 0 ELSE {quotient} + CAST({should_round_up} AS INT) END"


def category(text: str) -> str:
    """Map free text to a property category."""
    return f"""CASE
        WHEN regexp_matches(lower({text}), '^d$|detached') THEN 'Detached House'
        WHEN regexp_matches(lower({text}), '^s$|semi') THEN 'Semi-Detached House'
        WHEN regexp_matches(lower({text}), '^t$|terrace') THEN 'Terraced House'
        WHEN regexp_matches(lower({text}), '^f$|flat|apartment|piso') THEN 'Apartment'
        WHEN regexp_matches(lower({text}), 'villa|chalet') THEN 'Villa'
        WHEN regexp_matches(lower({text}), 'penthouse|ático|atico') THEN 'Penthouse'
        WHEN regexp_matches(lower({text}), 'house|casa|woning') THEN 'House'
        ELSE 'Other'
    END"""


def pseudonym(source: str, property_id: str) -> str:
    """Hash a listing key into a pseudonym, without a secret."""
    key = " || ".join(
        f"coalesce(length({part}) || ':' || {part}, '-')"
        for part in (source, property_id)
    )
    return f"'PROP_' || CAST('0x' || sha256({key})[1:15] AS BIGINT)"


def quantile(value: str, probability: float) -> str:
    """Build an aggregate that computes a linearly interpolated quantile by sorting all values."""
    sorted_values = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    position = f"({probability}::DOUBLE * (count({value}) - 1))"
    lower, upper = (
        f"{sorted_values}[1 + {round_fn}{position}::BIGINT]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor{position}))"


def outlier_count(table: str, column: str) -> str:
    """Build a scalar subquery that counts a column's values outside Tukey's fences (1.5 * IQR)."""
    q1, q3 = (
        f"(SELECT {quantile(column, probability)} FROM {table})"
        for probability in (0.25, 0.75)
    )
    iqr_margin = f"1.5 * ({q3} - {q1})"
    return f"(SELECT count(*) FROM {table} WHERE {column} NOT BETWEEN {q1} - {iqr_margin} AND {q3} + {iqr_margin})"
