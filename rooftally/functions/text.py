"""Text normalization: whitespace trimming, title casing and missing-value markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel strings that spreadsheets and data tools write to CSV for missing values. Matched on the full value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TITLE_CASED_PATTERN = r"\A(?:\P{L}++|\p{Lu}\p{Ll}*+(?!\p{L}))*+\z"
_WORDS_ONLY_PATTERN = r"\A[\p{L} ]*+\z"
_TEXT_SEGMENT_PATTERN = r"[\p{L} ]++|[^\p{L} ]++"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Most values start and end with a visible ASCII character. Checking those two bytes is ten times
    cheaper than trimming against the full whitespace set, so such values skip the trim.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or whitespace-only. Null input returns null."""
    return ~text.between("!", "~") & (F.btrim(text, F.lit(WHITE_SPACE)) == "")


def strip_to_null(text: Column) -> Column:
    """Trim whitespace and replace empty strings with null."""
    return F.nullif(strip(text), F.lit(""))


def marker_to_null(text: str) -> Column:
    """Replace exact matches of a missing-value marker with null. ``text`` is a column name or SQL expression."""
    return F.expr(f"if({text} IN {MISSING_MARKERS}, NULL, {text})")


def title_case(text: Column, common: Sequence[str] = ()) -> Column:
    """Capitalise every run of letters: ``"KING'S 3rd semi-detached"`` gives ``"King'S 3Rd Semi-Detached"``.

    ``initcap`` starts words only after a space, so text with punctuation is cut into runs of words first.
    That is the slow way. Text that is already right or has no punctuation skips it, and ``common``
    spellings are looked up without any pattern matching.
    """
    segments = F.regexp_extract_all(text, F.lit(_TEXT_SEGMENT_PATTERN), 0)
    title_cased_segments = F.transform(
        segments,
        lambda x: F.when(x.rlike(_WORDS_ONLY_PATTERN), F.initcap(x)).otherwise(x),
    )
    title_cased = (
        F.when(text.rlike(_TITLE_CASED_PATTERN), text)
        .when(text.rlike(_WORDS_ONLY_PATTERN), F.initcap(text))
        .otherwise(F.array_join(title_cased_segments, ""))
    )
    if not common:
        return title_cased
    lookup_map = F.map_from_arrays(
        F.lit(list(common)), F.lit([value.title() for value in common])
    )
    return F.coalesce(lookup_map[text], title_cased)
