"""Column expressions for property listings: categories, default sizes, labels and pseudonyms."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.domain import (
    LUXURY,
    OTHER_TYPE,
    STANDARD,
    TYPE_RULES,
    TYPICAL_SIZES,
    HomeSize,
    TypeRule,
)
from rooftally.functions.text import title_case


def property_category(text: Column, rules: Sequence[TypeRule] = TYPE_RULES) -> Column:
    """Return the category of the first matching rule (case-insensitive), or 'Other' if none matches."""
    lowercase_text = F.lower(text)
    category = F.lit(OTHER_TYPE)
    for rule in reversed(rules):
        conditions = [lowercase_text == rule.code] if rule.code else []
        conditions += [lowercase_text.contains(keyword) for keyword in rule.keywords]
        category = F.when(reduce(operator.or_, conditions), rule.category).otherwise(
            category
        )
    return category


def typical_size(
    category: Column, sizes: Mapping[str, HomeSize] = TYPICAL_SIZES
) -> dict[str, Column]:
    """Return the default area, bedrooms and bathrooms for a category. Unknown categories fall back to 'Other'."""
    category_names = F.lit(list(sizes))

    def lookup_default(measure: str) -> Column:
        defaults = F.map_from_arrays(
            category_names,
            F.lit([float(getattr(size, measure)) for size in sizes.values()]),
        )
        return F.coalesce(defaults[category], defaults[OTHER_TYPE])

    return {measure: lookup_default(measure) for measure in HomeSize._fields}


def parse_province(file_name: Column) -> Column:
    """The province that a Spanish file is named after: ``houses_ciudad_real.csv`` gives 'Ciudad Real'."""
    return title_case(
        F.translate(F.regexp_replace(file_name, r"\Ahouses_|\.csv\z", ""), "_", " ")
    )


def is_luxury(price: Column, threshold: Column) -> Column:
    """Return whether the price is at or above the threshold, or false if either is null."""
    return F.coalesce(price >= threshold, F.lit(False))


def luxury_label(luxury_flag: Column) -> Column:
    """Map the flag returned by :func:`is_luxury` to a segment label."""
    return F.when(luxury_flag, LUXURY).otherwise(STANDARD)


def pseudonym(source: Column, property_id: Column, secret: str = "") -> Column:
    """Hash a listing key into a deterministic pseudonym: ``PROP_`` plus 60 bits of SHA-256 in decimal.

    Each key part is length-prefixed, so distinct keys have distinct hash inputs and null differs from an
    empty string. Without a ``secret``, anyone can confirm a guessed ID by recomputing its hash.
    """
    key_parts = [
        F.coalesce(
            F.concat(F.length(part).cast("string"), F.lit(":"), part), F.lit("-")
        )
        for part in (source, property_id)
    ]
    digest = F.sha2(F.concat(F.lit(secret), *key_parts), 256)
    return F.concat(F.lit("PROP_"), F.conv(F.substring(digest, 1, 15), 16, 10))
