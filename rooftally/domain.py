"""Business rules for property listings. Functions use these as defaults, so callers can override them."""

from __future__ import annotations

from typing import NamedTuple


class Feed(NamedTuple):
    """A national source of listings."""

    id_prefix: str
    source: str
    country: str


class TypeRule(NamedTuple):
    """A rule that maps lower-cased text to ``category`` if it equals ``code`` or contains any of ``keywords``."""

    category: str
    code: str | None
    keywords: tuple[str, ...]


class HomeSize(NamedTuple):
    """The floor area and room counts of a property."""

    area_m2: float
    bedrooms: float
    bathrooms: float


# The three feeds, in union order.
SPAIN = Feed("ES_", "Spanish Housing Dataset", "Spain")
UNITED_KINGDOM = Feed("UK_", "UK Land Registry", "United Kingdom")
NETHERLANDS = Feed("NL_", "Dutch Housing Dataset", "Netherlands")
FEEDS = (SPAIN, UNITED_KINGDOM, NETHERLANDS)

# Allowlist of sources for the warehouse, spelled as they are after title-casing.
ALLOWED_SOURCES = (
    "Spanish Housing Dataset",
    "Uk Land Registry",
    "Dutch Housing Dataset",
)

# UK register codes and English, Spanish and Dutch keywords per property category. The first match wins.
TYPE_RULES = (
    TypeRule("Detached House", "d", ("detached",)),
    TypeRule("Semi-Detached House", "s", ("semi",)),
    TypeRule("Terraced House", "t", ("terrace",)),
    TypeRule("Apartment", "f", ("flat", "apartment", "piso")),
    TypeRule("Villa", None, ("villa", "chalet")),
    TypeRule("Penthouse", None, ("penthouse", "ático", "atico")),
    TypeRule("House", None, ("house", "casa", "woning")),
)
OTHER_TYPE = "Other"

# Default sizes per category, imputed for the UK register because it has no size data.
TYPICAL_SIZES = {
    "Detached House": HomeSize(180, 5, 3),
    "Semi-Detached House": HomeSize(130, 4, 2),
    "Terraced House": HomeSize(110, 3, 2),
    "Apartment": HomeSize(75, 2, 1),
    "House": HomeSize(120, 3, 2),
    "Villa": HomeSize(220, 5, 4),
    "Penthouse": HomeSize(140, 3, 2),
    "Other": HomeSize(100, 3, 2),
}
GBP_TO_EUR = 1.17

# Placeholders for values missing from a feed.
UNKNOWN_PLACE = "Unknown"
UNKNOWN_FLOOR = -1.0
NOT_AVAILABLE = "Not available"

# A listing is labelled luxury when its price is at or above this quantile of its country's prices.
LUXURY_QUANTILE = 0.9
LUXURY = "Luxury"
STANDARD = "Standard"

# Charts exclude values above this quantile so that outliers do not distort the axis scale.
TRIM_QUANTILE = 0.99

# Minimum number of listings for a city to be ranked or clustered.
MIN_CITY_LISTINGS = 30
