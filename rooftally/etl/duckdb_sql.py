"""DuckDB reference SQL for the extraction and cleaning queries, used by tests to compute expected results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from rooftally.functions.duckdb_sql import (
    RUN_DATE,
    parse_amount,
    category,
    round_to_cents,
    day,
    finite,
    number,
    outlier_count,
    pseudonym,
    quantile,
    strip,
    strip_to_null,
    title_case,
    unmarked,
)
from rooftally.schemas import (
    BRITISH_REGISTER,
    CATEGORY_COLUMNS,
    DUTCH_ADS,
    LISTING_KEY,
    LISTINGS,
    SKEWED_MEASURES,
    NUMERIC_COLUMNS,
    SPANISH_ADS,
    TEXT_COLUMNS,
)


def apply_to_columns(expression: Callable[[str], str], columns: Iterable[str]) -> str:
    """Build a select list that applies an expression to each column, preserving the column names."""
    return ", ".join(f"{expression(column)} AS {column}" for column in columns)


def _fill_and_title_case(column: str) -> str:
    return title_case(f"coalesce({column}, 'Not available')")


def _as_listings(mapping_sql: str) -> str:
    return f"""
    SELECT {", ".join(LISTINGS.names)}
    FROM (
        SELECT *, 'Not available' AS listing_url, {round_to_cents("price_eur / nullif(area_m2, 0)")} AS price_per_m2
        FROM ({mapping_sql})
    )"""


_ALLOWED_SOURCES = (
    "('Spanish Housing Dataset', 'Uk Land Registry', 'Dutch Housing Dataset')"
)
_RAW_NUMBERS = ("price", "m2_real", "room_num", "bath_num", "floor")

PROVINCE = title_case("replace(source_file[8:-5], '_', ' ')")
FINITE_LISTINGS = (
    f"SELECT * REPLACE ({apply_to_columns(finite, NUMERIC_COLUMNS)}) FROM listings"
)

SPANISH_LISTINGS = _as_listings(f"""
    SELECT row_no, 'ES_' || house_id AS property_id, 'Spanish Housing Dataset' AS source, 'Spain' AS country,
           coalesce(loc_city, {PROVINCE}) AS city,
           coalesce(loc_neigh, loc_district, loc_zone, 'Unknown') AS neighborhood,
           {category("house_type")} AS property_type,
           {number("price")} AS price_eur, {number("m2_real")} AS area_m2, {number("room_num")} AS bedrooms,
           {number("bath_num")} AS bathrooms, {number("floor")} AS floor,
           coalesce({day("obtention_date")}, {RUN_DATE}) AS scraping_date
    FROM (SELECT row_no, {apply_to_columns(unmarked, SPANISH_ADS.names[1:])} FROM es_houses)
""")

BRITISH_LISTINGS = _as_listings(f"""
    SELECT row_no, 'UK_' || transaction_id AS property_id, 'UK Land Registry' AS source,
           'United Kingdom' AS country,
           {title_case("coalesce(town_city, district, 'Unknown')")} AS city,
           {title_case("coalesce(district, county, 'Unknown')")} AS neighborhood,
           kind AS property_type, {round_to_cents(number("price_gbp") + " * 1.17::DOUBLE")} AS price_eur,
           area::DOUBLE AS area_m2, beds::DOUBLE AS bedrooms, baths::DOUBLE AS bathrooms, -1::DOUBLE AS floor,
           coalesce({day("transfer_date")}, {RUN_DATE}) AS scraping_date
    FROM (SELECT row_no, {apply_to_columns(unmarked, BRITISH_REGISTER.names[1:])} FROM uk_transfers)
    JOIN (
        VALUES ('Detached House', 180, 5, 3), ('Semi-Detached House', 130, 4, 2), ('Terraced House', 110, 3, 2),
               ('Apartment', 75, 2, 1), ('House', 120, 3, 2), ('Villa', 220, 5, 4), ('Penthouse', 140, 3, 2),
               ('Other', 100, 3, 2)
    ) AS sizes (kind, area, beds, baths) ON kind = {category("property_type")}
""")

DUTCH_LISTINGS = _as_listings(f"""
    SELECT row_no, 'NL_' || (row_number() OVER (ORDER BY row_no) - 1) AS property_id,
           'Dutch Housing Dataset' AS source, 'Netherlands' AS country,
           coalesce(city, 'Unknown') AS city, coalesce(city, 'Unknown') AS neighborhood,
           {category("house_type")} AS property_type, {parse_amount("price")} AS price_eur,
           {number("living_space_m2")} AS area_m2, {number("rooms")} AS bedrooms,
           {number("toilet")} AS bathrooms, {number("floors")} AS floor, {RUN_DATE} AS scraping_date
    FROM (SELECT row_no, {apply_to_columns(unmarked, DUTCH_ADS.names[1:])} FROM nl_houses)
""")

COMBINED_LISTINGS = f"""
    SELECT row_number() OVER (ORDER BY feed, row_no) AS position, * EXCLUDE (feed)
    FROM (
        SELECT 1 AS feed, * FROM ({SPANISH_LISTINGS})
        UNION ALL SELECT 2, * FROM ({BRITISH_LISTINGS})
        UNION ALL SELECT 3, * FROM ({DUTCH_LISTINGS})
    )
"""

PROCESSED_PRICE_INDEX = f"""
    SELECT * REPLACE ({apply_to_columns(unmarked, ["country", "quarter"])}, {apply_to_columns(finite, ["house_price_index"])})
    FROM price_index
"""

PROPERTY_TYPE_TEXTS = f"""
    SELECT origin, raw_type, {category("raw_type")} AS property_type, count(*) AS n_rows
    FROM (
        SELECT 'es_houses' AS origin, house_type AS raw_type FROM es_houses
        UNION ALL SELECT 'uk_transfers', property_type FROM uk_transfers
        UNION ALL SELECT 'nl_houses', house_type FROM nl_houses
    )
    GROUP BY origin, raw_type
"""

_PARSE_FAILURE_COUNT = " + ".join(
    f"({parsed} IS NULL AND {unmarked(column)} IS NOT NULL)::INT"
    for column, parsed in [
        *((name, number(name)) for name in _RAW_NUMBERS),
        ("obtention_date", day("obtention_date")),
    ]
)
TYPED_SPANISH_VALUES = f"""
    SELECT row_no, {apply_to_columns(number, _RAW_NUMBERS)}, {apply_to_columns(day, ["obtention_date"])}, {_PARSE_FAILURE_COUNT} AS unreadable
    FROM es_houses
"""

DUTCH_AMOUNTS = f"""
    SELECT *, {parse_amount("price")} AS price_eur FROM (SELECT row_no, {apply_to_columns(unmarked, ["price"])} FROM nl_houses)
"""

_BLANK_COUNT = " + ".join(
    f"({strip(column)} IS NOT DISTINCT FROM '')::INT" for column in TEXT_COLUMNS
)
NORMALIZED_TEXT = f"""
    SELECT row_no, property_id, {apply_to_columns(_fill_and_title_case, CATEGORY_COLUMNS)},
           coalesce(listing_url, 'Not available') AS listing_url, blanks_fixed
    FROM (SELECT row_no, {apply_to_columns(strip_to_null, TEXT_COLUMNS)}, {_BLANK_COUNT} AS blanks_fixed FROM listings)
"""

DISTINCT_LISTINGS = f"""
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies FROM ({FINITE_LISTINGS}) GROUP BY ALL
"""

DEDUPLICATED_LISTINGS = f"""
    SELECT *, count(*) OVER same_key - 1 AS dropped
    FROM (SELECT * REPLACE ({apply_to_columns(strip_to_null, LISTING_KEY)}) FROM ({FINITE_LISTINGS}))
    WINDOW same_key AS (PARTITION BY source, property_id)
    QUALIFY row_no = min(row_no) OVER same_key
"""


def _median_imputer(table: str) -> Callable[[str], str]:
    return (
        lambda column: f"coalesce({column}, (SELECT {quantile(column, 0.5)} FROM {table}), 0)"
    )


MEDIAN_IMPUTED = f"""
    WITH known AS ({FINITE_LISTINGS})
    SELECT row_no, {apply_to_columns(_median_imputer("known"), NUMERIC_COLUMNS)},
           {" + ".join(f"({column} IS NULL)::INT" for column in NUMERIC_COLUMNS)} AS imputed
    FROM known
"""

VALIDATION_RESULTS = f"""
    SELECT row_no, failed = '' AS accepted, nullif(failed, '') AS failed_checks
    FROM (
        SELECT row_no, concat_ws(
            ',',
            if(price_eur > 0, NULL, 'price_eur'),
            if(area_m2 > 0, NULL, 'area_m2'),
            if(price_per_m2 > 0, NULL, 'price_per_m2'),
            if(bedrooms >= 0, NULL, 'bedrooms'),
            if(bathrooms >= 0, NULL, 'bathrooms'),
            if(lower({strip("source")}) IN {_ALLOWED_SOURCES.lower()}, NULL, 'source')
        ) AS failed
        FROM ({FINITE_LISTINGS})
    )
"""


def _with_luxury_labels(table: str) -> str:
    return f"""
    SELECT *, coalesce(price_eur >= luxury_threshold_country, false) AS luxury_segment,
           if(price_eur >= luxury_threshold_country, 'Luxury', 'Standard') AS luxury_label
    FROM {table}
    LEFT JOIN (
        SELECT country, {quantile("price_eur", 0.9)} AS luxury_threshold_country FROM {table} GROUP BY country
    ) USING (country)"""


LUXURY_LABELS = f"WITH prices AS (SELECT row_no, country, price_eur FROM ({FINITE_LISTINGS})) {_with_luxury_labels('prices')}"

PSEUDONYMS = f"SELECT row_no, source, {pseudonym('source', 'property_id')} AS pseudonym FROM listings"

TRIMMED_LISTINGS = f"""
    WITH known AS ({FINITE_LISTINGS})
    SELECT row_no, price_eur, price_per_m2, area_m2
    FROM known
    WHERE {" AND ".join(f"{name} <= (SELECT {quantile(name, 0.99)} FROM known)" for name in SKEWED_MEASURES)}
"""


def _build_cleaning_ctes(staging_table: str) -> str:
    """Build the ``firsts``, ``plausible`` and ``clean`` CTEs over a table of staged listings."""
    return f"""
    firsts AS MATERIALIZED (
        SELECT *
        FROM (SELECT * REPLACE ({apply_to_columns(finite, NUMERIC_COLUMNS)}, {apply_to_columns(strip_to_null, TEXT_COLUMNS)}) FROM {staging_table})
        QUALIFY row_number() OVER (PARTITION BY source, property_id ORDER BY row_no) = 1
    ),
    plausible AS MATERIALIZED (
        SELECT *
        FROM (
            SELECT * REPLACE (
                {apply_to_columns(_median_imputer("firsts"), NUMERIC_COLUMNS)},
                {apply_to_columns(_fill_and_title_case, CATEGORY_COLUMNS)},
                coalesce(listing_url, 'Not available') AS listing_url,
                coalesce(scraping_date, {RUN_DATE}) AS scraping_date
            )
            FROM firsts
        )
        WHERE price_eur > 0 AND area_m2 > 0 AND price_per_m2 > 0 AND bedrooms >= 0 AND bathrooms >= 0
    ),
    clean AS MATERIALIZED (
        SELECT * REPLACE ({pseudonym("source", "property_id")} AS property_id)
        FROM ({_with_luxury_labels("plausible")})
        WHERE source IN {_ALLOWED_SOURCES}
    )"""


CLEANING_CTES = _build_cleaning_ctes("listings")
CLEAN_LISTINGS = f"WITH {CLEANING_CTES} SELECT * FROM clean"

CLEANING_ROW_COUNTS = f"""
    WITH {CLEANING_CTES},
    steps AS (
        SELECT step_no::INT AS step_no, phase,
               CASE
                   WHEN step_no < 3 THEN (SELECT count(*) FROM listings)
                   WHEN step_no < 8 THEN (SELECT count(*) FROM firsts)
                   WHEN step_no < 12 THEN (SELECT count(*) FROM plausible)
                   ELSE (SELECT count(*) FROM clean)
               END AS output_rows
        FROM unnest([
            'MERGE_RAW', 'T03_BLANCOS', 'T01_DUPLICADOS', 'T02_NULOS', 'T04_TIPOS', 'T05_FECHAS', 'T06_TEXTO',
            'T07_RANGOS', 'T08_OUTLIERS', 'LUXURY_SEGMENT', 'T09_SEUDONIMIZACION', 'T10_VALIDACION_REFERENCIAL',
            'SAVE_PROCESSED'
        ]) WITH ORDINALITY AS phases (phase, step_no)
    )
    SELECT step_no, phase, lag(output_rows, 1, output_rows) OVER (ORDER BY step_no) AS input_rows, output_rows,
           input_rows - output_rows AS discarded_rows,
           CASE step_no
               WHEN 2 THEN (SELECT coalesce(sum({_BLANK_COUNT}), 0)::BIGINT FROM listings)
               WHEN 9 THEN {" + ".join(outlier_count("plausible", name) for name in SKEWED_MEASURES)}
           END AS flagged_values
    FROM steps
"""

FEED_CLEANING_CTES = f"""
    staged AS MATERIALIZED (SELECT * EXCLUDE (position) REPLACE (position AS row_no) FROM ({COMBINED_LISTINGS})),
    {_build_cleaning_ctes("staged")}"""

LOADED_FACTS = f"""
    WITH {FEED_CLEANING_CTES}
    SELECT row_number() OVER (ORDER BY row_no) AS fact_id, property_id AS source_record_id,
           source, country, city, neighborhood, property_type, scraping_date, luxury_label,
           price_eur, area_m2, bedrooms, bathrooms, price_per_m2, luxury_threshold_country
    FROM clean
"""

PRICE_PERIODS = f"""
    WITH sightings AS (
        SELECT *, price_eur IS DISTINCT FROM lag(price_eur) OVER listing AS changed
        FROM (SELECT * REPLACE ({apply_to_columns(strip_to_null, LISTING_KEY)}) FROM ({FINITE_LISTINGS}))
        WHERE source IS NOT NULL AND property_id IS NOT NULL AND scraping_date IS NOT NULL AND price_eur > 0
        WINDOW listing AS (PARTITION BY source, property_id ORDER BY scraping_date, row_no)
    ),
    periods AS (
        SELECT source, property_id, version, price_eur, min(scraping_date) AS valid_from, count(*) AS sightings
        FROM (
            SELECT *, (count_if(changed) OVER (PARTITION BY source, property_id ORDER BY scraping_date, row_no))::INT
                      AS version
            FROM sightings
        )
        GROUP BY ALL
    )
    SELECT source, property_id, version, price_eur, valid_from, lead(valid_from) OVER versions AS valid_to,
           sightings, lag(price_eur) OVER versions AS previous_price
    FROM periods
    WINDOW versions AS (PARTITION BY source, property_id ORDER BY version)
"""
