"""DuckDB reference SQL for the warehouse queries, used by the tests to compute expected results."""

from __future__ import annotations

from rooftally.analytics.duckdb_sql import LABELLED_FACTS
from rooftally.etl.duckdb_sql import CLEANING_CTES, NORMALIZED_TEXT
from rooftally.functions.duckdb_sql import RUN_DATE, quantile
from rooftally.sources.tables import STORED_TABLE_NAMES, TABLE_SCHEMAS


def _surrogate_keys_sql(
    source: str, natural_key: str, key: str, key_offset: str = "0"
) -> str:
    return f"(SELECT {key_offset} + row_number() OVER (ORDER BY min(row_no)) AS {key}, {natural_key} FROM {source} GROUP BY {natural_key})"


def _highest(key: str, *tables: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM ({' UNION ALL '.join(f'SELECT {key} FROM {t}' for t in tables)}))"


def _upsert_dimension_sql(
    source: str, target: str, natural_key: str, key: str, *referencing_tables: str
) -> str:
    unmatched_sql = f"(SELECT * FROM {source} ANTI JOIN {target} USING ({natural_key}))"
    new_members_sql = _surrogate_keys_sql(
        unmatched_sql,
        natural_key,
        key,
        _highest(key, target, "dw_facts", *referencing_tables),
    )
    return f"(SELECT min({key}) AS {key}, {natural_key} FROM {target} GROUP BY {natural_key} UNION ALL {new_members_sql})"


_FACT_COLUMNS = f"""
    property_id AS source_record_id, {RUN_DATE}::TIMESTAMP AS load_timestamp,
    price_eur, area_m2, bedrooms, bathrooms, price_per_m2"""

PLACE_DIMENSIONS = f"""
    WITH tidy AS MATERIALIZED ({NORMALIZED_TEXT})
    SELECT neighborhood_id, neighborhood, city_id, city, country
    FROM {_surrogate_keys_sql("tidy", "neighborhood, city, country", "neighborhood_id")}
    JOIN {_surrogate_keys_sql("tidy", "city, country", "city_id")} USING (city, country)
"""

TIME_DIMENSION = f"""
    WITH dated AS (SELECT row_no, coalesce(scraping_date, {RUN_DATE}) AS scraping_date FROM listings)
    SELECT *, year(scraping_date)::INT AS year, quarter(scraping_date)::INT AS quarter,
           month(scraping_date)::INT AS month, day(scraping_date)::INT AS day,
           dayname(scraping_date) AS day_name, isodow(scraping_date) >= 6 AS is_weekend
    FROM {_surrogate_keys_sql("dated", "scraping_date", "time_id")}
"""

STAR_SCHEMA_FACTS = f"""
    WITH {CLEANING_CTES}
    SELECT row_number() OVER (ORDER BY row_no) AS fact_id,
           city_id, neighborhood_id, property_type_id, source_id, time_id, luxury_segment_id,
           {_FACT_COLUMNS}, luxury_threshold_country
    FROM clean
    NATURAL JOIN {_surrogate_keys_sql("clean", "city, country", "city_id")}
    NATURAL JOIN {_surrogate_keys_sql("clean", "neighborhood, city, country", "neighborhood_id")}
    NATURAL JOIN {_surrogate_keys_sql("clean", "property_type", "property_type_id")}
    NATURAL JOIN {_surrogate_keys_sql("clean", "source", "source_id")}
    NATURAL JOIN {_surrogate_keys_sql("clean", "scraping_date", "time_id")}
    NATURAL JOIN {_surrogate_keys_sql("clean", "luxury_label", "luxury_segment_id")}
"""

APPENDED_FACTS = f"""
    WITH {CLEANING_CTES},
    placed AS MATERIALIZED (
        SELECT * FROM clean NATURAL JOIN {_upsert_dimension_sql("clean", "dw_city", "city, country", "city_id", "dw_neighborhood")}
    )
    SELECT {_highest("fact_id", "dw_facts")} + row_number() OVER (ORDER BY row_no) AS fact_id,
           city_id, neighborhood_id, property_type_id, source_id, time_id, {_FACT_COLUMNS}
    FROM placed
    NATURAL JOIN {_upsert_dimension_sql("placed", "dw_neighborhood", "neighborhood, city_id", "neighborhood_id")}
    NATURAL JOIN {_upsert_dimension_sql("clean", "dw_property_type", "property_type", "property_type_id")}
    NATURAL JOIN {_upsert_dimension_sql("clean", "dw_source", "source", "source_id")}
    NATURAL JOIN {_upsert_dimension_sql("clean", "dw_time", "scraping_date", "time_id")}
"""

UPSERTED_CITIES = f"""
    WITH tidy AS MATERIALIZED ({NORMALIZED_TEXT}), unknown AS (SELECT * FROM tidy ANTI JOIN dw_city USING (city, country))
    SELECT city_id, city, country, is_new, coalesce(n, 0) AS n_listings
    FROM (
        SELECT *, false AS is_new FROM dw_city
        UNION ALL
        SELECT *, true FROM {_surrogate_keys_sql("unknown", "city, country", "city_id", _highest("city_id", "dw_city"))}
    )
    LEFT JOIN (SELECT city, country, count(*) AS n FROM tidy GROUP BY ALL) USING (city, country)
"""

WIDE_VIEW = """
    SELECT dw_facts.*, city, country, neighborhood, property_type, source, scraping_date,
           year(scraping_date)::INT AS year, quarter(scraping_date)::INT AS quarter,
           month(scraping_date)::INT AS month
    FROM dw_facts
    LEFT JOIN dw_city USING (city_id)
    LEFT JOIN dw_neighborhood USING (neighborhood_id, city_id)
    LEFT JOIN dw_property_type USING (property_type_id)
    LEFT JOIN dw_source USING (source_id)
    LEFT JOIN dw_time USING (time_id)
"""

FACTS_PREVIEW = "SELECT * FROM dw_facts ORDER BY fact_id LIMIT 1000"

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {stored_name}"
    for table, stored_name in STORED_TABLE_NAMES.items()
)
LOADED_ROW_COUNTS = f"SELECT table_name, n_rows AS input_rows, n_rows AS loaded_rows FROM ({ROW_COUNTS})"


def _build_constraint_checks(table: str) -> list[str]:
    key, *other_columns = columns = TABLE_SCHEMAS[table].names
    checks = [(key, "primary_key", f"count(*) - count(DISTINCT [{key}])")]
    checks += [
        (name, "not_null", f"count(*) - count({name})")
        for name in columns
        if not name.endswith("rooms")
    ]
    for name in other_columns:
        if TABLE_SCHEMAS[table][name].dataType.simpleString() == "string":
            max_length = 100 if name in ("country", "property_type") else 150
            checks.append(
                (name, "max_length", f"count(*) FILTER (length({name}) > {max_length})")
            )
        elif name.endswith("_id"):
            parent_keys_sql = f"SELECT {name} FROM dw_{name.removesuffix('_id')} WHERE {name} IS NOT NULL"
            checks.append(
                (
                    name,
                    "foreign_key",
                    f"count({name}) FILTER ({name} NOT IN ({parent_keys_sql}))",
                )
            )
    return [
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{rule}' AS rule, {count_sql} AS violations FROM {table}"
        for name, rule, count_sql in checks
    ]


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    check
    for table in STORED_TABLE_NAMES.values()
    for check in _build_constraint_checks(table)
)

SEGMENT_PRICES = f"""
    SELECT country, luxury_label, avg(price_eur) AS avg_price, avg(price_per_m2) AS avg_price_m2,
           count(*) AS total_properties
    FROM ({LABELLED_FACTS}) WHERE country IS NOT NULL GROUP BY ALL
"""

CITY_SUMMARY = """
    SELECT city, avg(price_eur) AS avg_price, avg(price_per_m2) AS avg_price_m2, count(*) AS total_properties
    FROM dw_facts JOIN dw_city USING (city_id) GROUP BY ALL
"""

SOURCE_YEARS = f"""
    SELECT source, year(scraping_date)::INT AS year, luxury_label, count(*) AS total_properties,
           avg(price_eur) AS avg_price
    FROM ({LABELLED_FACTS}) LEFT JOIN dw_source USING (source_id) LEFT JOIN dw_time USING (time_id) GROUP BY ALL
"""

RELABELLED_FACTS = f"""
    WITH thresholds AS (
        SELECT country, {quantile("price_eur", 0.9)} AS threshold
        FROM seg_facts JOIN dw_city USING (city_id) GROUP BY country
    ),
    labels AS (
        SELECT luxury_label, min(luxury_segment_id) AS id FROM seg_segments GROUP BY luxury_label
        UNION ALL
        SELECT luxury_label,
               {_highest("luxury_segment_id", "seg_segments", "seg_facts")} + rank() OVER (ORDER BY luxury_label DESC)
        FROM (VALUES ('Standard'), ('Luxury')) AS needed (luxury_label) ANTI JOIN seg_segments USING (luxury_label)
    )
    SELECT facts.* REPLACE (
               id AS luxury_segment_id, coalesce(threshold, luxury_threshold_country) AS luxury_threshold_country
           ),
           labels.luxury_label, previous.luxury_label AS previous_label
    FROM seg_facts AS facts
    LEFT JOIN dw_city USING (city_id)
    LEFT JOIN thresholds USING (country)
    LEFT JOIN seg_segments AS previous USING (luxury_segment_id)
    JOIN labels ON labels.luxury_label = if(price_eur >= threshold, 'Luxury', 'Standard')
"""
