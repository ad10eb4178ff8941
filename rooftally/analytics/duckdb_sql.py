"""DuckDB reference SQL for the market queries, used by the tests to compute expected results."""

from __future__ import annotations

from itertools import combinations_with_replacement, product

from rooftally.functions.duckdb_sql import finite, quantile
from rooftally.schemas import CATEGORY_COLUMNS, SKEWED_MEASURES, MEASURES

LABELLED_FACTS = f"""
    SELECT *, if(price_eur >= luxury_threshold_country, 'Luxury', 'Standard') AS luxury_label
    FROM dw_facts
    LEFT JOIN dw_city USING (city_id)
    LEFT JOIN (
        SELECT country, {quantile("price_eur", 0.9)} AS luxury_threshold_country
        FROM dw_facts JOIN dw_city USING (city_id)
        GROUP BY country
    ) USING (country)
"""

_WITHIN_LIMITS = " AND ".join(
    f"{name} <= (SELECT {quantile(name, 0.99)} FROM dw_facts)"
    for name in SKEWED_MEASURES
)
_LOWEST_PRICE = "(SELECT trunc(round(min(price_eur), 4))::BIGINT FROM dw_facts)"
_HIGHEST_PRICE = (
    f"(SELECT trunc(round({quantile('price_eur', 0.99)}, 4))::BIGINT FROM dw_facts)"
)

_FACTS_CTE = f"""
    WITH labelled AS ({LABELLED_FACTS}), trimmed AS (SELECT * FROM labelled WHERE {_WITHIN_LIMITS})
"""
_TYPED_FACTS_CTE = f"""
    WITH labelled AS (SELECT * FROM ({LABELLED_FACTS}) LEFT JOIN dw_property_type USING (property_type_id)),
    trimmed AS (SELECT * FROM labelled WHERE {_WITHIN_LIMITS}),
    selected AS (
        SELECT * FROM labelled
        WHERE country IS NOT NULL AND property_type IS NOT NULL
          AND price_eur BETWEEN {_LOWEST_PRICE} AND {_HIGHEST_PRICE}
    ),
    plotted AS (SELECT * FROM selected WHERE price_eur <= (SELECT {quantile("price_eur", 0.99)} FROM selected))
"""


def _mean_in_cents(measure: str) -> str:
    """Return SQL for the mean rounded half up to two decimals, using exact integer arithmetic on values scaled by 1e9."""
    scaled_sum = f"sum(({measure}::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT)"
    return f"sign({scaled_sum}) * ((abs({scaled_sum}) + count(*) * 5000000) // (count(*) * 10000000)) / 100"


def _box_stats(relation: str, value_col: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n_values, q1, median, q3, min({value_col}) FILTER (inside) AS whisker_low,
           max({value_col}) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, {value_col} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM {relation}
        JOIN (
            SELECT {group_keys}, {quantile(value_col, 0.25)} AS q1, {quantile(value_col, 0.5)} AS median,
                   {quantile(value_col, 0.75)} AS q3
            FROM {relation}
            GROUP BY {group_keys}
        ) USING ({group_keys})
    )
    GROUP BY ALL"""


_AVG_PRICE = f"{_mean_in_cents('price_eur')} AS avg_price"
_AVG_UNIT_PRICE = f"{_mean_in_cents('price_per_m2')} AS avg_price_m2"

LUXURY_BY_COUNTRY = f"""{_FACTS_CTE}
    SELECT country, luxury_label, {_AVG_PRICE}, {_AVG_UNIT_PRICE}, count(*) AS total_properties
    FROM labelled WHERE luxury_label = 'Luxury' GROUP BY ALL
"""

TOP_CITIES_MIN_SUPPORT = f"""
    SELECT country, city, {_AVG_PRICE}, {_AVG_UNIT_PRICE}, count(*) AS total_properties
    FROM dw_facts LEFT JOIN dw_city USING (city_id)
    GROUP BY ALL HAVING total_properties >= 30
    ORDER BY avg_price DESC, country NULLS FIRST, city LIMIT 15
"""

LUXURY_BY_TYPE = f"""{_TYPED_FACTS_CTE}
    SELECT property_type, luxury_label, count(*) AS total_properties, {_AVG_PRICE}
    FROM labelled WHERE luxury_label = 'Luxury' GROUP BY ALL
"""

YEARLY_PRICES = f"""
    SELECT year(scraping_date)::INT AS year, country, {_AVG_PRICE}, count(*) AS total_properties
    FROM dw_facts LEFT JOIN dw_city USING (city_id) LEFT JOIN dw_time USING (time_id)
    GROUP BY ALL
"""

SEGMENT_COMPARISON = f"""{_FACTS_CTE}
    SELECT country, luxury_label, {_AVG_PRICE}, {_AVG_UNIT_PRICE}, {_mean_in_cents("area_m2")} AS avg_area,
           count(*) AS total_properties
    FROM labelled GROUP BY ALL
"""

SEGMENT_ROLLUP = f"""{_FACTS_CTE}
    SELECT country, luxury_label, grouping(country, luxury_label)::INT AS grouping_level,
           avg(price_eur) AS avg_price, avg(price_per_m2) AS avg_price_m2, count(*) AS total_properties
    FROM labelled GROUP BY ROLLUP (country, luxury_label)
"""

TYPE_CUBE = f"""{_TYPED_FACTS_CTE}
    SELECT country, property_type, luxury_label,
           grouping(country, property_type, luxury_label)::INT AS grouping_level,
           avg(price_eur) AS avg_price, count(*) AS total_properties
    FROM labelled GROUP BY CUBE (country, property_type, luxury_label) HAVING total_properties > 0
"""

OLAP_WORKBOOK = f"""
    SELECT report, year, country, city, property_type, luxury_label, grouping_level,
           avg_price, avg_price_m2, avg_area, total_properties
    FROM (
        SELECT 'luxury_by_country' AS report, * FROM ({LUXURY_BY_COUNTRY})
        UNION ALL BY NAME SELECT 'top_cities_min_support' AS report, * FROM ({TOP_CITIES_MIN_SUPPORT})
        UNION ALL BY NAME SELECT 'luxury_by_type' AS report, * FROM ({LUXURY_BY_TYPE})
        UNION ALL BY NAME SELECT 'yearly_price_by_country' AS report, * FROM ({YEARLY_PRICES})
        UNION ALL BY NAME SELECT 'segment_comparison' AS report, * FROM ({SEGMENT_COMPARISON})
        UNION ALL BY NAME SELECT 'rollup_country_segment' AS report, * FROM ({SEGMENT_ROLLUP})
        UNION ALL BY NAME SELECT 'cube_country_type_segment' AS report, * FROM ({TYPE_CUBE})
    )
"""

FACET_VALUES = f"""{_TYPED_FACTS_CTE}
    SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY value))::INT AS position
    FROM (
        SELECT 'country' AS facet, country AS value FROM labelled
        UNION SELECT 'city', city FROM labelled WHERE country IN ('Spain', 'Netherlands')
        UNION SELECT 'property_type', property_type FROM labelled
        UNION SELECT 'luxury_label', luxury_label FROM labelled
        UNION SELECT 'price_min', {_LOWEST_PRICE}::VARCHAR
        UNION SELECT 'price_max', {_HIGHEST_PRICE}::VARCHAR
    )
    WHERE value IS NOT NULL
"""

DASHBOARD_KPIS = f"""{_TYPED_FACTS_CTE}
    SELECT count(*) AS total_properties, avg(price_eur) AS avg_price, avg(price_per_m2) AS avg_price_m2,
           avg(if(luxury_label = 'Luxury', 100, 0)) AS luxury_pct,
           (SELECT country FROM selected GROUP BY country ORDER BY avg(price_eur) DESC, country LIMIT 1)
               AS dearest_country
    FROM selected
"""

SCATTER_POINTS = f"""{_TYPED_FACTS_CTE}
    SELECT fact_id, country, city, property_type, luxury_label, area_m2, price_eur, price_per_m2 FROM plotted
"""

_EXPORTED_TEXT = ", ".join(
    f"nullif({name}, '') AS {name}" for name in ("source_record_id", *CATEGORY_COLUMNS)
)
EXPORTED_SELECTION = f"""{_TYPED_FACTS_CTE}
    SELECT fact_id, {_EXPORTED_TEXT}, luxury_label, scraping_date, {", ".join(MEASURES)}
    FROM selected
    LEFT JOIN dw_neighborhood USING (neighborhood_id, city_id)
    LEFT JOIN dw_source USING (source_id)
    LEFT JOIN dw_time USING (time_id)
    WHERE country IN ('Spain', 'Netherlands') AND property_type IN ('Apartment', 'Penthouse', 'Villa')
      AND luxury_label = 'Luxury'
"""


def _country_prices(relation: str) -> str:
    return f"SELECT country, avg(price_eur) AS avg_price FROM {relation} WHERE country IS NOT NULL GROUP BY ALL"


def _top_cities(relation: str, top_n: int) -> str:
    return f"""
    SELECT country, city, avg(price_eur) AS avg_price FROM {relation} WHERE country IS NOT NULL
    GROUP BY ALL ORDER BY avg_price DESC, country, city LIMIT {top_n}"""


def _type_counts(relation: str) -> str:
    return f"""
    SELECT property_type, count(*) AS total_properties FROM {relation} WHERE property_type IS NOT NULL
    GROUP BY ALL ORDER BY total_properties DESC, property_type"""


def _segment_counts(relation: str) -> str:
    return f"""
    SELECT country, luxury_label, count(*) AS total_properties FROM {relation} WHERE country IS NOT NULL GROUP BY ALL"""


TRIMMED_COUNTRY_PRICES = _FACTS_CTE + _country_prices("trimmed")
TRIMMED_TOP_CITIES = _FACTS_CTE + _top_cities("trimmed", 20)
TRIMMED_TOP_TYPES = _TYPED_FACTS_CTE + _type_counts("trimmed") + " LIMIT 10"
SEGMENT_COUNTS = _FACTS_CTE + _segment_counts("labelled")

DASHBOARD_BARS = f"""{_TYPED_FACTS_CTE}
    SELECT 'country_price' AS panel, country, NULL::VARCHAR AS label, avg_price AS value
    FROM ({_country_prices("plotted")})
    UNION ALL SELECT 'top_cities', * FROM ({_top_cities("plotted", 15)})
    UNION ALL SELECT 'type_counts', NULL, * FROM ({_type_counts("selected")})
    UNION ALL SELECT 'segments', * FROM ({_segment_counts("selected")})
"""

FIGURE_BARS = f"""{_TYPED_FACTS_CTE}
    SELECT 'country_price' AS figure, country, NULL::VARCHAR AS label, avg_price AS value
    FROM ({_country_prices("trimmed")})
    UNION ALL SELECT 'top_cities', * FROM ({_top_cities("trimmed", 20)})
    UNION ALL SELECT 'top_types', NULL, * FROM ({_type_counts("trimmed")} LIMIT 10)
    UNION ALL SELECT 'segments', * FROM ({_segment_counts("labelled")})
"""

CITY_DASHBOARD_KPIS = """
    SELECT count(*) AS total_properties, avg(price_eur) AS avg_price, avg(price_per_m2) AS avg_price_m2,
           avg(area_m2) AS avg_area
    FROM dw_facts
"""

CITY_PRICES = "SELECT city, avg(price_eur) AS avg_price FROM dw_facts JOIN dw_city USING (city_id) GROUP BY city"


def _top_neighborhoods(relation: str) -> str:
    return f"""
    SELECT city, neighborhood, avg(price_per_m2) AS avg_price_m2
    FROM {relation} JOIN dw_neighborhood USING (neighborhood_id, city_id)
    GROUP BY ALL ORDER BY avg_price_m2 DESC, city, neighborhood LIMIT 10"""


def _type_shares(relation: str) -> str:
    return f"""
    SELECT property_type, count(*) AS total_properties, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM {relation} GROUP BY property_type"""


TOP_NEIGHBORHOODS = _top_neighborhoods("dw_facts JOIN dw_city USING (city_id)")
TYPE_SHARES = _type_shares("dw_facts JOIN dw_property_type USING (property_type_id)")

CITY_DASHBOARD_BARS = f"""
    WITH chosen AS (
        SELECT * FROM dw_facts JOIN dw_city USING (city_id) JOIN dw_property_type USING (property_type_id)
    )
    SELECT 'kpi' AS panel, NULL::VARCHAR AS city,
           unnest(['total_properties', 'avg_price', 'avg_price_m2', 'avg_area']) AS label,
           unnest([total_properties, avg_price, avg_price_m2, avg_area]) AS value
    FROM ({CITY_DASHBOARD_KPIS})
    UNION ALL SELECT 'city_price', city, NULL, avg_price FROM ({CITY_PRICES})
    UNION ALL SELECT 'top_neighborhoods', * FROM ({_top_neighborhoods("chosen")})
    UNION ALL SELECT 'type_share', NULL, property_type, share_pct FROM ({_type_shares("chosen")})
"""

CITY_SCATTER_POINTS = """
    SELECT fact_id, city, neighborhood, property_type, area_m2, price_eur, bedrooms, price_per_m2,
           count(*) OVER () AS selected_count
    FROM dw_facts JOIN dw_city USING (city_id) JOIN dw_property_type USING (property_type_id)
    LEFT JOIN dw_neighborhood USING (neighborhood_id, city_id)
"""

MARKET_BREAKDOWN = """
    SELECT section, name, count(*) AS total_properties,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY section) AS share_pct, avg(price_eur) AS avg_price
    FROM (
        SELECT 'city' AS section, city AS name, price_eur FROM dw_facts JOIN dw_city USING (city_id)
        UNION ALL
        SELECT 'neighborhood', neighborhood, price_eur
        FROM dw_facts JOIN dw_neighborhood USING (neighborhood_id, city_id)
        UNION ALL
        SELECT 'property_type', property_type, price_eur FROM dw_facts JOIN dw_property_type USING (property_type_id)
    )
    GROUP BY section, name
"""

CITY_UNIT_PRICE_BOX_STATS = _box_stats(
    "dw_facts JOIN dw_city USING (city_id)", "price_per_m2", "city"
)
SEGMENT_UNIT_PRICE_BOX_STATS = _FACTS_CTE + _box_stats(
    "trimmed", "price_per_m2", "country, luxury_label"
)
BEDROOM_PRICE_BOX_STATS = f"""{_FACTS_CTE},
    usual AS (SELECT * FROM trimmed WHERE bedrooms <= (SELECT {quantile("bedrooms", 0.99)} FROM trimmed))
    {_box_stats("usual", "price_eur", "bedrooms, country")}
"""

_MEASURE_BINS = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN NULL WHEN max({name}) OVER () = min({name}) OVER () THEN 1
        ELSE least(20, 1 + floor(({name} - min({name}) OVER ()) * 20 / (max({name}) OVER () - min({name}) OVER ())))
    END::INT AS {name}"""
    for name in MEASURES
)
_BIN_PAIRS = " UNION ALL ".join(
    f"SELECT city, '{x}' AS x_column, '{y}' AS y_column, {x} AS x_bin, {y} AS y_bin FROM binned"
    for x, y in combinations_with_replacement(MEASURES, 2)
)
PAIR_PLOT = f"""
    WITH binned AS (SELECT city, {_MEASURE_BINS} FROM dw_facts JOIN dw_city USING (city_id))
    SELECT *, count(*) AS n_values FROM ({_BIN_PAIRS}) WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
"""

PRICE_HISTOGRAM = f"""{_FACTS_CTE},
    prices AS (
        SELECT country, price_eur, min(price_eur) OVER () AS lo, max(price_eur) OVER () AS hi
        FROM trimmed WHERE country IS NOT NULL
    ),
    counts AS (
        SELECT country, if(hi = lo, 1, least(60, 1 + floor((price_eur - lo) * 60 / (hi - lo))))::INT AS bin,
               count(*) AS n
        FROM prices GROUP BY ALL
    )
    SELECT country, bin, lo + (bin - 1) * (hi - lo) / 60 AS bin_low, lo + bin * (hi - lo) / 60 AS bin_high,
           coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(1, 61))::INT AS bin FROM (SELECT DISTINCT country, lo, hi FROM prices))
    LEFT JOIN counts USING (country, bin)
"""

CORRELATIONS = _FACTS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM trimmed WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product([*MEASURES, "luxury_threshold_country"], repeat=2)
)

DAILY_COUNTS = """
    SELECT scraping_date, count(*) AS num_properties FROM dw_facts JOIN dw_time USING (time_id) GROUP BY ALL
"""

CITY_LUXURY_RANKING = f"""{_FACTS_CTE},
    cities AS (
        SELECT country, city, count(*) AS total_properties, count(luxury_m2) AS luxury_properties,
               100 * count(luxury_m2) / count(*) AS luxury_pct, {quantile("luxury_m2", 0.5)} AS luxury_median_m2
        FROM (SELECT *, if(luxury_label = 'Luxury', price_per_m2, NULL) AS luxury_m2 FROM labelled)
        GROUP BY country, city HAVING total_properties >= 30 AND luxury_properties > 0
    )
    SELECT *, (rank() OVER (ORDER BY round(luxury_median_m2, 3) DESC))::INT AS overall_rank,
           (rank() OVER (PARTITION BY country ORDER BY round(luxury_median_m2, 3) DESC))::INT AS country_rank
    FROM cities
"""

CITY_LUXURY_GROWTH = f"""{_FACTS_CTE},
    years AS (
        SELECT country, city, year(scraping_date)::INT AS year, count(*) AS n, avg(price_per_m2) AS avg_price_m2
        FROM labelled JOIN dw_time USING (time_id) WHERE luxury_label = 'Luxury' GROUP BY ALL
    )
    SELECT country, city, year, n AS luxury_properties,
           100 * n / sum(n) OVER (PARTITION BY country, year) AS country_share_pct,
           avg_price_m2, avg_price_m2 / nullif(year_before, 0) AS growth_factor
    FROM years
    LEFT JOIN (SELECT country, city, year + 1 AS year, avg_price_m2 AS year_before FROM years)
        USING (country, city, year)
"""

INDEX_ADJUSTED_PRICES = f"""
    WITH quarterly AS (
        SELECT country, 4 * year::BIGINT + TRY_CAST(quarter[2] AS INT) AS since,
               avg(DISTINCT house_price_index) AS index_value
        FROM price_index
        WHERE year IS NOT NULL AND quarter IN ('Q1', 'Q2', 'Q3', 'Q4') AND {finite("house_price_index")} > 0
        GROUP BY ALL
    ),
    indexed AS (SELECT *, arg_max(index_value, since) OVER (PARTITION BY country) AS latest FROM quarterly)
    SELECT row_no, listings.country, scraping_date, {finite("price_eur")} AS price_eur, index_value,
           {finite("price_eur")} * latest / index_value AS adjusted_price
    FROM listings
    ASOF LEFT JOIN indexed
        ON listings.country = indexed.country AND 4 * year(scraping_date) + quarter(scraping_date) >= since
"""
