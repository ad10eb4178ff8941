"""DuckDB reference SQL for the profiling queries, used as expected results in tests."""

from __future__ import annotations

from pyspark.sql.types import NumericType, StringType, StructType

from rooftally.audit.duckdb_sql import PHASE_FUNNEL
from rooftally.etl.duckdb_sql import (
    BRITISH_LISTINGS,
    PROCESSED_PRICE_INDEX,
    CLEANING_CTES,
    DUTCH_LISTINGS,
    FEED_CLEANING_CTES,
    FINITE_LISTINGS,
    SPANISH_LISTINGS,
)
from rooftally.functions.duckdb_sql import (
    finite,
    divide_half_even,
    outlier_count,
    quantile,
    strip,
)
from rooftally.schemas import (
    CATEGORY_COLUMNS,
    CLEAN_LISTINGS,
    LISTINGS,
    SKEWED_MEASURES,
    MEASURES,
    NUMERIC_COLUMNS,
    PRICE_INDEX,
    TEXT_COLUMNS,
    columns_of_type,
)
from rooftally.sources.tables import TABLE_SCHEMAS

_FINITE_LISTINGS_CTE = f"WITH known AS MATERIALIZED ({FINITE_LISTINGS}) "
_DATA_COLUMNS = LISTINGS.names[1:]

DUPLICATE_COUNTS = f"""{_FINITE_LISTINGS_CTE}
    SELECT count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM known)) AS exact_duplicates,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT source, property_id FROM known)) AS key_duplicates
    FROM known
"""

NUMERIC_SUMMARIES = _FINITE_LISTINGS_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean, stddev_samp({name}) AS std,
           min({name}) AS min_value, {quantile(name, 0.25)} AS q1, {quantile(name, 0.5)} AS median,
           {quantile(name, 0.75)} AS q3, max({name}) AS max_value
    FROM known""" for name in NUMERIC_COLUMNS)

VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS value, count(*) AS n_rows,
           row_number() OVER (ORDER BY count(*) DESC, {name}) AS position
    FROM listings WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORY_COLUMNS
)

OUTLIER_FENCES = _FINITE_LISTINGS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           {outlier_count("known", name)} AS outliers
    FROM (SELECT {quantile(name, 0.25)} AS q1, {quantile(name, 0.75)} AS q3 FROM known)"""
    for name in SKEWED_MEASURES
)

NULL_MASK = f"""{_FINITE_LISTINGS_CTE}
    SELECT row_no, {", ".join(f"{name} IS NULL AS {name}_null" for name in _DATA_COLUMNS)} FROM known
"""

AUTOMATIC_HISTOGRAMS = f"""{_FINITE_LISTINGS_CTE},
    numbers AS (
        UNPIVOT (SELECT {", ".join(SKEWED_MEASURES)} FROM known) ON COLUMNS(*) INTO NAME column_name VALUE x
    ),
    grids AS (
        SELECT column_name, min(x) AS lo, max(x) AS hi, {quantile("x", 0.75)} - {quantile("x", 0.25)} AS iqr,
               CASE WHEN hi = lo THEN 1 ELSE greatest(
                   ceil(log2(count(*)) + 1), ceil((hi - lo) * cbrt(count(*)) / nullif(2 * iqr, 0))
               ) END::BIGINT AS n_bins
        FROM numbers GROUP BY column_name
    )
    SELECT column_name, bin, n_bins, lo + (bin - 1) * (hi - lo) / n_bins AS bin_low,
           lo + bin * (hi - lo) / n_bins AS bin_high, count(*) AS n_values
    FROM (
        SELECT *, if(hi = lo, 1, least(n_bins, 1 + floor((x - lo) * n_bins / (hi - lo))))::BIGINT AS bin
        FROM numbers JOIN grids USING (column_name)
    )
    GROUP BY ALL
"""


def _column_profile_sql(name: str) -> str:
    columns_by_role = {
        "'Cuantitativa'": MEASURES,
        "'Cualitativa'": CATEGORY_COLUMNS,
        "'Temporal'": ["scraping_date"],
    }
    role = next(
        (role for role, columns in columns_by_role.items() if name in columns), "NULL"
    )
    blank_count = (
        f"count(*) FILTER ({strip(name)} = '')" if name in TEXT_COLUMNS else "NULL"
    )
    distinct_count = f"count(DISTINCT {name})" if name in CATEGORY_COLUMNS else "NULL"
    return f"""
    SELECT '{name}' AS column_name, '{LISTINGS[name].dataType.simpleString()}' AS data_type, {role} AS role,
           count(*) AS n_rows, count(*) - count({name}) AS null_count,
           {divide_half_even("10000 * null_count", "n_rows")} / 100 AS null_pct,
           {blank_count} AS blank_count, {distinct_count} AS distinct_count
    FROM known"""


COLUMN_PROFILE = _FINITE_LISTINGS_CTE + " UNION ALL ".join(
    map(_column_profile_sql, _DATA_COLUMNS)
)


def _dataset_summary_sql(name: str, table: str, table_schema: StructType) -> str:
    """Build the SQL for one dataset's summary row, with null and blank rates in basis points."""
    data_schema = StructType(
        [field for field in table_schema if field.name != "row_no"]
    )
    numeric_columns = columns_of_type(data_schema, NumericType)
    select_exprs = [
        f"{finite(col)} AS {col}" if col in numeric_columns else col
        for col in data_schema.names
    ]
    null_count = " + ".join(f"count(*) - count({col})" for col in data_schema.names)
    blank_count = " + ".join(
        f"count(*) FILTER ({strip(col)} = '')"
        for col in columns_of_type(data_schema, StringType)
    )
    return f"""(
    WITH cells AS MATERIALIZED (SELECT {", ".join(select_exprs)} FROM {table})
    SELECT '{name}' AS dataset, count(*) AS n_rows, {len(data_schema)} AS n_columns,
           {divide_half_even(f"10000 * ({null_count})", "n_rows * n_columns")} AS nulls,
           {divide_half_even(f"10000 * ({blank_count})", "n_rows * n_columns")} AS blanks,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cells)) AS duplicates,
           {" + ".join(["0", *(outlier_count("cells", col) for col in numeric_columns)])} AS outliers
    FROM cells)"""


_DATASET_SUMMARY_QUERIES = [
    *(
        _dataset_summary_sql(table, table, TABLE_SCHEMAS[table])
        for table in (
            "es_houses",
            "uk_transfers",
            "nl_houses",
            "price_index",
            "listings",
        )
    ),
    _dataset_summary_sql("clean_listings", "clean", CLEAN_LISTINGS),
]

_SUMMARY_WITH_TOTAL_SQL = f"""
    SELECT dataset, n_rows, n_columns::DOUBLE AS n_columns, nulls / 100 AS null_pct, blanks / 100 AS blank_pct,
           duplicates, outliers
    FROM lines
    UNION ALL
    SELECT 'TOTAL / MEDIA', sum(n_rows)::BIGINT, {divide_half_even("100 * sum(n_columns)", "count(*)")} / 100,
           {divide_half_even("sum(nulls)", "count(*)")} / 100, {divide_half_even("sum(blanks)", "count(*)")} / 100,
           sum(duplicates)::BIGINT, sum(outliers)::BIGINT
    FROM lines
"""

QUALITY_REPORT = f"""
    WITH {CLEANING_CTES}, lines AS MATERIALIZED ({" UNION ALL ".join(_DATASET_SUMMARY_QUERIES)})
    {_SUMMARY_WITH_TOTAL_SQL}
"""

_STAGE_SUMMARY_QUERIES = [
    _dataset_summary_sql("spain", f"({SPANISH_LISTINGS})", LISTINGS),
    _dataset_summary_sql("uk", f"({BRITISH_LISTINGS})", LISTINGS),
    _dataset_summary_sql("netherlands", f"({DUTCH_LISTINGS})", LISTINGS),
    _dataset_summary_sql("index_raw", f"({PROCESSED_PRICE_INDEX})", PRICE_INDEX),
    _dataset_summary_sql("index_clean", f"({PROCESSED_PRICE_INDEX})", PRICE_INDEX),
    _dataset_summary_sql("clean", "clean", CLEAN_LISTINGS),
]

BATCH_METRICS = f"""
    WITH {FEED_CLEANING_CTES}, lines AS MATERIALIZED ({" UNION ALL ".join(_STAGE_SUMMARY_QUERIES)})
    SELECT 'quality' AS report, dataset AS label,
           unnest(['n_rows', 'n_columns', 'null_pct', 'blank_pct', 'duplicates', 'outliers']) AS measure,
           unnest([n_rows, n_columns, null_pct, blank_pct, duplicates, outliers]) AS value
    FROM ({_SUMMARY_WITH_TOTAL_SQL})
    UNION ALL SELECT 'funnel', phase, 'output_rows', output_rows FROM ({PHASE_FUNNEL})
    UNION ALL SELECT 'daily', scraping_date::VARCHAR, 'num_properties', count(*) FROM clean GROUP BY scraping_date
"""
