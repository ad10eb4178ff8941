from __future__ import annotations

import duckdb
import pytest

from rooftally.llm import duckdb_sql, queries

EXPECTED_SQL = {
    queries.exact_duplicates: duckdb_sql.EXACT_DUPLICATES,
    queries.nearest_vectors: duckdb_sql.NEAREST_NEIGHBORS,
    queries.near_duplicate_groups: duckdb_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_word_windows: duckdb_sql.REPEATED_WORD_WINDOWS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_duckdb_reference(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(EXPECTED_SQL[query]).to_arrow_table()
    sort_keys = [(name, "ascending") for name in expected.column_names]

    actual = query(spark, data_dir).toArrow()

    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
