"""Test the named queries against their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.support import assert_rows
from wakeline.llm import queries, queries_sql
from wakeline.sources.tables import table_path


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["near_duplicates", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(table_path(sample_dir, table_name)).create_view(
            table_name
        )
    expected = connection.sql(sql)
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
