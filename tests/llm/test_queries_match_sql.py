import os

import duckdb
import pytest

from flowsieve.llm import queries, queries_sql
from tests.llm.corpora import sort_rows


@pytest.mark.parametrize(
    ("query", "sql", "size"),
    [
        (
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            "sf0.01",
        ),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES, "sf0.01"),
        (queries.repeated_spans, queries_sql.REPEATED_SPANS, "sf0.001"),
        (queries.similar_embeddings, queries_sql.SIMILAR_EMBEDDINGS, "sf0.001"),
        (queries.collocations, queries_sql.COLLOCATIONS, "sf0.001"),
    ],
    ids=[
        "contamination",
        "exact_duplicates",
        "repeated_spans",
        "embeddings",
        "collocations",
    ],
)
def test_query_matches_reference_sql(spark, query, sql, size):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(sql)
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df) == sort_rows(expected.fetchall())
