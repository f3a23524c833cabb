import duckdb
import pyarrow as pa
import pytest

from fixcast.llm import queries, query_sql
from tests.support import assert_same_rows

STATEMENTS = {
    queries.benchmark_overlap: query_sql.BENCHMARK_OVERLAP_SQL,
    queries.url_verdicts: query_sql.URL_VERDICTS_SQL,
    queries.quality_verdicts: query_sql.QUALITY_VERDICTS_SQL,
    queries.deduplicated_lines: query_sql.DEDUPLICATED_LINES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir), pa.table(connection.sql(STATEMENTS[query]))
        )
