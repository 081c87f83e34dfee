"""Parity tests against DuckDB for the corpus reports that can be expressed in SQL."""

import duckdb
import pytest

from fieldcast.llm import queries, queries_sql
from fieldcast.llm.corpus import read_corpus_table
from fieldcast.sources.tables import create_local_dataframe, table_path
from tests.llm.corpora import make_clean_text
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.quality_rules: queries_sql.QUALITY_RULES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def odd_dir(spark, odd, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    items = [
        (9, make_clean_text(10, 30)),
        (10, "ONE"),
        (10, "a a"),
        (11, None),
        (None, "final words"),
    ]
    benchmark_df = create_local_dataframe(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))
    odd.write.parquet(table_path(data_dir, "documents"))
    return data_dir


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.register(
                table_name, read_corpus_table(spark, data_dir, table_name).toArrow()
            )
        assert_same_rows(
            query(spark, data_dir), conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
        )
