import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricegrove.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_ROWS, mutate_text, generate_text

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.archived_pages: queries_sql.PAGE_RECORDS,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None} | {
        20: mutate_text(generate_text(10, 80), 1, 1)
    }
    ids, values = list(texts), list(texts.values())
    tables = {
        "documents": {"doc_id": ids, "text": values},
        "pages": {"page_id": ids, "url": list(map(str, ids)), "html": values},
        "benchmark": {
            "item_id": [9, 10, 11, 12],
            "text": [
                generate_text(10, 20),
                generate_text(10, 14),
                "Again, again",
                None,
            ],
        },
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    conn = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    actual_df = query(spark, data_dir)
    expected = conn.sql(SQL_BY_QUERY[query])
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
