"""Test each named query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_rows, connect_duckdb, get_reference_sql
from windrow.plans.catalog import named_queries

QUERIES = named_queries()
SQL_TYPES = {
    "VARCHAR": "string",
    'STRUCT(page VARCHAR, "views" BIGINT)[]': "array<struct<page:string,views:bigint>>",
}
WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [
    (tables, name) for tables in ("ordinary", "awkward", "empty") for name in WITH_SQL
]
CASES_WITHOUT_SQL = [("empty", name) for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "ordinary": data_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(dataset, name):
        result_df = QUERIES[name](spark.newSession(), folders[dataset])
        return result_df.dtypes, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_result_matches_reference_sql(results, folders, tables, name):
    dtypes, rows = results[tables, name].result()
    connection = connect_duckdb(folders[tables])
    expected = connection.sql(get_reference_sql(name))
    expected_types = [
        SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert_rows(rows, expected.fetchall())
    assert rows or tables == "empty"


@pytest.mark.parametrize(("tables", "name"), CASES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, tables, name):
    _, rows = results[tables, name].result()
    assert rows == []
