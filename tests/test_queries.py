"""Compare each catalog query with its SQL definition on sample, edge-case and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tailrace import tables
from tailrace.queries.catalog import discover_queries
from tailrace.queries.sql import list_query_names, build_query_sql
from tests.awkward import generate_edge_case_feeds, write_extracts
from tests.comparison import assert_arrow_tables_equal, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_query_names())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - list_query_names())
SESSION_TIME_ZONES = {"sample": "UTC", "awkward": "America/St_Johns", "empty": "UTC"}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "sample": data_root / "sf0.001",
        "awkward": write_extracts(
            spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds()
        ),
        "empty": write_extracts(spark, tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def result(request, spark, folders):
    """Run the selected tests' queries concurrently and yield a function that waits for a result."""

    def run_query(name, extracts):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONES[extracts])
        return QUERIES[name](session, str(folders[extracts])).toArrow()

    selected_tests = [
        item for item in request.session.items if "result" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, kind): pool.submit(run_query, name, kind)
            for name in query_names
            for kind in folders
        }
        yield lambda name, extracts: futures[name, extracts].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extracts", SESSION_TIME_ZONES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_queries_match_sql_definitions(result, folders, name, extracts):
    with connect_duckdb(folders[extracts]) as connection:
        assert_arrow_tables_equal(
            result(name, extracts),
            connection.sql(build_query_sql(name)).to_arrow_table(),
        )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_have_stable_schema(result, name):
    edge_case_result = result(name, "awkward")
    empty_result = result(name, "empty")
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )
    assert min(len(edge_case_result), len(result(name, "sample"))) >= max(
        1, len(empty_result)
    )


def test_published_control_totals_match_sql_definitions(spark, data_root):
    sample_dir = data_root / "sf0.001"
    sources = {
        tables.DAILY_BENCHMARKS: ("daily_benchmark_prices", "avg_price"),
        tables.MONTHLY_BENCHMARKS: ("monthly_benchmark_prices", "ota2201_price"),
        tables.HOURLY_PROFILE: ("hourly_profile", "avg_price"),
        tables.NATIONAL_STORAGE: ("national_storage", "pct_of_mean"),
        tables.PRICE_VS_STORAGE: ("price_vs_storage", "storage_pct_of_mean"),
        tables.NODE_PREMIUM: ("node_premium", "avg_price"),
    }
    published = QUERIES["analytics_rebuild"](spark, str(sample_dir)).collect()
    assert sorted(row.table_name for row in published) == sorted(sources)
    with connect_duckdb(sample_dir) as connection:
        for table, row_count, total, comment in published:
            query, measure = sources[table]
            expected = connection.sql(
                f"SELECT count(*), sum({measure}) FROM ({build_query_sql(query)})"
            )
            assert (row_count, total) == pytest.approx(expected.fetchall()[0])
            assert comment
