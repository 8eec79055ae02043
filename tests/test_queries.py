"""Tests that every deterministic built-in query matches its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from signalmill.operators.blocks import BLOCK_ROWS_SETTING
from signalmill.plans.equivalents import equivalent_sql
from signalmill.plans.index import all_queries
from signalmill.sources.inputs import BATCH_BYTES_SETTING
from signalmill.workspace import scratch_scope
from tests.odd_plant import write_edge_case_dataset
from tests.support import assert_same_table, run_duckdb

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]

# Force small inputs through the large-input code paths: blocks, batches and shuffle joins.
LARGE_INPUT_CONF = {
    BLOCK_ROWS_SETTING: "200",
    BATCH_BYTES_SETTING: "60000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def results(request, session, small_data, tmp_path_factory):
    """Run the selected cases concurrently, mapping each to a future of its Spark and DuckDB results."""
    edge_case_dir = write_edge_case_dataset(tmp_path_factory.mktemp("odd_plant"))
    datasets = {"recorded": (small_data, {}), "odd": (edge_case_dir, LARGE_INPUT_CONF)}

    def run_case(name, plant):
        (data_dir, conf), spark = datasets[plant], session.newSession()
        for key, value in conf.items():
            spark.conf.set(key, value)
        with scratch_scope():
            actual = QUERIES[name](spark, data_dir).toArrow()
        return actual, run_duckdb(equivalent_sql(QUERIES[name]), data_dir)

    cases = [
        (item.callspec.params["name"], item.callspec.params["plant"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("plant", ["recorded", "odd"])
def test_query_matches_equivalent_sql(results, name, plant):
    actual, expected = results[name, plant].result()
    assert_same_table(actual, expected)
    assert (
        actual.num_rows or plant == "recorded"
    ), "the odd plant must give every query work"
