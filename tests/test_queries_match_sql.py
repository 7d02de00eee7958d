"""Check that every query with reference SQL returns exactly the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from odflow.catalogue import all_queries
from tests.building import generate_dirty_tables, write_tables
from tests.comparing import assert_same_rows, get_reference_sql, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Low thresholds force the edge-case tables through the code paths for very large, skewed data.
LARGE_SCALE_SETTINGS = {
    "spark.odflow.heavyDeviceRows": "60",
    "spark.odflow.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def folders(tables, awkward, tmp_path_factory) -> dict[str, str]:
    tables_without_pings = {**generate_dirty_tables(), "pings": [], "late_pings": []}
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), **tables_without_pings)
    return {"sample": tables, "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(spark, request, folders):
    """Run the selected queries concurrently in separate sessions, as one query leaves cores idle."""

    def run_query(name: str, case: str) -> pa.Table:
        session = spark.newSession()
        for setting in LARGE_SCALE_SETTINGS.items() if case == "awkward" else ():
            session.conf.set(*setting)
        return QUERIES[name](session, folders[case]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, folders, name, case):
    expected = run_sql(folders[case], get_reference_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(outcomes[name, case].result(), expected)


@pytest.mark.parametrize("case", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_pings(outcomes, folders, name, case):
    actual = outcomes[name, case].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(
            actual, run_sql(folders[case], get_reference_sql(QUERIES[name]))
        )
    else:
        assert actual.drop_null().num_rows == 0
