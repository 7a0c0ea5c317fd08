"""Compare each built-in query with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hooptrace import settings
from hooptrace.plans.catalog import all_queries
from hooptrace.plans.statements import has_statement, build_statement
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()

# Run the messy season through the large-scale code paths: many blocks, skewed groups and no
# broadcast joins. The session time zone has a fractional-hour UTC offset.
STRESS_CONF = {
    settings.SKEW_THRESHOLD_ROWS.key: "60",
    settings.BLOCK_LENGTH.key: "7",
    settings.LARGE_FILE_BYTES.key: "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["sample", "messy"])
def results(request, spark, seasons, messy_season):
    """Run the selected queries concurrently and yield the season path and futures by query name."""
    session = spark.newSession()
    season_path = f"{seasons}/sf0.01"
    if request.param == "messy":
        season_path = messy_season
        for key, value in STRESS_CONF.items():
            session.conf.set(key, value)
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["results"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield season_path, {
            name: pool.submit(
                lambda query: query(session, season_path).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(results, name):
    season_path, futures = results
    assert_same_rows(
        futures.pop(name).result(), run_sql(season_path, build_statement(name))
    )
