"""End-to-end query tests: each query must match its reference SQL, if any, and handle empty tables.

Spark job startup dominates the runtime on small inputs, so the cases run concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quoteloom.operators.joins import BROADCAST_LIMIT_SETTING
from quoteloom.queries import sql
from quoteloom.queries.catalog import all_queries
from quoteloom.streaming.replay import BATCH_ROWS_SETTING
from tests.helpers import assert_matches_sql, get_executed_plan, write_tables

QUERIES = all_queries()
CASES = [
    (market, name)
    for market in ("sample", "awkward", "empty")
    for name in QUERIES
    if sql.has_statement(name) or market == "empty"
]

# Results must not change under these settings: a DST time zone, salted joins instead of broadcasts,
# a different shuffle partition count, tiny Arrow batches, and multiple micro-batches per stream.
ADVERSE_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_LIMIT_SETTING: "0",
    BATCH_ROWS_SETTING: "1000",
}


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_market, awkward_market, tmp_path_factory
) -> Iterator[dict]:
    data_dirs = {
        "sample": sample_market,
        "awkward": awkward_market,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(market: str, name: str) -> None:
        session = spark.newSession()
        for key, value in ADVERSE_SETTINGS.items() if market != "sample" else ():
            session.conf.set(key, value)
        result = QUERIES[name](session, data_dirs[market])
        assert not any(
            join in get_executed_plan(result) for join in ("Cartesian", "NestedLoop")
        )
        if sql.has_statement(name):
            assert_matches_sql(result, name, data_dirs[market])
        else:
            assert result.collect() == []

    module_items = (
        item for item in request.session.items if item.parent is request.node
    )
    selected_cases = [item.callspec.params for item in module_items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["market"], case["name"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("market", "name"), CASES)
def test_query(outcomes: dict[tuple, Future], market, name):
    outcomes[market, name].result()
