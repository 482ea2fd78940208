"""Compare each exact-result query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.stated_queries import REFERENCE_QUERIES
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    run_duckdb,
    make_session,
)

_EXTREME_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Pacific/Kiritimati"}

# Maps each case to its data directory fixture and Spark session config.
CASES = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {**LARGE_DATA_CONF, **_EXTREME_TIMEZONE_CONF}),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def stored_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture each session's write and checkpoint plans, since they do not appear in the query's final plan."""
    plans = defaultdict(list)

    def with_plan_capture(method: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans[df.sparkSession].append(get_physical_plan(df))
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint))
        yield plans


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession, stored_plans
) -> Iterator[dict[tuple, Future]]:
    """Run all selected comparisons concurrently, because one small query leaves most cores idle."""

    def compare(query: Callable, data_dir: str, conf: dict[str, str]) -> None:
        result_df = query(session := make_session(spark, conf), data_dir)
        assert_same_rows(result_df, run_duckdb(data_dir, REFERENCE_QUERIES[query]))
        plans = [*stored_plans.pop(session, []), get_physical_plan(result_df)]
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for params in selected_params:
        fixture_name, conf = CASES[params["case"]]
        data_dir = request.getfixturevalue(fixture_name)
        futures[params["query"], params["case"]] = pool.submit(
            compare, params["query"], data_dir, conf
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, case):
    comparisons[query, case].result()
