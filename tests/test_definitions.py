"""Tests that every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import CLUSTER_PLAN_CONF
from tests.compare import assert_matches_sql
from turnout.definitions import get_sql_definition
from turnout.jobs import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_source, awkward_source):
    """Submit the SQL comparison for each selected test and yield the futures by test name.

    Each future resolves to the job's result. Jobs on such small inputs spend most of their
    time waiting, so they run concurrently, each in its own Spark session.
    """
    setups_by_test = {
        "test_sample_data": (sample_source, {}),
        "test_awkward_data_with_cluster_plans": (awkward_source, CLUSTER_PLAN_CONF),
    }

    def run_and_compare(session, job, source, conf):
        for key, value in conf.items():
            session.conf.set(key, value)
        result_df = job(session, source)
        n_rows = assert_matches_sql(result_df, get_sql_definition(job), source)
        assert n_rows > 0, "the data gives this job nothing to do"
        return result_df

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test.name: pool.submit(
            run_and_compare,
            spark.newSession(),
            JOBS[test.callspec.id],
            *setups_by_test[test.originalname]
        )
        for test in request.session.items
        if test.originalname in setups_by_test
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=JOBS_WITH_SQL)
def comparison(request, comparisons):
    return comparisons[request.node.name]


def test_sample_data(comparison):
    comparison.result()


def test_awkward_data_with_cluster_plans(comparison, capsys):
    comparison.result().explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert "BroadcastExchange" not in plan, "something is broadcast whatever its size"
