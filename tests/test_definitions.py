"""Check the physical plans of queries that have a SQL definition for operators that scale poorly."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import ticketloom
from tests.support import physical_plan
from ticketloom.cli import find_queries
from ticketloom.definitions import definition

DEFINED = {path.stem for path in Path(ticketloom.__file__).parent.glob("*/sql/*.sql")}
QUERIES = {name: query for name, query in find_queries().items() if name in DEFINED}


@pytest.fixture(scope="module")
def plans() -> list[str]:
    """Accumulate the physical plan of every DataFrame the queries return, write or checkpoint."""
    return []


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, plans):
    """Return result futures by query name. Queries run concurrently because they mostly wait on small data."""
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(physical_plan(df))
            return action(df)

        return wrapper

    def run_query(query):
        return with_plan_capture(dataframe_cls.toArrow)(query(spark, data_dir))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.mark.parametrize(
    "operator",
    ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "MapInArrow"],
)
def test_plans_have_no_cross_joins_or_python_udfs(operator, outcomes, plans):
    assert len(plans) > 2 * len(outcomes)
    assert [plan for plan in plans if operator in plan] == []
