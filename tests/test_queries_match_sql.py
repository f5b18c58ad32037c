"""Check that every query with reference SQL matches it on typical, edge-case and empty tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from starkiln import plans
from starkiln.plans.logistics import bronze, bronze_sql
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    physical_plan,
    run_sql,
    settings,
)


def discover_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Map query names to (function, SQL) for queries with a matching constant in their sibling ``_sql`` module."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            constants = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if (
                    name.upper() in constants
                    and "data_dir" in inspect.signature(query).parameters
                ):
                    queries[name] = query, constants[name.upper()]
    return queries


def without_ingested_at(query: Callable) -> Callable:
    return lambda spark, data_dir: query(spark, data_dir).drop("ingested_at")


QUERIES = {
    **discover_queries_with_sql(),
    "bronze_ingest": (
        without_ingested_at(bronze.bronze_ingest),
        bronze_sql.FIRST_FILE_ROWS,
    ),
    "bronze_ingest_all_files": (
        without_ingested_at(bronze.bronze_ingest_all_files),
        bronze_sql.ALL_FILE_ROWS,
    ),
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def outcomes(spark, request):
    """Run the selected queries concurrently, since query planning dominates the runtime on such small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    }

    def run_query(query: Callable):
        result = query(spark, data_dir)
        return data_dir, result.toArrow(), physical_plan(result)

    with settings(
        spark, CLUSTER_LIKE_CONF if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, (query, _) in QUERIES.items()
            if name in selected_names
        }


def test_queries_are_discovered():
    assert len(QUERIES) >= 75


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_without_cross_joins_or_python_udfs(outcomes, name):
    data_dir, actual, plan = outcomes[name].result()
    assert_same_rows(actual, run_sql(data_dir, QUERIES[name][1]))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
