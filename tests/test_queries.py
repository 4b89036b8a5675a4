"""Test queries end to end against their SQL specs and on empty tables."""

import pytest

from casecurve.query_index import QUERIES
from casecurve.specs import load_spec_sql, list_queries_with_specs
from tests.support import assert_matches_sql, get_physical_plan

FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("inputs", ["odd", "sample"])
@pytest.mark.parametrize("name", list_queries_with_specs())
def test_query_matches_sql_spec(spark, request, inputs, name):
    tables = request.getfixturevalue(inputs)
    result = QUERIES[name](spark, tables.location)
    plan = get_physical_plan(result)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    assert_matches_sql(result, load_spec_sql(name), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty, name):
    expected = [(0, None)] if name == "name_contains_total" else []
    assert QUERIES[name](spark, empty.location).collect() == expected
