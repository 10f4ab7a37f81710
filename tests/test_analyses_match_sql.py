"""Compare analyses with their reference SQL in DuckDB on sample, edge-case and empty tables."""

import re

import pytest

from starsift.queries.catalog import discover_analyses
from tests.comparison import assert_matches_sql, physical_plan, get_reference_sql

ANALYSES_WITH_SQL = {
    name: analysis
    for name, analysis in discover_analyses().items()
    if get_reference_sql(analysis)
}
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
# A text expression in a filter was copied there by predicate pushdown, so it is evaluated twice.
EXPENSIVE_FILTER_PATTERN = re.compile(
    r"^Condition : .*(UDF|replace|split)\(", re.MULTILINE
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_analysis_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = ANALYSES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(ANALYSES_WITH_SQL[name]))
    plan = physical_plan(result_df)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
    assert not EXPENSIVE_FILTER_PATTERN.search(plan)
