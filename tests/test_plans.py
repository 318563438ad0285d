"""Tests that compare each named plan with its reference SQL on typical, edge-case and empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from edgetally.plans.catalog import PLANS
from edgetally.plans.statements import SQL_DIR, load_statement
from tests.comparison import assert_matches_sql, physical_plan, query

PLANS_WITH_SQL = sorted(file.stem for file in SQL_DIR.glob("*.sql"))
PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(PLANS_WITH_SQL))

SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(
    spark, name, small_warehouse, odd_warehouse, empty_warehouse
):
    def check_plan(warehouse):
        result_df = PLANS[name](spark, warehouse)
        assert_matches_sql(result_df, warehouse, load_statement(name))
        assert not SLOW_OPERATORS.search(physical_plan(result_df))

    # Queries this small use at most one core, so run the three checks concurrently.
    with ThreadPoolExecutor() as pool:
        small_future, edge_case_future, empty_future = (
            pool.submit(check_plan, path)
            for path in (small_warehouse, odd_warehouse, empty_warehouse)
        )
    small_future.result()
    edge_case_future.result()
    empty_future.result()


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(odd_warehouse, name):
    assert query(odd_warehouse, load_statement(name))


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_reference_sql_handles_empty_tables(spark, empty_warehouse, name):
    expected_count = 1 if name.endswith("run_record") else 0
    assert PLANS[name](spark, empty_warehouse).count() == expected_count


def test_single_day_report_pushes_down_date_filter(spark, small_warehouse):
    plan = physical_plan(
        PLANS["regions_by_error_rate"](spark, small_warehouse, "2024-06-02"),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*Or\(EqualTo\(dt,2024-06-02\),IsNull\(dt\)\)", plan
    )


def test_every_plan_has_one_line_docstring():
    assert all(len(inspect.getdoc(plan).splitlines()) == 1 for plan in PLANS.values())
