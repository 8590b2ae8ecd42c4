"""Tests that every plan with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from officine.plans.directory import PLANS
from officine.plans.sql import read_plan_sql
from tests.helpers import LARGE_DATA_CONF, assert_matches_statement, settings

parametrize_sql_plans = pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if read_plan_sql(plan)]
)


@parametrize_sql_plans
def test_plan_matches_sql_on_sample_catalogue(spark, sample_dir, name):
    assert_matches_statement(spark, PLANS[name], sample_dir)


@parametrize_sql_plans
def test_plan_matches_sql_on_edge_cases_with_many_partitions(spark, awkward_dir, name):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_statement(spark, PLANS[name], awkward_dir)


@parametrize_sql_plans
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_statement(spark, PLANS[name], empty_dir)
