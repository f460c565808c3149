"""Check every analysis that has a SQL equivalent against that statement's result in DuckDB."""

import pytest

from arbordex import sql_statements
from arbordex.analyses import analyses
from tests.sql_check import assert_matches_sql

STATEMENTS = sql_statements.load_statements()
pytestmark = pytest.mark.parametrize("name", STATEMENTS)


def assert_analysis_matches_sql(spark, name, folder):
    assert_matches_sql(analyses()[name](spark, folder), STATEMENTS[name], folder)


def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_analysis_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, awkward_dir, name):
    assert_analysis_matches_sql(spark, name, awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_analysis_matches_sql(spark, name, empty_dir)
