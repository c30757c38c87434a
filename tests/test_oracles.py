"""Every job that has reference SQL returns what the SQL returns."""

import pytest

from songmood.jobs import job
from songmood.plans.oracles import oracle_queries

from compare import assert_same

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(job(name)(spark, tables), tables, ORACLES[name], places=6)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    assert_same(job(name)(spark, tables), tables, ORACLES[name], places=6)
