"""Every query with reference SQL returns the same rows as the SQL."""

from __future__ import annotations

import pytest

from adledger.plans.sql import reference_sql
from adledger.plans import queries, writes

from tests.compare import assert_same


ORACLE_SQL = reference_sql()


def plan(name):
    return getattr(queries, name, None) or getattr(writes, name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf_dir, name):
    assert_same(plan(name)(spark, sf_dir), sf_dir, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = data_root + "/odd"
    assert_same(plan(name)(spark, odd), odd, ORACLE_SQL[name])
