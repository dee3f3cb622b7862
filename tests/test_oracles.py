"""Every report with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from vigie.plans import etl, features, portfolio, quality, reports
from vigie.plans.oracles import oracle_queries

from .frames import assert_same_rows, duck, duck_rows, spark_rows

MODULES = (reports, portfolio, quality, features, etl)


def plan(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_oracle_sf001(spark, sf001, duck_sf001, name):
    df = plan(name)(spark, sf001)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck_sf001, oracle_queries()[name], cols), name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_oracle_odd(spark, odd, duck_odd, name):
    df = plan(name)(spark, odd)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck_odd, oracle_queries()[name], cols), name)
