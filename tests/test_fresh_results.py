"""Queries follow the tables: new data give new results in the same session, and plans read only what they need."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql import functions as F

from vigie.operators import ranking as W
from vigie.operators.relational import dedup_companies
from vigie.plans import etl, portfolio
from vigie.tables import COMPANY_COLUMNS, companies

from .frames import copy_tables


@pytest.mark.parametrize("name", ["risk_percentile", "horizon_summary", "roc_auc_closure", "concordance_index", "risk_density",
                                  "sector_alert_summary", "risk_quintile_departments", "sample_filing_batch"])
def test_replaced_tables_give_new_results(spark, sf001, tmp_path, name):
    query = getattr(portfolio, name, None) or etl.sample_filing_batch
    folder = str(tmp_path / "tables")
    copy_tables(sf001, folder)
    before = sorted(map(str, query(spark, folder).collect()))
    half = companies(spark, sf001).where(F.crc32("siren") % 2 == 0)
    changed = half.withColumn("closed", F.when(F.crc32("siren") % 4 == 0, 0).otherwise(F.col("closed")))
    changed.coalesce(1).write.mode("overwrite").parquet(f"{folder}/companies.parquet.new")
    part = next((tmp_path / "tables" / "companies.parquet.new").glob("*.parquet"))
    shutil.copyfile(part, f"{folder}/companies.parquet")
    after = sorted(map(str, query(spark, folder).collect()))
    spark.catalog.clearCache()
    assert after != before
    assert after == sorted(map(str, query(spark, folder).collect()))


def test_exceedance_reads_only_what_it_needs(spark, sf0001):
    plan = portfolio.threshold_exceedance(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = {c for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in re.findall(r"(\w+):", schema)}
    assert read == {"siren", "closed", "mu", "sigma", "scored_at"}


def test_wanted_columns_do_not_change_the_pick(spark, odd):
    table = companies(spark, odd)
    whole = dedup_companies(table)
    for wanted in ([], ["closed"], ["age"], ["sector_code", "closed"], ["longitude"], COMPANY_COLUMNS):
        some = dedup_companies(table, wanted)
        assert some.exceptAll(whole.select(some.columns)).count() == 0 and some.count() == whole.count()


def test_medians_of_uneven_groups(spark, monkeypatch):
    monkeypatch.setattr(W, "KEYS_PER_BUCKET", 7)
    rows = [("big", float(k * k % 101)) for k in range(150)] + [("a", 1.0), ("a", 4.0), ("b", 2.0), ("b", 2.0), ("b", 9.0), ("none", None)]
    frame = spark.createDataFrame(rows, "g string, v double")
    squares = sorted(v for g, v in rows if g == "big")
    assert {r["g"]: r["median"] for r in W.grouped_medians(frame, ["g"], "v").collect()} == {
        "big": (squares[74] + squares[75]) / 2, "a": 2.5, "b": 2.0}
    assert W.exact_quantiles(frame.where("g = 'big'"), "v", [0.5, 1.0]) == [(squares[74] + squares[75]) / 2, squares[-1]]
