"""Reports on filed accounts, rejected rows and rescoring against plain loops over small made-up tables."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from vigie.operators import accounts, monitoring, ranking
from vigie.plans import etl
from vigie.tables import read_table

COMPANIES = "siren string, closed int, closed_on date, age double, name string, sector_code string"
FILINGS = "id long, siren string, date_cloture date, total_assets double, revenue double, net_result double, profitability double, asset_intensity double"


def filing(id_, siren, year, assets, revenue, net):
    share = (revenue or 0) or 1
    return id_, siren, dt.date(year, 12, 31), assets, revenue, net, None if net is None else net / share, None if assets is None else assets / share


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(ranking, "KEYS_PER_BUCKET", 5)
    firms = [(f"{k:09}", k % 3 == 0, None, 1.0, "x", "big" if k < 60 else f"s{k % 4}") for k in range(80)]
    firms = [(a, int(b), *rest) for a, b, *rest in firms]
    filed = [filing(k, f"{k % 90:09}", 2000 + k // 90, float(k * 7 % 50), float(k * 3 % 11), float(k % 9 - 4)) for k in range(200)]
    filed += [filing(500, f"{3:09}", 2030, None, 4.0, 0.0), filing(501, f"{3:09}", 2030, 8.0, 4.0, None)]
    return firms, filed, spark.createDataFrame(firms + firms[:9], COMPANIES), spark.createDataFrame(filed, FILINGS)


def test_sector_profile_equals_plain_medians(tables):
    firms, filed, companies, filings = tables
    sector = {f[0]: f[5] for f in firms}
    got = {r["sector_code"]: tuple(r)[1:] for r in accounts.sector_financial_profile(filings, companies).collect()}
    for name in set(sector.values()):
        own = [f for f in filed if sector.get(f[1]) == name]

        def median(values):
            return statistics.median(values) if values else None

        assert got.pop(name) == (len(own), len({f[1] for f in own}), median([f[3] for f in own if f[3]]), median([f[4] for f in own if f[4]]),
                                 median([f[6] for f in own if f[4] and f[5]]))
    assert not got


def test_deciles_keep_equal_values_together(tables):
    firms, filed, companies, filings = tables
    closed = {f[0]: f[1] for f in firms}
    got = {(r["measure"], r["decile"]): tuple(r)[2:] for r in accounts.closure_risk_by_financials(filings, companies).collect()}
    for measure, figures, value in (("asset_intensity", (3, 4), 7), ("profitability", (4, 5), 6)):
        latest = {}
        for f in sorted(filed, key=lambda f: (f[2], f[0])):
            if f[1] in closed and all(f[i] for i in figures):
                latest[f[1]] = f[value]
        n, groups = len(latest), {}
        for siren, v in latest.items():
            smaller = sum(w < v for w in latest.values())
            groups.setdefault(next(k for k in range(1, 11) if 10 * smaller <= k * (n - 1)), []).append((v, closed[siren]))
        for decile, own in groups.items():
            ends = sum(c for _, c in own)
            assert got.pop((measure, decile)) == (len(own), ends, pytest.approx(100 * ends / len(own)), min(own)[0], max(own)[0])
    assert not got


def test_failed_and_repeated_scorings_change_no_status(spark):
    at = [dt.datetime(2026, 1, day) for day in range(1, 9)]
    companies = spark.createDataFrame([(k, c, None, 1.0, "x", "s") for k, c in (("a", 0), ("b", 0), ("c", 1), ("d", 0))], COMPANIES)
    scores = [("a", 5.0, 1.0, at[0]), ("a", 1.0, 1.0, at[1]), ("b", 1.0, 1.0, at[3]), ("c", 5.0, 1.0, at[0]), ("c", 1.0, 1.0, at[1])]
    noise = [("a", None, 1.0, at[5]), scores[1], scores[1], scores[2], ("b", None, 1.0, at[0]), ("x", 1.0, 1.0, at[0])]
    late = [("d", 1.0, 1.0, at[7]), ("d", 5.0, 1.0, at[2]), ("d", 1.0, 1.0, at[1])]
    found = [monitoring.status_changes(companies, spark.createDataFrame(rows, "siren string, mu double, sigma double, scored_at timestamp")).collect()
             for rows in (scores + late, noise + late[::-1] + scores[::-1])]
    assert sorted(found[0]) == sorted(found[1])
    assert {(r["siren"], r["previous_scored_at"], r["scored_at"], r["worse"]) for r in found[0]} == {("a", at[0], at[1], True), ("d", at[2], at[7], True)}


def test_weeks_do_not_depend_on_the_time_zone(spark, sf0001):
    scores = read_table(spark, sf0001, "risk_scores")
    before = sorted(monitoring.model_drift(scores).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [r["week"] for r in sorted(monitoring.model_drift(scores).collect())] == [r["week"] for r in before]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rejects_and_kept_rows_make_up_the_register(spark, sf0001, odd):
    for folder in (sf0001, odd):
        raw, steps = read_table(spark, folder, "register_extract"), {}
        kept = etl.clean_register(spark, folder, report=steps)
        rejects = etl.register_rejects(spark, folder)
        assert rejects.count() + kept.count() == raw.count() == steps["raw"] and kept.count() == steps["complete"]
        assert raw.select("siren").exceptAll(rejects.select("siren")).exceptAll(kept.select("siren")).count() == 0
        per = {r["reason"]: r["count"] for r in rejects.groupBy("reason").count().collect()}
        assert per.get("secondary", 0) == raw.where("etablissementsiege <> 'oui' OR etablissementsiege IS NULL").count()
        assert per.get("dormant", 0) == steps["in_scope"] - steps["active_or_recent"]
        assert rejects.where((F.col("reason") == "incomplete") != (F.size("missing") > 0)).count() == 0
    assert rejects.columns == ["siren", "siret", "reason", "missing"]
