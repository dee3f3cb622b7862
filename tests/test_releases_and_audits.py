"""The register's history, the audit of stored filings and the forecast of lost jobs, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from vigie.operators import filings, monitoring, releases
from vigie.session import fresh_work_path

DAYS = [dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2026, 1, 1)]
RELEASE = "siren string, department string, activity_code string, headcount_band int, closed int"


def release(spark, rows: dict[str, tuple]):
    return spark.createDataFrame([(siren, *state) for siren, state in rows.items()], RELEASE)


def test_history_gives_back_every_release(spark):
    same, moved, unknown = ("75", "A", 1, 0), ("69", "A", 1, 0), (None, "A", None, 0)
    shown = [{"stays": same, "moves": same, "leaves": same, "returns": same, "gaps": unknown},
             {"stays": same, "moves": moved, "leaves": same, "starts": same, "gaps": unknown},
             {"stays": same, "moves": same, "returns": same, "starts": same, "gaps": unknown}]
    store = fresh_work_path(spark, "history")
    for day, rows in zip(DAYS, shown):
        releases.merge_release(release(spark, rows), store, day)
    versions = releases.company_versions(spark, store)
    found = sorted((v["siren"], v["valid_from"], v["valid_to"]) for v in versions.collect())
    a, b, c = DAYS
    assert sorted(found, key=str) == sorted([("stays", a, None), ("gaps", a, None), ("moves", a, b), ("moves", b, c), ("moves", c, None),
                                             ("leaves", a, c), ("returns", a, b), ("returns", c, None), ("starts", b, None)], key=str)
    for day, rows in zip(DAYS, shown):
        assert {r["siren"]: tuple(r)[1:] for r in releases.register_on(versions, day).collect()} == rows

    releases.merge_release(release(spark, shown[2]), store, c)  # delivered twice
    assert sorted((v["siren"], v["valid_from"], v["valid_to"]) for v in releases.company_versions(spark, store).collect()) == found
    releases.merge_release(release(spark, shown[1]), store, c)  # and then corrected
    assert {r["siren"]: tuple(r)[1:] for r in releases.register_on(releases.company_versions(spark, store), c).collect()} == shown[1]
    with pytest.raises(ValueError, match="too late"):
        releases.merge_release(release(spark, shown[0]), store, a)


def payload(assets: float | None, net: float | None, indent: int | None = None) -> str:
    lines = [{"code": code, "m1": value} for code, value in (("BJ", assets), ("HN", net)) if value is not None]
    return json.dumps({"bilan": {"detail": {"pages": [{"liasses": lines}]}}}, indent=indent)


def test_stored_filings_are_compared_with_other_sources(spark):
    day = dt.date(2024, 12, 31)
    cases = {  # stored, response, backup -> status
        "same": (payload(5, 1), payload(5, 1, indent=2), None, "ok"),
        "absent": (None, payload(5, 1), None, "missing"),
        "absent, no figures": (None, None, "{}", "missing"),
        "hollow": ("{}", None, payload(5, 1), "empty"),
        "hollow everywhere": ("null", "{ }", None, "ok"),
        "revised": (payload(5, 1), payload(5, 1), payload(5, 2), "different"),
        "lost elsewhere": (payload(5, 1), "{}", None, "ok"),
        "alone": (payload(5, 1), None, None, "ok"),
    }
    sources = [spark.createDataFrame([(name, day, case[k]) for name, case in cases.items() if case[k] is not None] + [(None, day, "{}"), ("x", None, "{}")],
                                     "siren string, date_cloture date, payload string") for k in range(3)]
    got = {r["siren"]: tuple(r)[2:] for r in filings.reconcile_filings(*sources).collect()}
    assert got == {name: (*(source is not None for source in case[:3]), case[3]) for name, case in cases.items()}


def test_lost_jobs_add_up(spark):
    rows = [("75", "F", 3, 2.0, 0), ("75", "G", 11, 0.0, 0), ("69", "F", 0, 30.0, 0), ("69", "F", 5, 1.0, 1), (None, "F", 2, 1.0, 0)]
    scored = spark.createDataFrame([(*row, 2.0, 0.5) for row in rows],
                                   "department string, sector_code string, headcount_band int, age double, closed int, mu double, sigma double")

    def chance(age, years):
        def survival(t):
            return 1 / (1 + math.exp((math.log(t) - 2) / 0.5)) if t else 1
        return 1 - survival(age + years) / survival(age)

    got = {(r["department"], r["sector_code"]): tuple(r)[2:] for r in monitoring.jobs_at_risk(scored).collect()}
    staff = {0: 0, 2: 3, 3: 6, 11: 1000}
    for (department, sector), found in got.items():
        own = [r for r in rows if r[4] == 0 and department in (None, r[0]) and sector in (None, r[1])]
        assert found == pytest.approx((len(own), sum(chance(r[3], 1) for r in own), sum(chance(r[3], 3) for r in own),
                                       sum(staff[r[2]] for r in own), sum(staff[r[2]] * chance(r[3], 3) for r in own)))
    assert set(got) == {("75", "F"), ("75", "G"), ("69", "F"), ("75", None), ("69", None), (None, "F"), (None, "G"), (None, None)}
