"""Hand-built edge cases for the cleaning, filings, history and scoring rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vigie.functions import risk as R
from vigie.operators import filings as Fi
from vigie.operators import history as H
from vigie.operators import ranking as W
from vigie.operators import scoring as S
from vigie.sources.register_csv import parse_register_lines


def test_csv_lines_pad_truncate_and_quote(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, "﻿ a ;b;c"), ("f.csv", 2, "1;2"), ("f.csv", 3, "1;2;3;4"), ("f.csv", 4, '1;"x;y";3'),
         ("f.csv", 5, "   "), ("f.csv", 6, '7;"say ""hi""";9')],
        "file_name string, line_no long, line string")
    rows = parse_register_lines(lines, ["a", "b", "c"]).orderBy("line_no").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [("1", "2", ""), ("1", "2", "3"), ("1", "x;y", "3"),
                                             ("7", 'say "hi"', "9")]


def _raw(spark, rows):
    cols = ["datecreationunitelegale", "datedebutunitelegale", "datecreationetablissement",
            "datefermetureetablissement", "datefermetureunitelegale", "etatadministratifetablissement",
            "etatadministratifunitelegale", "trancheeffectifsunitelegale"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_structured_filings_beat_documents(spark):
    body = ('{"bilansSaisis": [{"siren": "000000001", "dateCloture": "2020-12-31", "bilanSaisi": {"v": 1}},'
            '{"siren": "000000001", "dateCloture": "2020-12-31", "confidentiality": null, "bilanSaisi": {"v": 2}}],'
            '"bilans": [{"siren": "000000001", "dateCloture": "2020-12-31", "libelle": "Comptes annuels"},'
            '{"siren": "000000001", "dateDepot": "2021-06-30", "libelle": "BILAN"},'
            '{"siren": "000000001", "dateDepot": "2021-06-30", "libelle": "Bilan bis"}]}')
    df = spark.createDataFrame([("000000001.json", dt.datetime(2026, 1, 1), body),
                                ("000000002.json", dt.datetime(2026, 1, 1), '{"bilansSaisis": [')],
                               "file_name string, fetched_at timestamp, body string")
    rows = {r.date_cloture: r for r in Fi.extract_filings(df).collect()}
    assert set(rows) == {dt.date(2020, 12, 31), dt.date(2021, 6, 30)}
    assert rows[dt.date(2020, 12, 31)].source == "STRUCT" and '"v":2' in rows[dt.date(2020, 12, 31)].payload.replace(" ", "")
    assert rows[dt.date(2020, 12, 31)].confidentialite is None
    assert rows[dt.date(2021, 6, 30)].source == "PDF_DOCUMENT" and "BILAN" in rows[dt.date(2021, 6, 30)].payload


def _store(spark, payloads):
    return spark.createDataFrame([(i + 1, "000000001", dt.date(2020, 1, 1 + i), "Public", p,
                                   dt.datetime(2026, 1, 1), "STRUCT") for i, p in enumerate(payloads)],
                                 "id long, siren string, date_cloture date, confidentialite string, "
                                 "donnees_liasses string, created_at timestamp, source string")


def test_financial_truthiness_and_ratios(spark):
    nested = ('{"bilan": {"detail": {"pages": [{"liasses": [{"code": "EE", "m1": "", "m3": "40"},'
              '{"code": "DI", "m1": "-10", "m3": null}, {"code": "DI", "m1": "-4", "m3": null}]}]}}}')
    store = _store(spark, ['{"AT": 0, "210": 5}', '{"AT": "0", "210": 5}', '{"DI": -10}', nested,
                           "{'BJ': '7'}", "{}", "null", '{"AT": "abc"}'])
    got = {r.id: r for r in Fi.compute_financials(store).collect()}
    assert got[1].total_assets == 5 and got[2].total_assets == 0
    assert got[3].profitability == -10  # revenue 0 is replaced by 1
    assert got[4].revenue == 40 and got[4].net_result == -4  # m3 when m1 is empty; last repeated code wins
    assert got[5].total_assets == 7  # single-quoted dict text
    assert 6 not in got and 7 not in got
    assert got[8].total_assets is None
    cov = Fi.extraction_coverage(store).collect()[0]
    assert cov.filings == 6 and cov.nested_payloads == 1


def test_age_rounding_and_truncation(spark):
    df = spark.createDataFrame([(2.5, 0), (3.5, 1)], "age double, closed int")
    assert sorted(r.age_years for r in H.age_distribution(df).collect()) == [2, 4]
    assert sorted(r.age_years for r in H.closure_rate_by_age(df).collect()) == [2, 3]


def test_hazard_exposure_threshold(spark):
    rows = [("AA", 0.5, 0)] * 30 + [("BB", 0.5, 0)] * 30 + [("BB", 0.0, 1)]
    df = spark.createDataFrame(rows, "sector_code string, age double, closed int")
    got = {(r.sector_code, r.age_years): r for r in H.sector_hazard(df).collect()}
    assert ("AA", 0) not in got
    assert got[("BB", 0)].exposed == 31 and got[("BB", 0)].deaths == 1


def test_year_over_year_edges(spark):
    dates = [dt.date(2024, 2, 1)] * 3 + [dt.date(2023, 3, 1)] * 2 + [dt.date(2024, 3, 1)] * 3
    df = spark.createDataFrame([(d,) for d in dates], "closed_on date")
    got = {(r.year, r.month): r.pct_change for r in H.monthly_year_over_year(df).collect()}
    assert got[(2024, 1)] == 0.0 and math.isinf(got[(2024, 2)]) and got[(2024, 3)] == 50.0
    assert got[(2023, 3)] == 0.0


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0)], "siren string, mu double")
    exact = {r.siren: r.risk_index for r in W.average_rank_percentile(df, "mu").collect()}
    assert exact == {"a": 100.0, "b": 62.5, "c": 62.5, "d": 25.0}


def test_horizon_risk_and_rank_curves(spark):
    df = spark.createDataFrame([("x", 2.0, 0.8)], "siren string, mu double, sigma double")
    r = S.with_horizon_risks(df, digits=2).collect()[0]
    assert (r.prob_1y, r.prob_2y, r.prob_3y) == (7.59, 16.33, 24.48)
    idx = spark.createDataFrame([("x", 70.0)], "siren string, risk_index double")
    p = S.rank_probabilities(idx).collect()[0]
    assert (p.prob_1y, p.prob_2y, p.prob_3y) == (0.67, 50.0, 89.5)


def test_status_boundaries(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (20.0,), (0.0,)], "p double")
    got = df.select(R.expert_status(F.col("p")).alias("s"),
                    R.interval_bands(F.col("p"), R.TRANSITION_BANDS).alias("t")).collect()
    assert [g.s for g in got] == [R.STATUS_HEALTHY, R.STATUS_OBSERVATION, R.STATUS_VIGILANCE, R.STATUS_HEALTHY]
    assert got[3].t is None


def test_store_append_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    _store(spark, ['{"AT": 1}']).write.parquet(path)
    batch = spark.createDataFrame([("000000001", dt.date(2020, 1, 1), "Public", "{}", "STRUCT"),
                                   ("000000002", dt.date(2021, 1, 1), "Public", '{"AT": 2}', "STRUCT")],
                                  "siren string, date_cloture date, confidentialite string, payload string, source string")
    for expected in (2, 2):
        store = spark.read.parquet(path)
        Fi.new_store_rows(batch, store).select(*Fi.STORE_COLUMNS).write.mode("append").parquet(path)
        out = spark.read.parquet(path)
        assert out.count() == expected
        assert out.select("id").distinct().count() == expected
    kept = spark.read.parquet(path).where(F.col("id") == 1).collect()[0]
    assert kept.donnees_liasses == '{"AT": 1}'


@pytest.mark.parametrize("values", [[1.0, 2.0, 2.0, 3.0], [5.0] * 40 + [1.0, 2.0], [float(i % 7) for i in range(300)]])
def test_approx_percentile_is_close(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "siren string, mu double")
    exact = {r.siren: r.risk_index for r in W.average_rank_percentile(df, "mu").collect()}
    approx = {r.siren: r.risk_index for r in W.approx_rank_percentile(df, "mu").collect()}
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.5


def test_landed_json_files_and_id_batches(spark, tmp_path):
    from vigie.sources.landed import read_landed_json, write_json_array
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "000000001.json").write_text('{\n  "bilansSaisis": []\n}\n')
    (folder / "000000002.json").write_text("[]")
    got = {r.file_name: r.body for r in read_landed_json(spark, str(folder)).collect()}
    assert set(got) == {"000000001.json", "000000002.json"} and got["000000002.json"] == "[]"
    assert read_landed_json(spark, str(tmp_path / "missing")).count() == 0
    ids = spark.createDataFrame([("000000002",), ("000000001",)], "siren string")
    write_json_array(ids, "siren", str(tmp_path / "batch"))
    text = spark.read.text(str(tmp_path / "batch")).collect()[0].value
    assert text == '["000000001","000000002"]'


def test_register_csv_files_and_extra_schemes(spark, tmp_path):
    from vigie.sources.register_csv import read_register_csv
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text('﻿ a ;b;c\n1;2\n1;2;3;4\n1;"x;y";3\n', encoding="utf-8")
    rows = read_register_csv(spark, str(folder)).collect()
    assert sorted((r.a, r.b, r.c) for r in rows) == [("1", "2", ""), ("1", "2", "3"), ("1", "x;y", "3")]
    df = spark.createDataFrame([(50.0, 60.0), (95.0, 3.0), (0.0, 25.0)], "idx double, p double")
    got = df.select(R.rank_level(F.col("idx")).alias("l"), R.two_sided_band(F.col("p"), 5).alias("f")).collect()
    assert [(g.l, g.f) for g in got] == [("Faible", "fragile"), ("Critique", "solid"), (None, "fragile")]


def test_prepare_requests_codes(spark):
    from vigie.operators.features import prepare_requests
    comp = spark.createDataFrame(
        [("2A", 1, "10", "5499")] * 10 + [("75", 0, "56", "5710")] * 990 + [("75", 1, "99", "5499")],
        "department string, closed int, sector_code string, legal_form string")
    req = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1), None, None, "2a", "56", "5710 SAS", None),
         (1, dt.datetime(2026, 6, 1), None, None, "2a", "56", "5710 SAS", None),
         (2, dt.datetime(2026, 6, 2), 3.5, 2, " 75 ", "99", "57", 1),
         (3, dt.datetime(2026, 6, 3), 1.0, 0, "1", "10", "", 0),
         (4, dt.datetime(2026, 6, 4), 1.0, 0, "XX", "56.10A", None, 0),
         (5, dt.datetime(2026, 6, 5), 1.0, 0, None, "5", "5710", 0)],
        "request_id long, received_at timestamp, age_estime double, tranche_effectif_num int, "
        "code_departement string, code_ape string, categorie_juridique string, is_ess int")
    got = {r.request_id: r for r in prepare_requests(req, comp).collect()}
    assert len(got) == 5
    assert got[1].dept_risk == 1.0 and got[1].sector_slot == "56" and got[1].cj_5710 == 1 and got[1].age == 0.0
    # sector 99 holds 1 row in 1,001, under the 0.1% threshold
    assert got[2].dept_risk == pytest.approx(1 / 991) and got[2].sector_slot == "Autres_Secteurs"
    assert got[2].cj_5710 == 0
    assert got[3].dept_risk == 0.05 and got[3].sector_slot is None  # baseline sector gives no slot
    assert got[4].sector_slot is None and got[5].sector_slot is None and got[5].cj_5710 == 1


def test_clean_register_invariants(spark, sf001):
    from vigie.plans import etl
    report = {}
    out = etl.clean_register(spark, sf001, report=report)
    assert "nomunitelegale" not in out.columns
    assert report["raw"] >= report["in_scope"] >= report["active_or_recent"] >= report["dated"] >= report["complete"]
    assert out.count() == report["complete"]
    bad = out.where(F.col("closed_on").isNull() != (F.col("closed") == 0)).count()
    assert bad == 0
    nulls = out.select([F.count_if(F.col(c).isNull()).alias(c) for c in out.columns if c != "closed_on"]).collect()[0]
    assert all(v == 0 for v in nulls.asDict().values())
    assert out.where(F.length("department") < 2).count() == 0


def test_ingest_register_csv_laws(spark, sf0001):
    from vigie.plans import etl
    from vigie.tables import read_table
    lines = read_table(spark, sf0001, "register_csv")
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("h"))
    expected = lines.join(headers, "file_name").where(
        (F.col("line_no") != F.col("h")) & (F.trim(F.col("line")) != "")).count()
    first = etl.ingest_register_csv(spark, sf0001)
    second = etl.ingest_register_csv(spark, sf0001)
    assert first.count() == expected
    assert first.exceptAll(second).count() == 0
    assert all(t == "string" for c, t in first.dtypes if c not in ("line_no",))


def test_wide_headers_and_files_landed_between_runs(spark, tmp_path):
    from vigie.sources.register_csv import parse_register_lines
    header = ";".join([*(f"c{i}" for i in range(70)), "siren"])
    row = ";".join(["x"] * 70)
    path = str(tmp_path / "lines")
    schema = "file_name string, line_no long, line string"
    spark.createDataFrame([("a", 1, header), ("a", 2, f"{row};000000001")], schema).write.parquet(path)
    assert [r.siren for r in parse_register_lines(spark.read.parquet(path)).collect()] == ["000000001"]
    spark.createDataFrame([("b", 1, "siren;name"), ("b", 2, "000000002;n")], schema).write.mode("append").parquet(path)
    found = parse_register_lines(spark.read.parquet(path)).collect()
    assert sorted(r.siren for r in found) == ["000000001", "000000002"]
