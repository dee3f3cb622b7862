"""Invariants of the fitted models on small budgets: they learn, save, reload and score consistently."""

from __future__ import annotations

import shutil
from threading import Barrier
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from vigie.ml import trees as T
from vigie.operators.features import feature_columns, prepare_for_model
from vigie.plans import etl
from vigie.plans import features as FE
from vigie.plans import models as MO
from vigie.tables import MASTER_COLUMNS, read_table

from .frames import copy_tables


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    feats, spec = FE.feature_rows(spark, sf0001, "base")
    return feats.withColumn("fv", array_to_vector("features")).persist(), spec


def test_batch_and_request_paths_agree(spark, sf0001):
    bundle, _ = MO.survival_bundle(spark, sf0001, rounds=5, rate=0.3)
    scored = MO.score_requests(spark, sf0001, rounds=5, rate=0.3)
    bad = scored.where(F.col("prob_1y") > F.col("prob_2y")).count() + scored.where(
        F.col("prob_2y") > F.col("prob_3y")).count()
    assert bad == 0
    assert scored.count() == scored.select("request_id").distinct().count()
    master = MO.score_portfolio(spark, sf0001, rounds=5, rate=0.3)
    assert master.count() == master.select("siren").distinct().count()
    closed = master.where(F.col("closed") == 1)
    assert closed.where((F.col("prob_1y") != 100) | (F.col("status") != "⚫ FERMÉ")).count() == 0
    # companies sent in as requests get the log-time of the master table, department lookup included
    rows = MO._dedup(spark, sf0001).where("closed = 0").withColumn("request_id", F.crc32("siren"))
    request = rows.select("request_id", F.lit(None).cast("timestamp").alias("received_at"), F.col("age").alias("age_estime"),
                          F.col("headcount_band").alias("tranche_effectif_num"), F.col("department").alias("code_departement"),
                          F.col("sector_code").alias("code_ape"), F.col("legal_form").alias("categorie_juridique"), "is_ess")
    known = [*bundle.spec.sectors, *bundle.spec.rare_sectors, bundle.spec.baseline]
    via_batch = bundle.model.predict(MO._vectors(rows.where(F.col("sector_code").isin(known) & F.col("department").isin(list(bundle.spec.dept_rates))),
                                                 bundle.spec), "fv", "batch").select("request_id", "batch")
    via_request = MO.score_request_rows(prepare_for_model(request, bundle.spec), bundle).join(via_batch, "request_id").toPandas()
    assert len(via_request) > 100 and np.abs(via_request["mu"] - via_request["batch"]).max() <= 0.5e-4 + 1e-9
    exact = 100 / (1 + np.exp(-(np.log(2) - via_request["batch"]) / bundle.sigma))
    assert np.abs(via_request["prob_2y"] - exact).max() <= 0.005 + 1e-9


def test_requests_from_unknown_places_and_sectors(spark, sf0001):
    bundle, _ = MO.survival_bundle(spark, sf0001, rounds=5, rate=0.3)
    rows = [(1, None, 1.0, 2, "ZZ", bundle.spec.sectors[0], "5710 SAS", 0), (2, None, None, None, None, "no such code", None, None)]
    schema = ("request_id long, received_at timestamp, age_estime double, tranche_effectif_num int, code_departement string, code_ape string, "
              "categorie_juridique string, is_ess int")
    got = prepare_for_model(spark.createDataFrame(rows, schema), bundle.spec).orderBy("request_id").collect()
    assert [tuple(r) for r in got] == [(1, 1.0, 2, 0, 0.05, bundle.spec.sectors[0], 1), (2, 0.0, 0, 0, 0.05, None, 0)]


def test_release_is_scored_with_the_saved_model(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    copy_tables(sf0001, folder)
    raw = read_table(spark, sf0001, "register_extract")
    strange = (F.crc32("siren") % 3 == 0)
    moved = raw.withColumns({"codedepartementetablissement": F.when(strange, "988").otherwise(F.col("codedepartementetablissement")),
                             "activiteprincipaleunitelegale": F.when(strange, "01.11Z").otherwise(F.col("activiteprincipaleunitelegale"))})
    moved.coalesce(1).write.parquet(str(tmp_path / "moved"))
    shutil.copyfile(next((tmp_path / "moved").glob("*.parquet")), f"{folder}/register_extract.parquet")
    out = str(tmp_path / "master")
    scored = MO.score_register_release(spark, folder, out, rounds=5, rate=0.3).toPandas()
    cleaned = etl.clean_register(spark, folder)
    assert len(scored) == cleaned.select("siren").distinct().count() and (scored["department"] == "988").any()
    assert spark.read.parquet(out).columns == MASTER_COLUMNS
    is_open = scored["closed"] == 0
    assert scored.loc[~is_open, "mu"].isna().all() and (scored.loc[~is_open, "status"] == "⚫ FERMÉ").all()
    bundle, _ = MO.survival_bundle(spark, folder, rounds=5, rate=0.3)
    profile = (F.lit("988"), F.lit("01"))
    cleaned = cleaned.where("department = '988' AND closed = 0").limit(1)
    one = bundle.model.predict(cleaned.select("siren", array_to_vector(F.array(*feature_columns(
        bundle.spec, F.col("headcount_band"), profile[0], F.col("is_ess"), profile[1], (F.col("legal_form") == "5710").cast("int"),
        dept_rate=F.lit(bundle.spec.fallback_rate)))).alias("fv")), "fv").first()
    assert scored.set_index("siren").loc[one["siren"], "mu"] == pytest.approx(one["mu"])


def test_explanations_add_up(spark, sf0001):
    bundle, _ = MO.survival_bundle(spark, sf0001, rounds=5, rate=0.3)
    got = MO.explain_survival_scores(spark, sf0001, rounds=5, rate=0.3).toPandas()
    assert set(got["feature"]) == set(bundle.spec.names()) and got["base_value"].nunique() == 1
    total = got.groupby("siren").agg(sum=("contribution", "sum"), mu=("mu", "first"), base=("base_value", "first"), n=("feature", "nunique"))
    assert np.abs(total["sum"] + total["base"] - total["mu"]).max() < 1e-6 and (total["n"] == len(bundle.spec.names())).all()
    split_on = {bundle.spec.names()[f] for f in np.unique(bundle.model.nodes["feature"]) if f >= 0}
    assert (got.loc[~got["feature"].isin(split_on), "contribution"] == 0).all()
    # the start is the mean prediction of the rows that the model was fitted on
    train = MO.survival_rows(spark, sf0001).where("split = 'train'")
    mean = bundle.model.predict(MO._vectors(train, bundle.spec), "fv").agg(F.avg("mu")).first()[0]
    assert got["base_value"].iloc[0] == pytest.approx(mean, abs=0.05)


def test_candidates_are_fitted_side_by_side(spark, sf0001, monkeypatch):
    together, fit = Barrier(len(MO.CANDIDATES)), MO.fit_boosted

    def meet(*args):
        together.wait(timeout=120)
        return fit(*args)

    monkeypatch.setattr(MO, "fit_boosted", meet)
    # a seed of its own, as saved candidates would be taken instead
    assert MO.select_survival_model(spark, sf0001, rounds=2, seed=uuid4().int % 10 ** 9).count() == 4


def test_forest_risks_are_monotone(spark, sf0001):
    out = MO.fit_survival_forest(spark, sf0001, trees=10)
    assert out.count() > 0
    assert out.where((F.col("risk_1y") > F.col("risk_2y")) | (F.col("risk_2y") > F.col("risk_3y"))
                     | (F.col("risk_1y") < 0) | (F.col("risk_3y") > 100)).count() == 0


def test_classifier_and_age_scenarios(spark, sf0001):
    from vigie.functions.numeric import round_half_even
    out = MO.fit_closure_classifier(spark, sf0001, rounds=5, rate=0.3, patience=2)
    bad = out.where((F.col("percent") != round_half_even(F.lit(100.0) * F.col("probability"), 2))
                    | ((F.col("probability") > 0.5) != (F.col("band") == "Risque Élevé"))).count()
    assert out.count() > 0 and bad == 0
    scen = MO.age_scenarios(spark, sf0001, rounds=5, rate=0.3, patience=2).persist()
    per = scen.groupBy("siren").count()
    assert per.where(F.col("count") != 7).count() == 0
    assert scen.where((F.col("survival_pct") < 0) | (F.col("survival_pct") > 100)).count() == 0
    plain = out.select("siren", F.col("probability").alias("p"))
    zero = scen.where(F.col("scenario") == "+0").join(plain, "siren")
    assert zero.where(F.abs(F.col("probability") - F.col("p")) > 1e-12).count() == 0
