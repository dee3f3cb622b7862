"""Named model jobs: survival model training, tuning and scoring, the forest baseline and the classifier.

Fitted models are saved as bundles under the shared checkpoint folder, keyed by
the data folder and the parameters, and reused by every job that scores with
them, so one training run serves batch scoring, request scoring and the
model reports.
"""

from __future__ import annotations

import logging
import math
import random
from dataclasses import asdict, replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import risk as R
from ..functions.numeric import round_half_even
from ..ml import forest as RF
from ..ml import metrics as M
from ..ml import trees as T
from ..ml.aft import best_constant
from ..ml.boosting import BoostedTrees, BoostParams, constant_model, fit_boosted
from ..ml.bundle import SurvivalBundle, bundle_path, is_complete
from ..operators import features as E
from ..operators import ranking as W
from ..operators import relational as J
from ..operators.cleaning import clean_register
from ..operators.scoring import HORIZONS, master_from_mu
from ..session import fresh_work_path, written
from ..sources.landed import read_lookup_csv
from ..tables import MASTER_COLUMNS, companies, read_table
from .etl import build_activity_lookup

LOG = logging.getLogger(__name__)

SURVIVAL_DEFAULTS = {"distribution": "logistic", "sigma": 1.5, "rounds": 500, "depth": 4, "rate": 0.01}
HOLDOUT = {"test": 0.2, "train": 0.8}
SPLIT_SEED = 42


def _dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company with the columns that models use."""
    return J.dedup_companies(companies(spark, data_dir), E.SOURCE_COLUMNS)


def _vectors(df: DataFrame, spec: E.FeatureSpec) -> DataFrame:
    return E.company_features(df, spec).withColumn("fv", array_to_vector("features"))


def _inputs(df: DataFrame, spec: E.FeatureSpec) -> DataFrame:
    """The rows with ``fv``, the array that boosted trees read; missing features are 0."""
    return E.company_features(df, spec).withColumn("fv", _filled("features"))


def _filled(features: str | Column) -> Column:
    return F.transform(features, lambda v: F.coalesce(v, F.lit(0.0)))


def survival_rows(spark: SparkSession, data_dir: str, fractions: dict[str, float] = HOLDOUT,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """Deduplicated companies with age > 0 and their split, written for the many passes of a fit."""
    rows = _dedup(spark, data_dir).where(F.col("age") > 0)
    return written(rows.withColumn("split", W.id_split(fractions, seed)), "survival-rows")


def _fit_spec(train: DataFrame, preset: str, comp: DataFrame) -> E.FeatureSpec:
    spec = E.fit_feature_spec(train, preset, rate_rows=train)
    spec.sector_labels = {r["code"]: r["label"] for r in E.sector_mapping(comp).collect()}
    return spec


def _train_survival(spark: SparkSession, data_dir: str, path: str, params: dict) -> SurvivalBundle:
    p = BoostParams(**{**SURVIVAL_DEFAULTS, **params})
    rows = survival_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    spec = _fit_spec(train, "base", companies(spark, data_dir, ["siren", "sector_code", "sector"]))
    model = fit_boosted(_inputs(train, spec), [p], features="fv", time="age", event="closed")[0]
    hold = model.predict(_inputs(rows.where(F.col("split") == "test"), spec), "fv")
    hold = written(hold.select("siren", "mu", "age", "closed", F.lit(p.sigma).alias("sigma")), "hold-out")
    c = M.concordance_index(hold).collect()[0]
    nll = M.aft_nloglik(hold, p.distribution).collect()[0]
    # the strongest constant baseline: the single mu that best fits the hold-out itself
    const_mu = best_constant(hold, p.sigma, p.distribution)
    const = M.aft_nloglik(hold.withColumn("mu", F.lit(const_mu)), p.distribution).collect()[0]
    report = {"holdout_c_index": c["c_index"], "holdout_nloglik": nll["nloglik"], "holdout_rows": nll["rows"],
              "constant_nloglik": const["nloglik"]}
    LOG.info("survival model: %s", report)
    bundle = SurvivalBundle(model, spec, rows.select("siren", "split"), report)
    bundle.save(spark, path)
    return SurvivalBundle.load(spark, path)


def survival_bundle(spark: SparkSession, data_dir: str, **params) -> tuple[SurvivalBundle, str]:
    """The saved survival bundle for this data and parameters, training it on first use."""
    path = bundle_path(spark, "survival", data_dir, {**SURVIVAL_DEFAULTS, **params})
    if is_complete(spark, path):
        return SurvivalBundle.load(spark, path), path
    return _train_survival(spark, data_dir, path, params), path


def train_survival_model(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Fit (or reuse) the boosted AFT model and return log-time predictions for the hold-out companies."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    rows = _dedup(spark, data_dir).join(bundle.holdout.where(F.col("split") == "test"), "siren")
    return bundle.model.predict(_inputs(rows, bundle.spec), "fv").select("siren", "mu")


def survival_report(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Hold-out concordance and negative log-likelihood recorded with the bundle."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    schema = "holdout_c_index double, holdout_nloglik double, holdout_rows long, constant_nloglik double"
    report = {k: bundle.report.get(k) for k in ("holdout_c_index", "holdout_nloglik", "holdout_rows", "constant_nloglik")}
    return spark.createDataFrame([report], schema)


def score_portfolio(spark: SparkSession, data_dir: str, output: str | None = None, **params) -> DataFrame:
    """Score every open company with the saved model and publish the 22-column master table."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    dedup = J.dedup_companies(companies(spark, data_dir))
    mu = bundle.model.predict(_inputs(dedup.where(F.col("closed") == 0), bundle.spec), "fv").select("siren", "mu")
    scored = dedup.join(mu, "siren", "left").withColumn("sigma", F.lit(bundle.sigma))
    master = master_from_mu(scored)
    out = output or fresh_work_path(spark, "master")
    master.select(*MASTER_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("siren", "status", "risk_index", "prob_1y", "prob_2y", "prob_3y", "closed")


def request_features(prepared: DataFrame, spec: E.FeatureSpec) -> DataFrame:
    """The model vector of prepared requests, in the bundle's feature order."""
    cols = E.feature_columns(spec, F.col("headcount_band"), F.lit(None).cast("string"), F.col("is_ess"),
                             F.col("sector_slot"), F.col("cj_5710"), F.col("age"), dept_rate=F.col("dept_risk"))
    return prepared.withColumn("fv", _filled(F.array(*cols)))


def score_request_rows(prepared: DataFrame, bundle: SurvivalBundle) -> DataFrame:
    """Log-time (shown with 4 decimals), horizon risks (2 decimals, from the full log-time) and status for prepared requests."""
    pred = bundle.model.predict(request_features(prepared, bundle.spec), "fv").withColumn("sigma", F.lit(bundle.sigma))
    out = pred.withColumns({f"prob_{h}y": round_half_even(R.horizon_risk(F.col("mu"), F.col("sigma"), float(h)), 2) for h in HORIZONS})
    return out.select("request_id", round_half_even(F.col("mu"), 4).alias("mu"), "sigma", "prob_1y", "prob_2y", "prob_3y",
                      F.when(F.col("mu").isNotNull(), R.expert_status(F.col("prob_2y"))).alias("status"),
                      F.when(F.col("mu").isNull(), F.lit("request could not be scored")).alias("error"))


def score_requests(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Score a table of company profiles with the saved model and the lookups saved with it."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    return score_request_rows(E.prepare_for_model(read_table(spark, data_dir, "scoring_requests"), bundle.spec), bundle)


def score_register_release(spark: SparkSession, data_dir: str, output: str | None = None, **params) -> DataFrame:
    """Score a newly landed register extract with the saved model, from raw rows to the published master table.

    Nothing is fitted on the new rows: departments the model has not seen get its overall rate, unseen sectors the pooled
    input. The master table is written to ``output`` (a fresh work path by default).
    """
    bundle, _ = survival_bundle(spark, data_dir, **params)
    lookup = fresh_work_path(spark, "activity-lookup")
    build_activity_lookup(spark, data_dir, lookup)
    cleaned = clean_register(read_table(spark, data_dir, "register_extract"), read_lookup_csv(spark, lookup, "code string, label string"))
    rows = written(J.dedup_companies(cleaned), "release")
    mu = bundle.model.predict(_inputs(rows.where(F.col("closed") == 0), bundle.spec), "fv").select("siren", "mu")
    scored = written(rows.join(mu, "siren", "left").withColumn("sigma", F.lit(bundle.sigma)), "release-scores")
    path = output or fresh_work_path(spark, "master")
    master_from_mu(scored).select(*MASTER_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).join(scored.select("siren", "mu"), "siren").select(
        "siren", "department", "sector_code", "closed", "mu", "risk_index", "prob_1y", "prob_2y", "prob_3y", "status")


def explain_survival_scores(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """How much every feature raises or lowers each hold-out company's predicted log-time."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    rows = _dedup(spark, data_dir).join(bundle.holdout.where(F.col("split") == "test"), "siren")
    return T.explain_rows(E.company_features(rows, bundle.spec), bundle.model, bundle.spec.names())


#: Candidates for the model to serve: boosting settings, and how the features differ from the plain ones.
REGULARISED = {"rounds": 2000, "patience": 100, "rate": 0.05, "l1": 0.5, "l2": 10.0, "min_child_weight": 10.0, "row_share": 0.7, "feature_share": 0.7}
CANDIDATES = {"plain": ({}, {}), "regularised": (REGULARISED, {}), "lean": (REGULARISED, {"preset": "no_leakage", "pools_rare": False})}


def select_survival_model(spark: SparkSession, data_dir: str, **overrides) -> DataFrame:
    """Fit the candidates on one split, compare them on unseen companies, and save the best as a bundle.

    The best one has the lowest loss on validation rows. ``overrides`` replace boosting settings of every candidate.
    The comparison is kept with the bundle and reused until the companies table changes.
    """
    path = bundle_path(spark, "survival-selected", data_dir, {"candidates": CANDIDATES, **overrides})
    if is_complete(spark, path):
        return spark.read.parquet(f"{path}/candidates")
    rows = survival_rows(spark, data_dir, W.THREE_WAY)
    train, valid, test = (rows.where(F.col("split") == name) for name in ("train", "validation", "test"))
    plain = _fit_spec(train, "base", companies(spark, data_dir, ["siren", "sector_code", "sector"]))
    base = BoostParams(**{**SURVIVAL_DEFAULTS, **overrides})

    def judge(name: str) -> tuple[tuple[BoostedTrees, E.FeatureSpec], float, tuple]:
        """Fit one candidate; its loss on validation rows, and its row of the table but for ``selected``."""
        if name == "constant":
            model, spec = constant_model(best_constant(train, base.sigma, base.distribution), base), plain
        else:
            settings, features = CANDIDATES[name]
            spec, p = replace(plain, **features), BoostParams(**{**SURVIVAL_DEFAULTS, **settings, **overrides})
            held = _inputs(valid, spec) if p.patience else None
            model = fit_boosted(_inputs(train, spec), [p], held, "fv", "age", "closed")[0]
        scored = [model.predict(_inputs(part, spec), "fv").withColumn("sigma", F.lit(model.sigma)).select("siren", "age", "closed", "mu", "sigma")
                  for part in (valid, test)]
        loss = M.aft_nloglik(scored[0], base.distribution).first()["nloglik"]
        seen = M.aft_nloglik(scored[1], base.distribution).first()
        index = M.concordance_index(scored[1]).first()["c_index"]
        return (model, spec), loss, (name, 0 if name == "constant" else len(spec.names()), seen["rows"], index, seen["nloglik"])

    # trees are grown by many small jobs that leave most of the cluster idle, so the candidates are fitted side by side
    names = ["constant", *CANDIDATES]
    with ThreadPool(len(names)) as pool:
        fitted, losses, table = zip(*pool.map(inheritable_thread_target(spark)(judge), names))
    fitted, losses = dict(zip(names, fitted)), dict(zip(names, losses))
    best = min(losses, key=losses.get)
    report = spark.createDataFrame([(*row, row[0] == best) for row in table],
                                   "candidate string, features int, test_companies long, c_index double, nloglik double, selected boolean")
    report.coalesce(1).write.mode("overwrite").parquet(f"{path}/candidates")
    SurvivalBundle(*fitted[best], rows.select("siren", "split"), {"candidate": best, "validation_nloglik": losses}).save(spark, path)
    return spark.read.parquet(f"{path}/candidates")


def sector_league(spark: SparkSession, data_dir: str, cap: float = 4.6, **params) -> DataFrame:
    """Predicted life of one neutral profile per sector: median size and department risk, SARL, not ESS."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    spec = bundle.spec
    dedup = _dedup(spark, data_dir)
    rate_map = F.create_map(*[x for k, v in spec.dept_rates.items() for x in (F.lit(k), F.lit(v))])
    with_rate = dedup.withColumn("_rate", F.coalesce(F.try_element_at(rate_map, F.col("department")),
                                                     F.lit(spec.fallback_rate)))
    med_band = W.exact_quantiles(with_rate, "headcount_band", [0.5])[0]
    med_rate = W.exact_quantiles(with_rate, "_rate", [0.5])[0]
    sectors = dedup.where(F.col("sector_code").isNotNull()).select("sector_code").distinct()
    cols = E.feature_columns(spec, F.lit(float(med_band)), F.lit(None).cast("string"), F.lit(0),
                             F.col("sector_code"), F.lit(0), F.lit(0.0), dept_rate=F.lit(float(med_rate)))
    prof = sectors.withColumn("fv", _filled(F.array(*cols)))
    pred = bundle.model.predict(prof, "fv").select("sector_code", "mu")
    rank = F.row_number().over(Window.orderBy("mu", "sector_code"))
    return pred.select("sector_code", "mu", F.exp(F.least(F.col("mu"), F.lit(cap))).alias("life_years"),
                       rank.alias("rank"))


def feature_importance(spark: SparkSession, data_dir: str, kind: str = "gain", n: int = 20, **params) -> DataFrame:
    """The survival model's features by mean split gain (or split count), top ``n``."""
    bundle, path = survival_bundle(spark, data_dir, **params)
    nodes = spark.read.parquet(f"{path}/model/nodes")
    return T.feature_importance(nodes, bundle.spec.names(), kind, n)


def shap_importance(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Mean absolute Shapley contribution per company of each feature to the survival model's log-time."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    rows = E.company_features(_dedup(spark, data_dir).where(F.col("age") > 0), bundle.spec)
    return T.contributions_summary(rows, bundle.model, bundle.spec.names())


# ---- survival forest baseline -------------------------------------------------------------------

def fit_survival_forest(spark: SparkSession, data_dir: str, trees: int = 50, depth: int = 8,
                        min_split: int = 100, report: dict | None = None) -> DataFrame:
    """Random survival forest on the training split; 1-3 year risk for each hold-out company."""
    rows = survival_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    spec = E.fit_feature_spec(train, "base", rate_rows=train)
    tr = _vectors(train, spec).select(F.col("fv").alias("features"), F.col("age").alias("time"),
                                      F.col("closed").alias("event"))
    model = RF.fit_forest(tr, trees, depth, min_split)
    curves = written(RF.leaf_curves(model, tr, HORIZONS), "leaf-curves")
    hold = _vectors(rows.where(F.col("split") == "test"), spec).select("siren", F.col("fv").alias("features"))
    out = written(RF.forest_risk(model, curves, hold, HORIZONS), "forest-risk")
    means = out.agg(*[F.avg(f"risk_{h}y").alias(f"mean_risk_{h}y") for h in HORIZONS]).first().asDict()
    LOG.info("survival forest: %s", means)
    if report is not None:
        report.update(means)
    return out


# ---- closure classifier -------------------------------------------------------------------------

CLASSIFIER_DEFAULTS = {"distribution": "bernoulli", "rounds": 1000, "depth": 6, "rate": 0.05, "patience": 50,
                       "l2": 5.0, "min_child_weight": 10.0, "row_share": 0.7, "feature_share": 0.3}


def _train_classifier(spark: SparkSession, data_dir: str, path: str, params: dict) -> None:
    dedup = _dedup(spark, data_dir)
    rows = written(dedup.withColumn("split", W.id_split(W.THREE_WAY, SPLIT_SEED)), "classifier-rows")
    train = rows.where(F.col("split") == "train")
    spec = _fit_spec(train, "with_age", companies(spark, data_dir, ["siren", "sector_code", "sector"]))
    model = fit_boosted(_inputs(train, spec), [BoostParams(**{**CLASSIFIER_DEFAULTS, **params})],
                        _inputs(rows.where(F.col("split") == "validation"), spec), "fv", event="closed")[0]
    model.save(f"{path}/model")
    test = _inputs(rows.where(F.col("split") == "test"), spec)
    auc = M.roc_auc(_classify(model, test), "closed", F.col("probability")).first()["auc"]
    LOG.info("closure classifier: test AUC %s, %d trees", auc, model.size)
    rows.select("siren", "split").write.mode("overwrite").parquet(f"{path}/split")
    meta = {"spec": spec.to_json(), "test_auc": float(auc if auc is not None else math.nan)}
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/meta")


def classifier_bundle(spark: SparkSession, data_dir: str, **params) -> tuple[BoostedTrees, E.FeatureSpec, DataFrame,
                                                                              float]:
    """The saved classifier, its features, split and test AUC, trained on first use."""
    path = bundle_path(spark, "classifier", data_dir, {**CLASSIFIER_DEFAULTS, **params})
    if not is_complete(spark, path):
        _train_classifier(spark, data_dir, path, params)
    meta = spark.read.json(f"{path}/meta").first()
    return (BoostedTrees.load(spark, f"{path}/model"), E.FeatureSpec.from_json(meta["spec"]),
            spark.read.parquet(f"{path}/split"), float(meta["test_auc"]))


def _classify(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    return model.predict(rows, "fv", "_margin").withColumn(
        "probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_margin")))).drop("_margin")


def classifier_report(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Test AUC of the saved closure classifier."""
    _, _, _, auc = classifier_bundle(spark, data_dir, **params)
    return spark.createDataFrame([(float(auc),)], "test_auc double")


def fit_closure_classifier(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Closed-versus-open boosted classifier (age included); probabilities for the test companies."""
    model, spec, split, _ = classifier_bundle(spark, data_dir, **params)
    test = _dedup(spark, data_dir).join(split.where(F.col("split") == "test"), "siren")
    scored = _classify(model, _inputs(test, spec))
    return scored.select("siren", "probability",
                         round_half_even(F.lit(100.0) * F.col("probability"), 2).alias("percent"),
                         R.binary_band(F.col("probability")).alias("band"))


# Age scenarios: shifts of the current age, then fixed ages.
AGE_SHIFTS = (0, 1, 2, 3)
FIXED_AGES = (1, 5, 20)


def age_scenarios(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Every company rescored at shifted and fixed ages with the age-aware classifier."""
    model, spec, _, _ = classifier_bundle(spark, data_dir, **params)
    dedup = _dedup(spark, data_dir)
    scen = [F.struct(F.lit(f"+{s}").alias("scenario"), (F.col("age") + F.lit(float(s))).alias("scenario_age"))
            for s in AGE_SHIFTS]
    scen += [F.struct(F.lit(f"age_{a}").alias("scenario"), F.lit(float(a)).alias("scenario_age")) for a in FIXED_AGES]
    rows = dedup.select("*", F.explode(F.array(*scen)).alias("_s")).select(
        "*", F.col("_s.scenario").alias("scenario"), F.col("_s.scenario_age").alias("scenario_age")).drop("_s")
    rows = rows.withColumn("age", F.col("scenario_age"))
    scored = _classify(model, _inputs(rows, spec))
    return scored.select("siren", "scenario", "scenario_age", "probability",
                         round_half_even(F.lit(100.0) * (F.lit(1.0) - F.col("probability")), 2).alias("survival_pct"))


# ---- hyperparameter search ----------------------------------------------------------------------

def _search_space(trials: int, rounds: int, patience: int, seed: int) -> list[BoostParams]:
    rng = random.Random(seed)
    return [BoostParams(rounds=rounds, patience=patience, seed=seed, depth=rng.randint(3, 6),
                        rate=math.exp(rng.uniform(math.log(0.03), math.log(0.3))), sigma=rng.uniform(0.6, 1.8),
                        l2=math.exp(rng.uniform(math.log(0.1), math.log(10))), min_child_weight=rng.uniform(0.5, 10),
                        row_share=rng.uniform(0.6, 1.0), feature_share=rng.uniform(0.6, 1.0)) for _ in range(trials)]


TUNED = ("depth", "rate", "sigma", "l2", "min_child_weight", "row_share", "feature_share")


def tune_survival_model(spark: SparkSession, data_dir: str, trials: int = 30, rounds: int = 1000, patience: int = 20,
                        seed: int = 42) -> DataFrame:
    """Random search over tree, penalty, sampling and noise settings, scored by validation likelihood.

    All trials grow in the same Spark jobs, each until its validation loss stops improving. The best one is
    refitted on training plus validation data and saved as a bundle. Returns the trial table, best first.
    """
    rows = survival_rows(spark, data_dir, W.THREE_WAY)
    train = rows.where(F.col("split") == "train")
    spec = _fit_spec(train, "base", companies(spark, data_dir, ["siren", "sector_code", "sector"]))
    space = _search_space(trials, rounds, patience, seed)
    models = fit_boosted(_inputs(train, spec), space, _inputs(rows.where(F.col("split") == "validation"), spec),
                         "fv", "age", "closed")
    losses = [min(m.history) for m in models]
    best = min(range(trials), key=lambda i: losses[i])
    chosen = replace(space[best], rounds=models[best].size, patience=None)
    path = bundle_path(spark, "survival-tuned", data_dir, asdict(chosen))
    if not is_complete(spark, path):
        model = fit_boosted(_inputs(rows.where(F.col("split") != "test"), spec), [chosen], None, "fv", "age", "closed")[0]
        SurvivalBundle(model, spec, rows.select("siren", "split"), {"tuned": asdict(chosen)}).save(spark, path)
    table = [(i, *(getattr(p, name) for name in TUNED), m.size, loss)
             for i, (p, m, loss) in enumerate(zip(space, models, losses))]
    schema = ", ".join(["trial int", "depth int", *(f"{name} double" for name in TUNED[1:]), "rounds int",
                        "valid_nloglik double"])
    return spark.createDataFrame(table, schema).orderBy("valid_nloglik", "trial")
