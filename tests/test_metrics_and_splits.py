"""Metrics against brute force on small rows with ties; split laws at scale."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from vigie.ml import metrics as M
from vigie.operators import ranking as W
from vigie.operators.relational import dedup_companies
from vigie.tables import companies


def _rows(seed, n=150):
    rng = random.Random(seed)
    return [(round(rng.choice([0.5, 1.0, 1.0, 2.5, 3.0, 4.2]) + rng.choice([0, 0, 0.1]), 1), rng.randint(0, 1),
             float(rng.randint(0, 8))) for _ in range(n)]


def _brute(rows):
    comp = conc = tied = 0
    for ti, ei, mi in rows:
        if ei != 1:
            continue
        for tj, ej, mj in rows:
            if ti < tj or (ti == tj and ej == 0):
                comp += 1
                conc += (-mi > -mj)
                tied += (mi == mj)
    return comp, conc, tied


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_concordance_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "age double, closed int, mu double")
    got = M.concordance_index(df).collect()[0]
    comp, conc, tied = _brute(rows)
    assert (got.comparable_pairs, got.concordant_pairs, got.tied_pairs) == (comp, conc, tied)


@pytest.mark.parametrize("seed", [4, 5])
def test_auc_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "age double, closed int, mu double")
    got = M.roc_auc(df).collect()[0]
    pos = [m for _, e, m in rows if e == 1]
    neg = [m for _, e, m in rows if e == 0]
    wins = sum(1.0 if -p > -q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_nloglik_empty_is_null(spark):
    df = spark.createDataFrame([(0.0, 1, 1.0, 1.0)], "age double, closed int, mu double, sigma double")
    row = M.aft_nloglik(df).collect()[0]
    assert row.rows == 0 and row.nloglik is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "x double")
    assert W.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0]) == pytest.approx([1.0, 2.0, 2.0, 7.2, 10.0])


@pytest.fixture(scope="module")
def sf01_dedup(spark, data_root):
    return dedup_companies(companies(spark, os.path.join(data_root, "sf0.1"))).persist()


def test_split_shares_and_determinism(spark, sf01_dedup):
    a = W.split_dataset(sf01_dedup, seed=42)
    b = W.split_dataset(sf01_dedup.repartition(3), seed=42)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    assert n >= 10_000
    test_share = a.where(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) < 0.01


def test_stratified_split_keeps_closed_share(spark, sf01_dedup):
    s = W.split_dataset(sf01_dedup, W.THREE_WAY, seed=42, stratify="closed").join(
        sf01_dedup.select("siren", "closed"), "siren")
    overall = s.agg(F.avg("closed")).collect()[0][0]
    for name, share in W.THREE_WAY.items():
        part = s.where(F.col("split") == name)
        assert abs(part.count() / s.count() - share) < 0.01
        assert abs(part.agg(F.avg("closed")).collect()[0][0] - overall) < 0.01
