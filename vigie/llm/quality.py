"""A quality classifier learned from overlapping heuristics instead of labels.

Heuristic labellers vote good, bad or nothing on every document.
Expectation-maximisation over the counts of vote patterns estimates how reliable
each of them is, without any truth. The resulting posterior of a sample of
documents then trains a linear scorer over hashed word shapes, which judges
also what no single labeller catches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.texts import Texts, filter_by_text, map_texts
from vigie.llm.words import mix, split_words, text_slices
from vigie.session import fresh_work_path

#: Each labeller's measure: up to the first value it votes good, from the second on bad.
LABELLERS = {"symbol_bytes": (0.18, 0.25), "doubled_marks": (0.05, 0.2), "capital_words": (0.2, 0.5),
             "bare_symbols": (0.05, 0.15), "repeated_words": (0.05, 0.2), "stuck_words": (0.02, 0.1),
             "other_than_small_letters": (0.3, 0.4)}
#: Documents whose posteriors train the scorer, at most.
TRAINING_DOCUMENTS = 10_000
BUCKETS = 1024
_GOOD, _BAD = 1, 2  # and 0: no vote


class Shapes(NamedTuple):
    measures: np.ndarray  #: a row for each text, a column for each labeller
    buckets: np.ndarray   #: hashed shape of each word
    bounds: np.ndarray    #: as in Words


def word_shapes(texts: Texts) -> Shapes:
    words = split_words(texts)
    n = np.diff(words.bounds)
    if not len(words.hashes):
        return Shapes(np.zeros((len(texts), len(LABELLERS))), np.zeros(0, np.int64), words.bounds)
    data = np.frombuffer(words.data, np.uint8)
    small = ((data >= 97) & (data <= 122)) | (data >= 128)
    capital = (data >= 65) & (data <= 90)
    symbol = (data > 32) & ~small & ~capital & ~((data >= 48) & (data <= 57))

    def in_words(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.ends] - total[words.starts]

    length, symbols, smalls = words.ends - words.starts, in_words(symbol), in_words(small)
    last = data[words.ends - 1]
    doubled = symbol[words.ends - 1] & (length > 1) & (data[words.ends - 2] == last)
    shouted = (smalls == 0) & (in_words(capital) > 1)
    bare = symbols == length
    text = np.repeat(np.arange(len(texts)), n)
    again = np.zeros(len(text), bool)
    for lag in (1, 2):
        again[lag:] |= (words.hashes[lag:] == words.hashes[:-lag]) & (text[lag:] == text[:-lag])
    stuck = np.zeros(len(text), bool)
    stuck[3:] = again[3:] & again[2:-1] & again[1:-2]
    ending = np.where(symbol[words.ends - 1], np.where(np.isin(last, list(b".,;:!?")), 1, 2), 0)
    shape = ending + 3 * (doubled + 2 * (shouted + 2 * (bare + 2 * (again + 2 * np.minimum(length // 4, 4)))))

    def share(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(of, 1)

    size = share(length, np.ones(len(texts)))
    measures = np.column_stack([share(symbols, size), share(doubled, n), share(shouted, n), share(bare, n),
                                share(again, n), share(stuck, n), share(length - smalls, size)])
    buckets = (mix(shape.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    return Shapes(measures, buckets, words.bounds)


def votes(measures: np.ndarray) -> np.ndarray:
    """Every labeller's vote as one number in base 3 for each text."""
    limits = np.array(list(LABELLERS.values()))
    each = np.where(measures <= limits[:, 0], _GOOD, np.where(measures >= limits[:, 1], _BAD, 0))
    return each @ 3 ** np.arange(len(limits))


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text with each vote pattern is good, by expectation-maximisation.

    Labellers are taken as independent given the truth; each has its own chances of
    the three votes for good and for bad texts. The start trusts every bad vote, as
    labellers are made to vote bad only on clear cases.
    """
    each = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    posterior = np.where((each == _BAD).any(1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (counts * posterior, counts * (1 - posterior)):
            chance = np.array([[weight[each[:, k] == vote].sum() for vote in range(3)] for k in range(each.shape[1])]) + 0.1
            chance /= chance.sum(1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + np.log(chance[np.arange(each.shape[1]), each]).sum(1))
        posterior = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 300, l2: float = 1e-5) -> np.ndarray:
    """Logistic regression on soft targets; the last weight is the intercept."""
    used = np.flatnonzero(np.append(features.any(0), True))
    x = np.column_stack([features, np.ones(len(features))])[:, used]
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    size = np.full(x.shape[1], 1e-8)
    for step in range(1, rounds + 1):  # Adam
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50))) - target
        gradient = x.T @ error / len(x) + l2 * weights
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient ** 2
        weights -= 0.2 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    out = np.zeros(features.shape[1] + 1)
    out[used] = weights
    return out


class QualityModel:
    """Scores whole texts from 0 to 1; texts without words score 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __call__(self, texts: Texts) -> np.ndarray:
        scores = []
        for some in text_slices(texts):
            shapes = word_shapes(some)
            total = np.concatenate([[0], np.cumsum(self.weights[shapes.buckets])])
            n = np.diff(shapes.bounds)
            logit = (total[shapes.bounds[1:]] - total[shapes.bounds[:-1]]) / np.maximum(n, 1) + self.weights[-1]
            scores.append(np.where(n > 0, 1 / (1 + np.exp(-np.clip(logit, -50, 50))), 0.0))
        return np.concatenate(scores)


def _histograms(texts: Texts) -> np.ndarray:
    out = []
    for some in text_slices(texts):
        shapes = word_shapes(some)
        n = np.diff(shapes.bounds)
        text = np.repeat(np.arange(len(some)), n)
        held = np.bincount(text * BUCKETS + shapes.buckets, minlength=len(some) * BUCKETS).reshape(-1, BUCKETS)
        out.append((held / np.maximum(n, 1)[:, None]).astype(np.float32))
    return np.concatenate(out)


def fit_quality_model(documents: DataFrame) -> QualityModel:
    """Learn from all documents' votes and the shapes of at most TRAINING_DOCUMENTS texts."""
    spark = documents.sparkSession
    folder = fresh_work_path(spark, "quality")

    def vote(texts: Texts) -> tuple[None, list[pa.Array]]:
        return None, [pa.array(np.concatenate([votes(word_shapes(some).measures) for some in text_slices(texts)]), pa.int64())]

    worded = documents.select("doc_id", "text").where(F.length(F.trim("text")) > 0)
    map_texts(worded, "doc_id", "votes long", vote).write.parquet(f"{folder}/votes")
    voted = spark.read.parquet(f"{folder}/votes")
    patterns = voted.groupBy("votes").count().toPandas()  # at most 3 ** len(LABELLERS) rows
    if not len(patterns):
        return QualityModel(np.zeros(BUCKETS + 1))
    posterior = dict(zip(patterns["votes"], estimate_reliability(patterns["votes"].to_numpy(), patterns["count"].to_numpy())))
    sample = voted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("doc_id").distinct()

    def shape(texts: Texts) -> tuple[None, list[pa.Array]]:
        kept = [votes(word_shapes(some).measures) for some in text_slices(texts)]
        return None, [pa.array(np.concatenate(kept), pa.int64()), pa.array([h.tobytes() for h in _histograms(texts)], pa.binary())]

    chosen = worded.join(F.broadcast(sample), "doc_id", "left_semi")  # bounded by TRAINING_DOCUMENTS
    rows = map_texts(chosen, "doc_id", "votes long, shapes binary", shape).limit(TRAINING_DOCUMENTS).toPandas()
    if not len(rows):
        return QualityModel(np.zeros(BUCKETS + 1))
    features = np.frombuffer(b"".join(rows["shapes"]), np.float32).reshape(-1, BUCKETS)
    return QualityModel(fit_linear(features, np.array([posterior[v] for v in rows["votes"]])))


def score_quality(documents: DataFrame, model: QualityModel | None = None) -> DataFrame:
    """doc_id, score and keep (score >= 0.5) of every document; repeated rows are scored each.

    Null texts and texts without words score 0. Without a model one is fitted on the documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or fit_quality_model(documents))

    def score(texts: Texts) -> tuple[None, list[pa.Array]]:
        found = shared.value(texts)
        return None, [pa.array(found), pa.array(found >= 0.5)]

    return map_texts(documents, "doc_id", "score double, keep boolean", score)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_quality_model(documents))
    return filter_by_text(documents, lambda texts: shared.value(texts) >= 0.5)
