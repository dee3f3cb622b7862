"""Toxicity scores from boosted trees over a few dense measures of a text.

Part of the labelled texts teaches a lexicon of toxic word stems, which covers
inflected forms and languages that no word list has. Another part fits the trees
on lexicon densities, nearness to the second person, capitals, punctuation and
obfuscation, so that they meet the lexicon as new texts will. The rest
calibrates their sums into probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.texts import Texts, filter_by_text, map_texts
from vigie.llm.words import IS_SPACE, mix, split_words, text_slices
from vigie.session import fresh_work_path

#: Labelled texts that are used, at most: those of the smallest hashed ids.
LABELLED_TEXTS = 20_000
#: Of ten hashed parts, those that teach the lexicon, and those that fit the trees.
LEXICON_PARTS, TREE_PARTS = range(0, 4), range(4, 8)
#: Bytes in a stem; shorter words are their own stems.
STEM_BYTES = (3, 4, 5, 6, 8)
#: Log-likelihood gain over chance that makes a stem toxic; a million candidates pass about one by luck.
EVIDENCE = 15.0
NEAR = 6
INSULTS = ("idiot idiots moron morons stupid dumb loser losers trash scum pathetic worthless disgusting clown garbage "
           "fool bastard connard salaud abruti imbécile idiota estúpido basura asqueroso dummkopf trottel arschloch").split()
SECOND_PERSON = ("you your yours yourself you're tu te toi ton ta tes vous votre vos usted ustedes tú ti vosotros du dich "
                 "dir dein deine ihr euch euer").split()
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOOKALIKE = np.arange(256, dtype=np.uint8)
_LOOKALIKE[65:91] += 32
_LOOKALIKE[list(b"013457@$!")] = list(b"oieastasi")
_ORDINARY = np.zeros(256, bool)
_ORDINARY[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of the first bytes of every word, for each length of stem; look-alike digits count as letters."""
    value = np.zeros(len(starts), np.uint64)
    for k in range(max(STEM_BYTES)):
        at = starts + k
        inside = at < ends
        byte = _LOOKALIKE[data[np.minimum(at, len(data) - 1)]].astype(np.uint64)
        value = np.where(inside, value * _STEP + byte + np.uint64(1), value)
        if k + 1 in STEM_BYTES:
            yield mix(value)


def _bounded(texts: Texts):
    """Words without leading marks, and their data, for one slice of texts."""
    words = split_words(texts)
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts
    for _ in range(2):
        starts = starts + (~_ORDINARY[data[starts]] & (starts + 1 < words.ends)) if len(starts) else starts
    return words, data, starts


def _whole_words(words: list[str]) -> np.ndarray:
    return np.unique(split_words(words).hashes)


_INSULTS, _SECOND = _whole_words(INSULTS), _whole_words(SECOND_PERSON)


class Lexicon:
    """Toxic stems with weights, looked up by hash."""

    def __init__(self, stems: np.ndarray, weights: np.ndarray):
        order = np.argsort(stems)
        self.stems, self.weights = stems[order].astype(np.uint64), weights[order]

    def weigh(self, stems: np.ndarray) -> np.ndarray:
        if not len(self.stems):
            return np.zeros(len(stems))
        at = np.minimum(np.searchsorted(self.stems, stems), len(self.stems) - 1)
        return np.where(self.stems[at] == stems, self.weights[at], 0.0)


MEASURES = ("words", "toxic_stems", "toxic_density", "worst_stem", "insults", "near_second_person", "second_person",
            "capital_letters", "shouted_words", "exclamations", "questions", "marks", "obfuscated_words")


def measure(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """A row of MEASURES for each text; all zero without words."""
    rows = []
    for some in text_slices(texts):
        words, data, starts = _bounded(some)
        n = np.diff(words.bounds)
        if not len(starts):
            rows.append(np.zeros((len(some), len(MEASURES))))
            continue
        weight = np.max([lexicon.weigh(s) for s in _stems(data, starts, words.ends)], axis=0)
        insult = np.isin(words.hashes, _INSULTS)
        second = np.isin(words.hashes, _SECOND)
        toxic = (weight > 0) | insult
        text = np.repeat(np.arange(len(some)), n)
        seconds = np.concatenate([[0], np.cumsum(second)])
        places = np.flatnonzero(toxic)
        low = np.maximum(places - NEAR, words.bounds[text[places]])
        high = np.minimum(places + NEAR + 1, words.bounds[text[places] + 1])
        near = np.zeros(len(text), bool)
        near[places] = seconds[high] > seconds[low]
        letters, capitals = _ORDINARY[data], (data >= 65) & (data <= 90)

        def in_words(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return total[words.ends] - total[starts]

        inner = np.zeros(len(data), bool)
        inner[1:-1] = (~letters[1:-1] & ~IS_SPACE[data[1:-1]] | (data[1:-1] >= 48) & (data[1:-1] <= 57)) & \
            (data[:-2] >= 65) & (data[2:] >= 65)
        capital, letter = in_words(capitals), in_words(letters)

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[words.bounds[1:]] - sums[words.bounds[:-1]]

        per, letters_in = np.maximum(n, 1), np.maximum(total(letter), 1)
        worst = np.zeros(len(some))
        np.maximum.at(worst, text[places], weight[places])
        rows.append(np.column_stack([
            np.log1p(n), np.log1p(total(toxic)), 100 * total(weight) / per, worst, np.log1p(total(insult)),
            np.log1p(total(near)), total(second) / per, total(capital) / letters_in,
            total((capital == letter) & (capital > 1)) / per, total(in_words(data == 33)) / per,
            total(in_words(data == 63)) / per, total(in_words(~letters)) / letters_in, total(in_words(inner) > 0) / per]))
    return np.concatenate(rows)


class BoostedTrees:
    """Newton boosting of binned trees for the logistic loss."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, least: int = 10, l2: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.least, self.l2 = trees, depth, rate, bins, least, l2
        self.start, self.splits = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)])
        chance = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(chance / (1 - chance)))
        total = np.full(len(y), self.start)
        columns, width = np.arange(x.shape[1]), self.bins + 1
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend = p - y, p * (1 - p)
            node, split = np.zeros(len(y), int), []
            for level in range(self.depth):
                nodes = 1 << level
                cell = ((node[:, None] * len(columns) + columns) * width + binned).ravel()
                g, h, n = (np.cumsum(np.bincount(cell, np.repeat(w, len(columns)), nodes * len(columns) * width)
                                     .reshape(nodes, len(columns), width), axis=2) for w in (slope, bend, np.ones(len(y))))
                all_g, all_h, all_n = g[:, :, -1:], h[:, :, -1:], n[:, :, -1:]
                gain = g ** 2 / (h + self.l2) + (all_g - g) ** 2 / (all_h - h + self.l2) - all_g ** 2 / (all_h + self.l2)
                gain[(n < self.least) | (all_n - n < self.least)] = 0
                best = gain.reshape(nodes, -1).argmax(1)
                feature, cut = best // width, best % width
                useful = gain.reshape(nodes, -1).max(1) > 1e-9
                limit = np.array([cuts[f][c] if ok else np.inf for f, c, ok in zip(feature, cut, useful)])
                split.append((feature, limit))
                node = 2 * node + (x[np.arange(len(y)), feature[node]] > limit[node])
            leaves = 1 << self.depth
            value = -self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + self.l2)
            total += value[node]
            self.splits.append((split, value))
        return self

    def __call__(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for split, value in self.splits:
            node = np.zeros(len(x), int)
            for feature, limit in split:
                node = 2 * node + (x[rows, feature[node]] > limit[node])
            total += value[node]
        return total


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and their never falling shares of label 1, by pooling neighbours that fall."""
    blocks: list[list[float]] = []  # sum of labels, sum of scores, rows
    for score, label in sorted(zip(scores.tolist(), labels.tolist())):
        blocks.append([label, score, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][2] >= blocks[-1][0] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[1] / b[2] for b in blocks]), np.array([b[0] / b[2] for b in blocks])


class ToxicityModel:
    """Scores whole texts from 0 to 1."""

    def __init__(self, lexicon: Lexicon, trees: BoostedTrees | None, curve: tuple[np.ndarray, np.ndarray]):
        self.lexicon, self.trees, self.curve = lexicon, trees, curve

    def __call__(self, texts: Texts) -> np.ndarray:
        if self.trees is None:
            return np.zeros(len(texts))
        raw = self.trees(measure(texts, self.lexicon))
        # A trace of the uncalibrated score keeps the order within flat stretches of the curve.
        return 0.99 * np.interp(raw, *self.curve) + 0.01 / (1 + np.exp(-raw))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Stems that toxic texts (toxic = 1) hold far more often than others do."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stems, toxic = [], []
            for text, label in zip(batch["text"], batch["toxic"]):
                words, data, starts = _bounded([text])
                if len(starts):
                    own = np.unique(np.concatenate(list(_stems(data, starts, words.ends))))
                    stems.append(own)
                    toxic.append(np.full(len(own), label, np.int64))
            if stems:
                stem, place = np.unique(np.concatenate(stems), return_inverse=True)
                bad = np.bincount(place, np.concatenate(toxic)).astype(np.int64)
                yield pd.DataFrame({"stem": stem.view(np.int64), "toxic": bad, "texts": np.bincount(place)})

    size = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    chance = min(max((size["toxic"] or 0) / max(size["n"], 1), 0.01), 0.9)
    share = F.col("toxic") / F.col("texts")
    clean = F.col("texts") - F.col("toxic")
    gain = F.col("toxic") * F.log(share / chance) + F.when(clean > 0, clean * F.log((1 - share) / (1 - chance))).otherwise(0.0)
    found = (labelled.select("text", "toxic").mapInPandas(count, "stem long, toxic long, texts long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
             .where("toxic > 2").where((share > 0.6) & (gain > EVIDENCE)).select("stem", share.alias("weight")).toPandas())
    return Lexicon(found["stem"].to_numpy(np.int64).view(np.uint64), found["weight"].to_numpy(float))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), of which at most LABELLED_TEXTS are used.

    Null labels are ignored. If one of the two labels is missing, every text scores 0.
    """
    spark = documents.sparkSession
    folder = fresh_work_path(spark, "toxicity")
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("bigint").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
              .withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(10))))
    (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])  # bounded by LABELLED_TEXTS
     .write.parquet(f"{folder}/labelled"))
    labelled = spark.read.parquet(f"{folder}/labelled")
    lexicon = learn_lexicon(labelled.where(F.col("part").isin(*LEXICON_PARTS)))
    shared = spark.sparkContext.broadcast(lexicon)

    def describe(texts: Texts) -> tuple[None, list[pa.Array]]:
        return None, [pa.array([row.tobytes() for row in measure(texts, shared.value)], pa.binary())]

    rest = labelled.where(~F.col("part").isin(*LEXICON_PARTS))
    rows = map_texts(rest, "doc_id", "measures binary", describe).join(rest.select("doc_id", "toxic", "part"), "doc_id") \
        .orderBy("doc_id").toPandas()
    x = np.frombuffer(b"".join(rows["measures"]), float).reshape(-1, len(MEASURES))
    y, fits = rows["toxic"].to_numpy(float), rows["part"].isin(TREE_PARTS).to_numpy()
    if len(set(y[fits])) < 2 or fits.all():
        return ToxicityModel(lexicon, None, (np.zeros(1), np.zeros(1)))
    trees = BoostedTrees().fit(x[fits], y[fits])
    return ToxicityModel(lexicon, trees, isotonic(trees(x[~fits]), y[~fits]))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document: the probability that its whole text is labelled toxic.

    Null and empty texts get the score of a text without words. Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_toxicity_model(documents, labels))
    return map_texts(documents, "doc_id", "score double", lambda texts: (None, [pa.array(shared.value(texts))]))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_toxicity_model(documents, labels))
    return filter_by_text(documents, lambda texts: shared.value(texts) < 0.5)
