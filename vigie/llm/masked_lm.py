"""Pseudo-likelihood of documents under a small masked language model.

A network sees two words on either side of a masked one and predicts it in three steps:
its class, a group within the class, and the word within the group. All three chances
depend on the context. The most frequent words are classes of their own; other classes
and groups hold words with like endings.
Words outside the vocabulary stand together in the class of their ending, and corpus
counts share their chance. A document's score is the sum of the log-probabilities of
all its words, each given both sides.

Counts cover every word of every document, and every word is predicted once in
training. The documents are dealt into groups by a hash; each group trains a
copy of the network in a fixed order, and what the copies learnt is brought together
before the next round. So scores do not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.texts import Texts, map_texts, text_parts
from vigie.llm.words import split_words, text_slices
from vigie.session import fresh_work_path

#: Words that the network tells apart; the counts of all others are joined to the scores. They are numbered in 16 bits.
VOCABULARY = 50_000
#: Frequent words that are classes of their own, and as many classes of endings; large corpora have more.
LEAST_CLASSES = 32
OFFSETS = (-2, -1, 1, 2)
EMBEDDED, HIDDEN = 8, 32
#: Each round trains on the words whose place in their text has its remainder by ROUNDS.
ROUNDS, STEP_WORDS, RATE = 2, 512, 0.2
#: Words of one group of documents, on average, and words that are shuffled together in training.
GROUP_WORDS, CHUNK_WORDS = 2_000_000, 100_000
SCORED_AT_ONCE = 131_072
#: What the copies learnt is summed in whole units of this, so that no order of summing changes it.
UNIT = 2.0 ** -16


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The last two bytes of each word as a number, A-Z as a-z."""
    last, previous = data[ends - 1].astype(np.int64), np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64)
    return sum(scale * (byte + 32 * ((byte >= 65) & (byte <= 90))) for scale, byte in ((256, last), (1, previous)))


class Vocabulary:
    """Numbers for words, class by class, and the log share of a word that occurs once among the unlisted ones of its ending.

    The last number in each class of endings stands for its unlisted words.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, ending_totals: np.ndarray):
        """``words`` by falling counts; ``ending_totals``: words of each ending in the corpus."""
        own = max(LEAST_CLASSES, int(ending_totals.sum() ** 0.25 / 2))
        self.n_classes = 2 * own
        rarer = np.argsort(endings[own:], kind="stable")
        classes, size = np.arange(len(words)), max(len(rarer), 1)
        classes[own + rarer] = own + np.arange(len(rarer)) * own // size
        place = np.searchsorted(endings[own:][rarer], np.arange(len(ending_totals)))
        by_ending = own + np.minimum(place, size - 1) * own // size
        rest = np.bincount(by_ending, ending_totals, self.n_classes)
        np.subtract.at(rest, by_ending[endings], counts)
        self.once = -np.log(rest + 1)[by_ending]
        classes = np.concatenate([classes, np.arange(own, self.n_classes)])
        order = np.argsort(classes, kind="stable")
        self.counts = np.concatenate([counts, rest[own:] + 1])[order]
        sizes = np.bincount(classes, minlength=self.n_classes)
        groups = np.ceil(np.sqrt(sizes)).astype(np.int64)
        place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        group = np.repeat(np.cumsum(groups) - groups, sizes) + place * np.repeat(groups, sizes) // np.repeat(sizes, sizes)
        #: Class c has the groups bounds[0][c] to bounds[0][c + 1], and group g the numbers bounds[1][g] to bounds[1][g + 1].
        self.bounds = [np.concatenate([[0], np.cumsum(groups)]), np.searchsorted(group, np.arange(groups.sum() + 1))]
        numbers = np.argsort(order)
        self.unlisted = numbers[len(words) + by_ending - own]
        order = np.argsort(words)
        self.words, self.numbers = words[order], numbers[order]

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number and log share of every word, the texts' bounds, and the words not listed here with their bounds.

        Words that are not listed have the share of a word that occurs once.
        """
        words = split_words(texts)
        if not len(words.hashes):
            return np.zeros(0, np.int64), np.zeros(0), words.bounds, words.hashes, words.bounds
        ending = _endings(np.frombuffer(words.data, np.uint8), words.starts, words.ends)
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        known = self.words[at] == words.hashes
        others = np.flatnonzero(~known)
        return (np.where(known, self.numbers[at], self.unlisted[ending]), np.where(known, 0.0, self.once[ending]), words.bounds,
                words.hashes[others], np.searchsorted(others, words.bounds))


class Places:
    """The words of some texts in one row of numbers, with ``outside`` between texts."""

    def __init__(self, texts: list[np.ndarray], outside: int):
        gap = np.full(max(OFFSETS), outside, np.uint16)
        self.row = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
        lengths = np.array([len(text) for text in texts], np.int64)
        text = np.repeat(np.arange(len(texts)), lengths)
        self.words = np.arange(len(text)) + (text + 1) * len(gap)  # where each word stands
        self.place = np.arange(len(text)) - (np.cumsum(lengths) - lengths)[text]  # and its place in its text

    def around(self, words: np.ndarray) -> np.ndarray:
        return self.row[words[:, None] + np.array(OFFSETS)].astype(np.int64)


def _sums(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each of ``n`` groups."""
    width = rows.shape[1]
    places = groups[:, None] * width + np.arange(width)
    return np.bincount(places.ravel(), rows.ravel(), n * width).reshape(n, width).astype(np.float32)


def _product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row times each row of weights. Filled up to full blocks, so that a row is rounded alike among few rows and many."""
    wide = np.zeros((weights.shape[1], -(-len(weights) // 16) * 16), np.float32)
    wide[:, :len(weights)] = weights.T
    return ((rows if len(rows) > 1 else rows.repeat(2, 0)) @ wide)[:len(rows), :len(weights)]


def _chances(logits: np.ndarray) -> np.ndarray:
    """Each row's softmax, in place; no chance is 0."""
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits *= (1 / logits.sum(1))[:, None]
    return logits


class Network:
    """One hidden layer over the embedded context, a softmax over classes, one over the groups of each class, and one over the words of each group.

    ``bounds`` are those of a vocabulary. All parts but the embedding have their constant last.
    """

    def __init__(self, bounds: list[np.ndarray], parts: list[np.ndarray]):
        self.bounds, self.parts = bounds, [part.astype(np.float32) for part in parts]
        self.classes, self.groups = (np.repeat(np.arange(len(own) - 1), np.diff(own)) for own in bounds)
        self.slopes = [np.ones(len(part), np.float32) for part in parts]  # 1 and the squared slopes that each row has seen

    @classmethod
    def start(cls, bounds: list[np.ndarray], counts: np.ndarray) -> Network:
        """A network whose chances follow the counts in every context."""
        draw = np.random.default_rng(7)
        total = np.concatenate([[0], np.cumsum(counts / counts.sum())])
        odds = [np.log(np.maximum(np.diff(total[own]), 1e-15)) for own in (bounds[1][bounds[0]], bounds[1], np.arange(len(total)))]
        return cls(bounds, [draw.normal(0, 0.2, (len(counts) + 1, EMBEDDED)), draw.normal(0, 0.2, (len(OFFSETS) * EMBEDDED + 1, HIDDEN)),
                            *(np.column_stack([np.zeros((len(own), HIDDEN)), own]) for own in odds)])

    def forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The embedded context, the hidden layer, and the chance of each class."""
        seen, hidden = np.ones((len(context), len(self.parts[1])), np.float32), np.ones((len(context), HIDDEN + 1), np.float32)
        seen[:, :-1] = self.parts[0].take(context.ravel(), 0).reshape(len(context), -1)
        hidden[:, :-1] = np.tanh(_product(seen, self.parts[1].T))
        return seen, hidden, _chances(_product(hidden, self.parts[2]))

    def within(self, hidden: np.ndarray, target: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The choices of a group in its class and of a word in its group, for some words with the same choice at a time.

        Gives the part of the network, its rows that stand for the choice, the words, their hidden rows, what they choose, and all chances.
        """
        groups = self.groups[target]
        order = np.argsort(target.astype(np.uint16), kind="stable")
        rows = hidden.take(order, 0)
        for part, bounds, chosen, above in ((3, self.bounds[0], groups[order], self.classes[groups[order]]), (4, self.bounds[1], target[order], groups[order])):
            ends = np.searchsorted(above, np.arange(len(bounds)))
            for own in np.flatnonzero((np.diff(bounds) > 1) & (np.diff(ends) > 0)):
                choice = slice(bounds[own], bounds[own + 1])
                for at in range(ends[own], ends[own + 1], STEP_WORDS):
                    n = min(STEP_WORDS, ends[own + 1] - at)
                    chances = _chances(_product(rows[at:at + n], self.parts[part][choice]))
                    yield part, choice, order[at:at + n], rows[at:at + n], chosen[at:at + n] - choice.start, chances

    def score(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The log-probability of each target in its context."""
        hidden, chance = np.empty((len(target), HIDDEN + 1), np.float32), np.empty(len(target), np.float32)
        for at in range(0, len(target), STEP_WORDS):
            _, hidden[at:at + STEP_WORDS], classes = self.forward(context[at:at + STEP_WORDS])
            chance[at:at + STEP_WORDS] = classes[np.arange(len(classes)), self.classes[self.groups[target[at:at + STEP_WORDS]]]]
        found = np.log(chance)
        for _, _, some, _, chosen, chances in self.within(hidden, target):
            found[some] += np.log(chances[np.arange(len(some)), chosen])
        return found

    def train(self, context: np.ndarray, target: np.ndarray) -> None:
        """One pass over the words, in the order given: classes and context first, then groups and words."""
        layer = np.empty((len(target), HIDDEN + 1), np.float32)
        for at in range(0, len(target), STEP_WORDS):
            some = context[at:at + STEP_WORDS]
            seen, hidden, error = self.forward(some)
            layer[at:at + STEP_WORDS] = hidden
            error[np.arange(len(some)), self.classes[self.groups[target[at:at + STEP_WORDS]]]] -= 1
            below = (error @ self.parts[2])[:, :-1] * (1 - hidden[:, :-1] ** 2)
            into = (below @ self.parts[1][:-1].T).reshape(-1, EMBEDDED)
            order = np.argsort(some.ravel().astype(np.uint16), kind="stable")
            numbers = some.ravel()[order]
            first = np.flatnonzero(np.diff(numbers, prepend=-1))
            self._step(0, numbers[first], np.add.reduceat(into.take(order, 0), first))
            self._step(1, slice(None), seen.T @ below)
            self._step(2, slice(None), error.T @ hidden)
        for part, choice, some, hidden, chosen, error in self.within(layer, target):
            error[np.arange(len(some)), chosen] -= 1
            self._step(part, choice, error.T @ hidden)

    def _step(self, part: int, rows: np.ndarray | slice, slopes: np.ndarray) -> None:
        """Rows that have seen steep slopes take smaller steps."""
        size = self.slopes[part][rows] + np.einsum("ij,ij->i", slopes, slopes) / slopes.shape[1]
        self.slopes[part][rows] = size
        self.parts[part][rows] -= slopes * (RATE / np.sqrt(size))[:, None]


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences of every word in all documents: word (hash), ending, n."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_parts(batches):
            words = split_words(texts)
            if len(words.hashes):
                ending = _endings(np.frombuffer(words.data, np.uint8), words.starts, words.ends)
                word, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[first]), pa.array(n, pa.int64())],
                                                 names=["word", "ending", "n"])

    return (documents.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def learn_vocabulary(counted: DataFrame) -> Vocabulary | None:
    """The vocabulary of a corpus from the counts of its words, None if it has none."""
    # Counts in steps of a twelfth of an octave show about where the last listed word stands, so that tasks send no others.
    step = F.floor(F.log2("n") * 12)
    listed, least = 0, None
    for row in counted.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        listed, least = listed + row["words"], row["step"]
        if listed >= VOCABULARY:
            break
    if least is None:
        return None
    top = counted.where(step >= least).orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()
    totals = np.zeros(1 << 16)
    for row in counted.groupBy("ending").agg(F.sum("n").alias("n")).collect():  # 65,536 rows at most
        totals[row["ending"]] = row["n"]
    return Vocabulary(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(float), top["ending"].to_numpy(), totals)


def classify_words(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each document: n_words, the numbers of its words in order, the sum of their log shares, and its unlisted words."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def read(texts: Texts) -> tuple[None, list[pa.Array]]:
        found, shares, others, held = [], [], [], []
        for some in text_slices(texts):
            classes, logs, bounds, other, other_bounds = shared.value.read(some)
            total = np.concatenate([[0], np.cumsum(logs)])
            found += [classes[a:b].astype(np.uint16) for a, b in zip(bounds[:-1], bounds[1:])]
            shares.append(total[bounds[1:]] - total[bounds[:-1]])
            others.append(other.view(np.int64))
            held.append(np.diff(other_bounds))
        ends = np.cumsum(np.concatenate([[0], *held]), dtype=np.int32)
        return None, [pa.array([len(own) for own in found], pa.int64()), pa.array([own.tobytes() for own in found], pa.binary()),
                      pa.array(np.concatenate(shares)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(others)))]

    return map_texts(documents, "doc_id", "n_words long, classes binary, shares double, others array<long>", read)


def _classes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(own, np.uint16) for own in batch.column("classes").to_pylist()]


def _stack(parts: list[np.ndarray]) -> np.ndarray:
    """All rows of a network's parts in one table, filled up with zeros."""
    return np.concatenate([np.pad(part, ((0, 0), (0, HIDDEN + 1 - part.shape[1]))) for part in parts])


def train_network(classified: DataFrame, bounds: list[np.ndarray], counts: np.ndarray) -> Network:
    """Bring together what copies learn from groups of documents, ROUNDS times; every word is predicted once.

    Where copies have learnt a row of weights well, their changes are averaged; where each saw little, they add up.
    """
    network, context = Network.start(bounds, counts), classified.sparkSession.sparkContext
    total = classified.agg(F.sum("n_words")).first()[0] or 0
    # Equal rows have the same mark; their order makes no difference.
    mark = F.xxhash64("doc_id", "classes")
    grouped = classified.where("n_words > 0").select(F.pmod(mark, F.lit(-(-total // GROUP_WORDS) or 1)).alias("group"), mark.alias("mark"), "classes")
    values = [f"v{k}" for k in range(HIDDEN + 1)]
    for turn in range(ROUNDS):
        shared = context.broadcast((bounds, network.parts))

        def fit(batches: Iterable[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            bounds, start = shared.value
            learnt, known = np.zeros((sum(map(len, start)), HIDDEN + 1), np.int32), np.zeros(sum(map(len, start)), np.int64)
            own, group, held, size = None, None, [], 0

            def learn() -> None:
                """Train on the texts held back, in an order that depends on nothing else."""
                places = Places(held, bounds[1][-1])
                chosen = np.random.default_rng(turn).permutation(np.flatnonzero(places.place % ROUNDS == turn))
                for at in range(0, len(chosen), CHUNK_WORDS):
                    words = places.words[chosen[at:at + CHUNK_WORDS]]
                    own.train(places.around(words), places.row[words].astype(np.int64))

            def finish() -> None:
                if held:
                    learn()
                learnt[:] += np.round(_stack([after - before for after, before in zip(own.parts, start)]) / UNIT).astype(np.int32)
                known[:] += np.round((1 - 1 / np.concatenate(own.slopes)) / UNIT).astype(np.int64)

            for batch in batches:
                for number, text in zip(batch.column("group").to_pylist(), _classes(batch)):
                    if number != group:
                        if own is not None:
                            finish()
                        own, group, held, size = Network(bounds, start), number, [], 0
                    held.append(text)
                    size += len(text)
                    if size >= ROUNDS * CHUNK_WORDS:
                        learn()
                        held, size = [], 0
            if own is not None:
                finish()
                rows = np.flatnonzero(learnt.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(known[rows]), *(pa.array(column) for column in learnt[rows].T)],
                                                 names=["row", "known", *values])

        changes = (grouped.repartition("group").sortWithinPartitions("group", "mark")
                   .mapInArrow(fit, ", ".join(["row long", "known long", *(f"{name} int" for name in values)]))
                   .groupBy("row").agg(*(F.sum(name).alias(name) for name in ["known", *values])).toPandas())  # one row for each row of weights
        change = np.zeros((sum(map(len, network.parts)), len(values)))
        change[changes["row"]] = changes[values].to_numpy(float) / np.maximum(changes["known"].to_numpy(float), 1 / UNIT)[:, None]
        each = np.split(change, np.cumsum([len(part) for part in network.parts])[:-1])
        network = Network(bounds, [part + more[:, :part.shape[1]] for part, more in zip(network.parts, each)])
    return network


def score_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood and per_word of every document.

    Null texts and texts without words have 0 words, log-likelihood 0 and a null mean. Repeated rows
    are scored each and count each in the corpus.
    """
    spark, folder = documents.sparkSession, fresh_work_path(documents.sparkSession, "likelihood")
    count_words(documents).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    vocabulary = learn_vocabulary(counted)
    if vocabulary is None:
        return documents.select("doc_id", F.lit(0).cast("bigint").alias("n_words"), F.lit(0.0).alias("log_likelihood"),
                                F.lit(None).cast("double").alias("per_word"))
    classify_words(documents, vocabulary).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes")
    classified = spark.read.parquet(f"{folder}/classes")
    shared = spark.sparkContext.broadcast((vocabulary.bounds, train_network(classified, vocabulary.bounds, vocabulary.counts).parts))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network(*shared.value)
        for batch in batches:
            texts = _classes(batch)
            places = Places(texts, model.bounds[1][-1])
            logs = np.zeros(len(places.words) + 1)
            for at in range(0, len(places.words), SCORED_AT_ONCE):
                words = places.words[at:at + SCORED_AT_ONCE]
                logs[at + 1:at + 1 + len(words)] = model.score(places.around(words), places.row[words].astype(np.int64))
            upto, ends = np.cumsum(logs), np.cumsum([0, *map(len, texts)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(upto[ends[1:]] - upto[ends[:-1]])], names=["row", "more"])

    # What the network gives, and for unlisted words what their own counts add to that of a word that occurs once.
    by_class = classified.select("row", "classes").mapInArrow(score, "row long, more double")
    repeated = counted.where("n > 1").select("word", F.log("n").alias("more"))
    by_count = classified.select("row", F.explode("others").alias("word")).join(repeated, "word").select("row", "more")
    added = by_class.union(by_count).groupBy("row").agg(F.sum("more").alias("more"))
    likelihood = F.col("shares") + F.col("more")
    return classified.select("row", "doc_id", "n_words", "shares").join(added, "row").select(
        "doc_id", "n_words", likelihood.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, likelihood / F.col("n_words")).alias("per_word"))
