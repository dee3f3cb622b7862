"""Find benchmark questions in documents, also with other numbers, names or units.

Words become a template: numbers, names and units turn into typed placeholders,
all others into their lower-case form. Windows of template words are joined by
hash with those of the benchmark. A document holds an item when such windows cover
most of the item's words and equal values of the item stand for equal values in the
document, as they do when a question is asked again with other parameters. Each
place where a document may hold the item is judged on its own.

Windows need some ordinary words. Items that are too short for that, or hold only
values, are found where they stand as whole sentences, word for word.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.texts import Texts, filter_by_text, map_texts
from vigie.llm.words import mix, split_words, text_slices, window_hashes

#: Template words in a window.
WINDOW = 8
#: The share of an item's words that must lie in shared windows.
COVERED = 0.6
#: Ordinary words that a window needs.
ORDINARY = 3
#: Bytes of item texts that are sent to the executors at a time, on average; their index takes about 50 times as much.
ITEM_BYTES = 1 << 20
UNITS = ("mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet g kg mg lb lbs oz ton tons "
         "gram grams kilogram kilograms pound pounds ounce ounces l ml litre litres liter liters gallon gallons s sec "
         "second seconds min minute minutes h hour hours day days week weeks month months year years dollar dollars "
         "cent cents euro euros percent degree degrees mph kmh").split()
_UNIT_HASHES = np.unique(split_words(UNITS).hashes)
_NUMBER, _UNIT, _NAME = 1, 2, 3
_PLACEHOLDERS = mix(np.arange(4, dtype=np.uint64) + np.uint64(77))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;"))
_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_FILTER_BITS = 22


class Template(NamedTuple):
    words: np.ndarray   #: hash of each template word; capitalised words that open a sentence or line stay words
    renamed: np.ndarray #: the same with placeholders for those too
    slots: np.ndarray   #: kind of placeholder, 0 for an ordinary word
    values: np.ndarray  #: hash of the word itself, without punctuation around it if it is a value or ends a sentence
    opens: np.ndarray   #: whether a sentence or line starts with the word; one more for the end of the last text
    bounds: np.ndarray  #: as in Words


def templates(texts: Texts) -> Template:
    """Template words of every text. Capitalised words are names; those that open a sentence or line may be."""
    words = split_words(texts)
    if not len(words.hashes):
        return Template(words.hashes, words.hashes, np.zeros(0, np.int64), words.hashes, np.ones(1, bool), words.bounds)
    data = np.frombuffer(words.data, np.uint8)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    first, second = data[words.starts], data[np.minimum(words.starts + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90) & (second >= 97)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    before = words.ends[:-1]
    inside = np.concatenate([[False], ~_SENTENCE_END[data[before - 1]] & (data[before] != 10)])
    inside[words.bounds[:-1][words.bounds[:-1] < len(inside)]] = False
    slots = np.where(capital, _NAME, 0)
    slots[np.isin(words.hashes, _UNIT_HASHES)] = _UNIT
    slots[digits[words.ends] > digits[words.starts]] = _NUMBER
    renamed = np.where(slots > 0, _PLACEHOLDERS[slots], words.hashes)
    opens = np.append(~inside, True)
    values, bare = words.hashes.copy(), np.flatnonzero((slots > 0) | opens[1:])
    # the nearest letter, digit or sign beyond ASCII from either end of the word
    place = np.arange(len(data))
    last = np.maximum.accumulate(np.where(_LETTER[data], place, -1))[words.ends[bare] - 1]
    first = np.minimum.accumulate(np.where(_LETTER[data], place, len(data))[::-1])[::-1][words.starts[bare]]
    some = last >= words.starts[bare]  # else the word is nothing but punctuation
    values[bare[some]] = split_words([b" ".join([words.data[a:b + 1] for a, b in zip(first[some].tolist(), last[some].tolist())]).decode("utf-8", "surrogatepass")]).hashes
    return Template(np.where((slots == _NAME) & ~inside, words.hashes, renamed), renamed, slots, values, opens, words.bounds)


def _template_windows(words: np.ndarray, renamed: np.ndarray, slots: np.ndarray, size: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Places and hashes of the windows as they are, then of those that a name opening a sentence changes."""
    if len(words) < size:
        return
    opening, ordinary = (np.concatenate([[0], np.cumsum(own)]) for own in (words != renamed, slots == 0))
    telling = ordinary[size:] - ordinary[:-size] >= ORDINARY
    for plain, own, at in ((True, words, np.flatnonzero(telling)), (False, renamed, np.flatnonzero(telling & (opening[size:] > opening[:-size])))):
        yield plain, at, window_hashes(own, size)[at]


class BenchmarkIndex:
    """The template windows of benchmark items, for a hash join within a task."""

    def __init__(self, texts: Texts, window: int = WINDOW, covered: float = COVERED):
        made = templates(texts)
        self.window, self.covered = window, covered
        self.items = [(made.slots[a:b], made.values[a:b]) for a, b in zip(made.bounds[:-1], made.bounds[1:])]
        self.places: dict[int, list[tuple[int, int, bool]]] = defaultdict(list)
        self.sentences: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, (a, b) in enumerate(zip(made.bounds[:-1], made.bounds[1:])):
            windows = [(value, at, plain) for plain, starts, hashes in _template_windows(made.words[a:b], made.renamed[a:b], made.slots[a:b], window)
                       for at, value in zip(starts.tolist(), hashes.tolist())]
            for value, at, plain in windows:
                self.places[value].append((item, at, plain))
            if b > a and not windows:
                self.sentences[b - a][int(window_hashes(made.values[a:b], b - a)[0])].append(item)
        self.places = dict(self.places)
        self.sentences = {size: dict(found) for size, found in self.sentences.items()}
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[np.array(list(self.places), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int, int, int]]:
        """For each item that a text holds: place of the text, item, words covered, first word, slots changed."""
        made = templates(texts)
        found: dict[tuple[int, int], list[tuple[int, int, bool]]] = defaultdict(list)
        for plain, starts, hashes in _template_windows(made.words, made.renamed, made.slots, self.window):
            likely = self.filter[hashes >> np.uint64(64 - _FILTER_BITS)]
            starts, hashes = starts[likely], hashes[likely]
            text = np.searchsorted(made.bounds, starts, side="right") - 1
            for at, k, value in zip(starts.tolist(), text.tolist(), hashes.tolist()):
                if at + self.window <= made.bounds[k + 1]:
                    for item, place, own in self.places.get(value, ()):
                        found[k, item].append((at - place, place, plain and own))
        yield from self._whole_sentences(made)
        for (k, item), windows in sorted(found.items()):
            # Another opening word ("This" for "The") is no name, so the windows without such changes also count alone.
            best = (self._best_occurrence(item, [own[:2] for own in windows if own[2]], made.values)
                    or self._best_occurrence(item, [own[:2] for own in windows], made.values))
            if best:
                covered, changed, first = best
                yield k, item, covered, first - int(made.bounds[k]), changed

    def _whole_sentences(self, made: Template) -> Iterator[tuple[int, int, int, int, int]]:
        """The short items that stand in a text as whole sentences, each at its first place."""
        known = set()
        for size, items in self.sentences.items():
            hashes = window_hashes(made.values, size)
            for at in np.flatnonzero(made.opens[:len(hashes)] & made.opens[size:size + len(hashes)]).tolist():
                for item in items.get(int(hashes[at]), ()):
                    k = int(np.searchsorted(made.bounds, at, side="right")) - 1
                    if at + size <= made.bounds[k + 1] and (k, item) not in known:
                        known.add((k, item))
                        yield k, item, size, at - int(made.bounds[k]), 0

    def _best_occurrence(self, item: int, windows: list[tuple[int, int]], words: np.ndarray) -> tuple[int, int, int] | None:
        """Words covered, slots changed and first word where a text holds the item best, None if nowhere.

        Windows are pairs of shift (place in the text less place in the item) and place in the item.
        Those of one shift belong together. Where words were put in or left out, an occurrence goes on
        at another shift, so what one shift leaves open is filled from the nearest that agree with it.
        """
        slots, values = self.items[item]
        runs: dict[int, set[int]] = defaultdict(set)
        for shift, place in windows:
            runs[shift].update(range(place, place + min(self.window, len(slots))))
        holders: dict[int, list[int]] = defaultdict(list)
        for shift in sorted(runs):
            for place in runs[shift]:
                holders[place].append(shift)
        if len(holders) < self.covered * len(slots):
            return None
        found = []
        for shift, run in runs.items():
            near = defaultdict(list, {shift: list(run)})
            for place in holders.keys() - run:
                after = bisect(holders[place], shift)
                for other in holders[place][max(after - 1, 0):after + 1]:
                    near[other].append(place)
            aligned: dict[int, int] = {}
            meaning: dict[int, int] = {}
            for other in sorted(near, key=lambda other: (abs(other - shift), other)):
                more = {place: place + other for place in near[other] if place not in aligned}
                pairs = {(int(values[a]), int(words[b])) for a, b in more.items() if slots[a]} | meaning.items()
                if len({a for a, _ in pairs}) == len(pairs):  # different values of the item may become equal
                    aligned |= more
                    meaning = dict(pairs)
                elif other == shift:
                    break
            if len(aligned) >= self.covered * len(slots):
                found.append((len(aligned), sum(a != b for a, b in meaning.items()), min(aligned.values())))
        return min(found, key=lambda one: (-one[0], *one[1:]), default=None)


def _indexes(benchmark: DataFrame) -> Iterator[tuple[list, BenchmarkIndex]]:
    """The benchmark's items and their index, about ITEM_BYTES at a time."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // ITEM_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [row["item_id"] for row in rows], BenchmarkIndex([row["text"] for row in rows])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item it holds.

    Columns: doc_id, item_id, covered_words, item_words, first_word, slots_changed (0: the
    item's own values). Items without words are in no document, null and empty texts hold
    none; without documents or items there are no rows. Repeated rows are reported each.
    """
    session = documents.sparkSession
    columns = "item_id long, covered_words long, item_words long, first_word long, slots_changed long"

    def search(ids: list, index: BenchmarkIndex) -> DataFrame:
        shared = session.sparkContext.broadcast((ids, index))

        def describe(texts: Texts) -> tuple[np.ndarray, list[pa.Array]]:
            ids, index = shared.value
            rows, first = [], 0
            for some in text_slices(texts):
                rows += [(first + k, ids[item], covered, len(index.items[item][0]), at, changed)
                         for k, item, covered, at, changed in index.matches(some)]
                first += len(some)
            made = list(zip(*rows)) or [()] * 6
            return np.array(made[0], np.int64), [pa.array(column, pa.int64()) for column in made[1:]]

        return map_texts(documents, "doc_id", columns, describe)

    parts = [search(ids, index) for ids, index in _indexes(benchmark)]
    empty = documents.select("doc_id").where("false").selectExpr(
        "doc_id", *(f"CAST(NULL AS BIGINT) AS {part.split()[0]}" for part in columns.split(", ")))
    return reduce(DataFrame.unionAll, parts) if parts else empty


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for _, index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(texts: Texts, shared=shared) -> np.ndarray:
            keep, first = np.ones(len(texts), bool), 0
            for some in text_slices(texts):
                keep[[first + match[0] for match in shared.value.matches(some)]] = False
                first += len(some)
            return keep

        documents = filter_by_text(documents, clean)
    return documents
