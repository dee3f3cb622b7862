"""Ranked lexical search of many items at once, by dense blocked matrix products.

A document's score for an item is the sum, over the item's terms, of the term's
weight times its impact in the document. One pass over the texts keeps just the
counts of terms that occur in items. Then tiles of items, each with its own
compact vocabulary, are multiplied with tiles of documents. Weights and impacts
are integers: as every partial sum stays below 2**53, products in float64 are exact.

Items reach the tasks in blocks of bounded size; a longer list of items takes
more passes over the documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vigie.session import fresh_work_path

#: Bytes of item texts that are searched in one pass over the documents; a longer item stands alone.
BLOCK_BYTES = 1 << 20
#: Bytes of a text that are cut into terms at a time.
PART_BYTES = 1 << 20
ITEM_TILE = 64
DOCUMENT_TILE = 512
#: Terms of one matrix product.
TERM_TILE = 4096
#: No impact exceeds this.
IMPACT = 1_000_000
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_GAP = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, part by part: runs of letters, digits and all that is not ASCII, with A-Z as a-z."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PART_BYTES)
        stop = gap.start() if gap else len(text)
        yield text[at:stop].translate(_SPACED).split()
        at = stop


class Tile:
    """Some items over their own vocabulary: ``used`` holds the numbers of its terms in ascending order."""

    def __init__(self, first: int, items: list[Counter], weights: np.ndarray):
        self.first = first
        self.used = np.unique(np.fromiter((term for item in items for term in item), np.int32))
        self.weights = np.zeros((len(items), len(self.used)), np.int64)
        for row, item in zip(self.weights, items):
            row[np.searchsorted(self.used, np.fromiter(item, np.int32))] = [count * int(weights[term]) for term, count in item.items()]
        if self.weights.max(initial=0) * IMPACT < 2 ** 52:  # else an item repeats one term very often
            self.weights = self.weights.astype(np.float64)
        self.cuts = self._cuts()

    def _cuts(self) -> list[tuple[int, int]]:
        """Ranges of terms whose partial scores stay below 2**53, each of TERM_TILE terms at most."""
        most = np.cumsum(self.weights.max(axis=0, initial=0).astype(float)) * IMPACT
        found, start = [], 0
        while start < len(self.used):
            before = most[start - 1] if start else 0.0
            stop = min(start + TERM_TILE, int(np.searchsorted(most, before + 2.0 ** 52)))
            found.append((start, max(stop, start + 1)))
            start = found[-1][1]
        return found

    def scores(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n: int) -> np.ndarray:
        """The score of each of ``n`` documents for each item, from the impacts of the block's terms."""
        column = np.searchsorted(self.used, term)
        known = np.append(self.used, -1)[column] == term
        dense = np.zeros((len(self.used), n), self.weights.dtype)
        dense[column[known], document[known]] = impact[known]
        total = np.zeros((len(self.weights), n), np.int64)
        for start, stop in self.cuts:
            total += (self.weights[:, start:stop] @ dense[start:stop]).astype(np.int64)
        return total


def _item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks of BLOCK_BYTES; only one block is held at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield block


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column one after the other, and the number in each row."""
    column = batch.column(name)
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def search_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id, score.

    ``documents`` has doc_id and text, ``items`` has item_id and text. Only scores above 0 count;
    equal scores go by the smaller doc_id, null ids last. Null and empty texts have no terms. Repeated
    documents are ranked each; items that are equal in id and text are one item. Without documents
    or items there are no rows.
    """
    spark = documents.sparkSession
    folder = fresh_work_path(spark, "ranked-search")
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    item_id = dict(items.dtypes)["item_id"]
    found = [_search_block(documents, block, item_id, k, f"{folder}/{number}") for number, block in enumerate(_item_blocks(asked))]
    return reduce(DataFrame.union, found or [spark.createDataFrame([], f"item_id {item_id}, rank int, doc_id long, score long")])


def _search_block(documents: DataFrame, block: list[Row], item_id: str, k: int, path: str) -> DataFrame:
    """The result for some items; the counts of their terms in the documents are kept at ``path``."""
    spark = documents.sparkSession
    counted = [Counter(term for part in terms(bytes(row["text"])) for term in part) for row in block]
    numbers = {term: k for k, term in enumerate(sorted({term for item in counted for term in item}))}
    items = [Counter({numbers[term]: count for term, count in item.items()}) for item in counted]
    vocabulary = spark.sparkContext.broadcast(numbers)  # no larger than the block

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, unknown = vocabulary.value.get, len(vocabulary.value)
        for batch in batches:
            length, used, times = [], [], []
            for text in batch.column("text"):
                total, own = 0, []
                for part in terms(text.as_py() or b""):
                    total += len(part)
                    own.append(np.fromiter((find(term, unknown) for term in part), np.int32, len(part)))
                term, count = np.unique(np.concatenate([*own, np.zeros(0, np.int32)]), return_counts=True)
                known = term < unknown
                length.append(total)
                used.append(term[known])
                times.append(count[known])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length, pa.int64()), pa.array(used, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(count_terms, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0").write.parquet(path))
    stored = spark.read.parquet(path)
    size = stored.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(numbers), np.int64)
        for batch in batches:
            total += np.bincount(_lists(batch, "terms")[0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "documents"])

    held = np.zeros(len(numbers), np.int64)
    for term, n in stored.select("terms").mapInArrow(count_documents, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    tiles = spark.sparkContext.broadcast([Tile(at, items[at:at + ITEM_TILE], weights) for at in range(0, len(items), ITEM_TILE)])

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        least = np.ones(len(items), np.int64)  # the score that an entry must reach
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENT_TILE):
                part = batch.slice(first, DOCUMENT_TILE)
                (term, lengths), (count, _) = _lists(part, "terms"), _lists(part, "counts")
                document = np.repeat(np.arange(part.num_rows), lengths)
                longer = 75 + 25 * part.column("n").to_numpy() * size["documents"] // size["terms"]
                impact = 1_000_000_000 * count // (1000 * count + 12 * longer[document])
                doc_id = part.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
                for tile in tiles.value:
                    scores = tile.scores(document, term, impact, part.num_rows)
                    reached = scores >= least[tile.first:tile.first + len(scores), None]
                    for row in np.flatnonzero(reached.any(axis=1)):
                        at, hits = tile.first + row, np.flatnonzero(reached[row])
                        score, ids = np.append(best[at][0], scores[row, hits]), np.append(best[at][1], doc_id[hits])
                        top = np.lexsort((ids, -score))[:k]
                        best[at] = score[top], ids[top]
                        if len(top) == k:
                            least[at] = score[top[-1]]
        item = np.repeat(np.arange(len(best)), [len(score) for score, _ in best])
        score, ids = (np.concatenate([own[side] for own in best]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(score)],
                                         names=["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame([(at, row["item_id"]) for at, row in enumerate(block)], f"item long, item_id {item_id}")
    return (stored.mapInArrow(rank, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))  # no larger than the block
