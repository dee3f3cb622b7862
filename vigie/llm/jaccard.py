"""Exact set-similarity join of documents on word shingles, by universe partition.

Two sets of sizes a and b whose Jaccard similarity reaches the threshold differ
in at most H(a, b) shingles. The shingle universe is therefore hashed into more
than H segments, with one segmentation for each band of sizes (a doubling), and
by the pigeonhole principle two similar sets agree on a whole segment subset.

* Sets too small for several useful segments (H = 1) are indexed by the whole set
  and its one-deletion neighbourhood instead.
* The index counts how many sets hold each segment subset. A set then looks for
  partners only in its H + 1 rarest subsets (the cheapest allocation that still
  meets every partner), so passages shared by thousands of documents cost nothing.
* Sets that meet in a chosen subset form families, and within families every
  pair is verified exactly, in blocks. Only links that connect new sets are kept,
  so a group of copies never turns into all its pairs.

Equal sets are joined before all this and count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigie.llm.components import connected_components
from vigie.llm.texts import Texts, map_texts, text_parts
from vigie.llm.words import mix, shingle_sets
from vigie.session import fresh_work_path

#: Index entries that a task gathers before it passes them on.
FLUSH_ENTRIES = 1_000_000
#: Sets of one family that are compared at a time, and shingles in one product.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 4096
_TAKE_ALL = -(1 << 40)


def max_difference(a: int, b: int, percent: int) -> int:
    """The most elements in which a set of size a can differ from a similar one of size b or less."""
    return (a + b) * (100 - percent) // (100 + percent)


def set_identity(shingles: np.ndarray) -> int:
    """A 62-bit name of a set of shingles."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0] >> np.uint64(2))


def _segmentations(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Role, band and differences to allow for each band in which a set of ``size`` takes part.

    Role 0 is the set's own band; in role 1 it meets the smaller sets of the band below.
    """
    band = size.bit_length() - 1
    yield 0, band, max_difference(size, 100 * size // percent, percent)
    below = (1 << band) - 1
    if below and percent * size <= 100 * below:
        yield 1, band - 1, max_difference(size, below, percent)


def _band_difference(band: int, percent: int) -> int:
    top = (2 << band) - 1
    return max_difference(top, 100 * top // percent, percent)


def index_entries(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each role of a set: role, index keys, and the number of keys it can do without.

    Keys are odd for segments that are empty; only sets with too few others have those.
    """
    for role, band, allowed in _segmentations(len(shingles), percent):
        most = _band_difference(band, percent)
        if most == 0:
            continue  # only equal sets are similar
        values = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        salt = np.uint64(band << 40)
        if most == 1:
            whole = values.sum(dtype=np.uint64)
            yield role, mix(np.append(whole - values, whole) + salt) & ~np.uint64(1), _TAKE_ALL
            continue
        segments = most + 3 + most // 4
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
        sums = np.add.reduceat(values, first)
        keys = mix(sums + mix(segment[first] + salt)) & ~np.uint64(1)
        if len(keys) <= allowed:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment[first])[:allowed + 1 - len(keys)]
            keys = np.append(keys, mix(empty + salt) | np.uint64(1))
        yield role, keys, len(keys) - allowed - 1


def describe_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document: doc_id, n_shingles, set_id (null without words) and spare keys by role."""
    def describe(texts: Texts) -> tuple[None, list[pa.Array]]:
        rows = []
        for own in shingle_sets(texts, size):
            spare = {role: spare for role, _, spare in index_entries(own, percent)} if len(own) else {}
            rows.append((len(own), set_identity(own) if len(own) else None, spare.get(0), spare.get(1)))
        return None, [pa.array(column, pa.int64()) for column in zip(*rows)]

    return map_texts(documents, "doc_id", "n_shingles long, set_id long, spare_0 long, spare_1 long", describe)


def shared_keys(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The index keys that several sets hold: view (set_id * 2 + role), key, n_sets, leader.

    Tasks pack their entries by hash part, so the exchange moves a few large
    arrays; each part is sorted on its own. A set counts once however many documents have it.
    """
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(keys: list[np.ndarray], views: list[np.ndarray]) -> pa.RecordBatch:
        key, view = np.concatenate(keys), np.concatenate(views)
        part = (key >> np.uint64(1)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        key, view, part = key[order], view[order], part[order]
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        last = np.append(first[1:], len(part))
        return pa.RecordBatch.from_pydict({"part": part[first].astype(np.int64),
                                           "keys": [key[a:b].tobytes() for a, b in zip(first, last)],
                                           "views": [view[a:b].tobytes() for a, b in zip(first, last)]})

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, views, held = [], [], 0
        for _, texts in text_parts(batches):
            for own in shingle_sets(texts, size):
                if len(own) == 0 or (name := set_identity(own)) in seen:
                    continue
                seen.add(name)
                for role, found, _ in index_entries(own, percent):
                    keys.append(found)
                    views.append(np.full(len(found), 2 * name + role, np.int64))
                    held += len(found)
                if held >= FLUSH_ENTRIES:
                    yield pack(keys, views)
                    keys, views, held = [], [], 0
        if held:
            yield pack(keys, views)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        key = np.frombuffer(b"".join(group["keys"]), np.uint64)
        view = np.frombuffer(b"".join(group["views"]), np.int64)
        order = np.lexsort((view, key))
        key, view = key[order], view[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (view[1:] != view[:-1])
        key, view = key[fresh], view[fresh]
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        sizes = np.diff(np.append(first, len(key)))
        n, leader = np.repeat(sizes, sizes), np.repeat(view[first] >> 1, sizes)
        shared = n > 1
        return pd.DataFrame({"view": view, "key": key.view(np.int64), "n_sets": n, "leader": leader})[shared]

    return (documents.select("text").mapInArrow(emit, "part long, keys binary, views binary")
            .groupBy("part").applyInPandas(count, "view long, key long, n_sets long, leader long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The intersection size of every two sets of a block."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    rows, values = rows[order], values[order]
    number = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    common = np.bincount(number)[number] > 1
    rows, number = rows[common], number[common]
    number = np.cumsum(np.diff(number, prepend=number[:1]) != 0) if len(number) else number
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, BLOCK_SHINGLES):
        a, b = np.searchsorted(number, [start, start + BLOCK_SHINGLES])
        held = np.zeros((len(sets), BLOCK_SHINGLES), np.float32)
        held[rows[a:b], number[a:b] - start] = 1
        out += held @ held.T
    return out


def linking_pairs(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links that connect the same sets as all similar pairs do."""
    both = _overlaps(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    left, links = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            at = queue.pop()
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            queue.extend(found)
            links.extend((int(names[at]), int(names[k])) for k in found)
    return links


def verify_families(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within families, from rows of family, n_members, set_id and shingles."""
    parts = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.ceil(F.col("n_members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")))
    keyed = (members.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("pair", F.explode(F.when(F.col("blocks") > 1, F.filter(pairs, lambda p: p["i"] < p["j"]))
                                           .otherwise(pairs)))
             .withColumn("bundle", F.when(F.col("blocks") > 1, F.col("family"))
                         .otherwise(F.pmod(F.xxhash64("family"), F.lit(parts)))))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, family in group.groupby("family", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
            links += linking_pairs(family["set_id"].to_numpy(), sets, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (keyed.groupBy("bundle", "pair").applyInPandas(verify, "a long, b long"))


def jaccard_components(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate class of every document: doc_id, n_shingles, component_id.

    Two documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` / 100; a class is all that links reach, named by
    its smallest doc_id. A text of fewer words is one shingle. Null texts and texts
    without words have no shingles, link with nothing and are classes of their own.
    Rows with equal doc_ids stay separate rows; other columns are ignored.
    """
    folder = fresh_work_path(spark, "jaccard")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(describe_sets(documents, size, percent), "described")
    sets = stored(described.where("set_id IS NOT NULL").groupBy("set_id")
                  .agg(F.min("doc_id").alias("first_doc"), F.min("spare_0").alias("spare_0"),
                       F.min("spare_1").alias("spare_1")), "sets")
    shared = stored(shared_keys(documents, size, percent), "shared")

    # Unshared keys come first in every set's order; what is still needed are its rarest shared keys.
    spares = sets.select(F.explode(F.array(
        F.struct((F.col("set_id") * 2).alias("view"), F.col("spare_0").alias("spare")),
        F.struct((F.col("set_id") * 2 + 1).alias("view"), F.col("spare_1").alias("spare")))).alias("s")) \
        .select("s.*").where("spare IS NOT NULL")
    wanted = shared.groupBy("view").agg(F.count("*").alias("n")).join(spares, "view") \
        .select("view", (F.col("n") - F.col("spare")).alias("wanted")).where("wanted > 0")
    wanted = stored(wanted, "wanted")
    rarest = Window.partitionBy("view").orderBy((F.col("key") % 2 != 0), "n_sets", "key")
    chosen = (shared.join(wanted, "view").withColumn("place", F.row_number().over(rarest))
              .where("place <= wanted").select(F.shiftright("view", 1).alias("a"), F.col("leader").alias("b")).distinct())
    families = connected_components(chosen)

    counted = families.groupBy("component").agg(F.count("*").alias("n_members")).where("n_members > 1")
    counted = stored(counted, "families")
    members = stored(families.join(counted, "component")
                     .select(F.col("node").alias("set_id"), F.col("component").alias("family"), "n_members")
                     .join(sets.select("set_id", "first_doc"), "set_id"), "members")
    wanted_docs = members.select("first_doc")

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_parts(batches):
            found = [own for own in shingle_sets(texts, size) if len(own)]
            yield pa.RecordBatch.from_arrays([pa.array([set_identity(own) for own in found], pa.int64()),
                                              pa.array([own.tobytes() for own in found], pa.binary())], names=["set_id", "shingles"])

    texts = documents.select("doc_id", "text").join(wanted_docs, F.col("doc_id").eqNullSafe(F.col("first_doc")), "left_semi")
    found = texts.select("text").mapInArrow(shingles, "set_id long, shingles binary").dropDuplicates(["set_id"])
    links = verify_families(members.drop("first_doc").join(found, "set_id"), percent)
    classes = connected_components(links)

    smallest = (classes.join(sets.select(F.col("set_id").alias("node"), "first_doc"), "node").groupBy("component")
                .agg(F.min("first_doc").alias("component_id")))
    smallest = stored(smallest, "smallest")
    named = stored(classes.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id"), "named")
    named = stored(sets.select("set_id", "first_doc").join(named, "set_id", "left")
                   .select("set_id", F.coalesce("component_id", "first_doc").alias("component_id")), "classes")
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate class, with all its columns.

    Rows are numbered first, so repeated and null doc_ids do no harm. Documents without words are
    all kept.
    """
    spark = documents.sparkSession
    folder = fresh_work_path(spark, "one-of-each")
    row = "row" + "_" * max(len(name) for name in ["", *documents.columns])  # no column has this name
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    classes = jaccard_components(spark, numbered.select(F.col(row).alias("doc_id"), "text"), size, percent)
    classes.where("doc_id != component_id").select(F.col("doc_id").alias(row)).write.parquet(f"{folder}/copies")
    return numbered.join(spark.read.parquet(f"{folder}/copies"), row, "left_anti").drop(row)
