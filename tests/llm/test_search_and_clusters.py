"""Centroid clustering and ranked search against plain loops over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vigie.llm import clusters, ranked_search


def plain_clusters(vectors: list[tuple], k: int, rounds: int) -> dict:
    kept = [(key, [math.floor(256 * float(np.float32(x))) for x in v]) for key, v in vectors]
    starts = sorted(kept, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in starts[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return {key: (nearest(v)[1], nearest(v)[0], hashlib.sha256(",".join(map(str, centroids[nearest(v)[1]])).encode()).hexdigest()) for key, v in kept}


def test_clusters_equal_a_plain_loop(spark):
    draw = np.random.default_rng(5)
    rows = [(k, (draw.normal(0, 0.1, 6) + draw.integers(0, 4)).tolist()) for k in range(300)] + [(k, [0.5] * 6) for k in range(300, 330)]
    odd = [(400, None), (401, [1.0] * 5), (402, [1.0] * 5 + [None]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x")).repartition(5)
    for k in (1, 12, 500):
        got = clusters.cluster_vectors(frame, k, 3, 6).collect()
        expected = plain_clusters(rows, k, 3)
        assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == expected
        assert {r["inertia"] for r in got} == {sum(d for _, d, _ in expected.values())}
        assert all(r["cluster_inertia"] == sum(d for c, d, _ in expected.values() if c == r["cluster"]) for r in got)


def test_clusters_of_odd_rows(spark):
    frame = spark.createDataFrame([(None, [1.0] * 4), (7, [2.0] * 4), (7, [2.0] * 4)], "vec_id long, embedding array<float>")
    assert sorted(map(str, (r["vec_id"] for r in clusters.cluster_vectors(frame, 2, 1, 4).collect()))) == ["7", "7", "None"]
    assert clusters.cluster_vectors(frame.limit(0)).count() == 0


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def found(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(key, Counter(found(text))) for key, text in docs]
    held = [(key, own) for key, own in held if own]
    n, length, out = len(held), sum(sum(own.values()) for _, own in held), []
    spread = Counter(term for _, own in held for term in own)
    for item, text in items:
        scores = []
        for key, own in held:
            m = 75 + 25 * sum(own.values()) * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m))
                                for t in found(text) if own[t]), key))
        out += [(item, place, key, -score) for place, (score, key) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out)


def test_search_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 50)
    monkeypatch.setattr(ranked_search, "ITEM_TILE", 3)
    monkeypatch.setattr(ranked_search, "DOCUMENT_TILE", 16)
    monkeypatch.setattr(ranked_search, "TERM_TILE", 7)
    draw = random.Random(4)
    bag = ["Über", "STRASSE", "it", "x1", "日本", "a_b", "don't", "the", "the", " k", "\x85", "\x00z", "w" * 70] + [f"w{k}" for k in range(40)]
    docs = [(k, " ".join(draw.choices(bag, k=draw.randint(0, 60)))) for k in range(200)] + [(300, None), (301, ""), (302, "--!"), (303, "the"), (304, "the")]
    items = [(k, ", ".join(draw.choices(bag, k=9))) for k in range(11)] + [(20, None), (21, ""), (22, "absent"), (23, "the " * 40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit(1)).repartition(4)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    assert sorted(map(tuple, ranked_search.search_documents(frame, asked, 7).collect())) == plain_search(docs, items, 7)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 100)  # several passes
    assert sorted(map(tuple, ranked_search.search_documents(frame, asked, 500).collect())) == plain_search(docs, items, 500)


def test_search_stays_exact_with_heavy_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b " * 20_000_000)], "item_id int, text string")
    weight, impact = math.floor(1000 * math.log(8 / 3)), 10 ** 9 // (1000 + 12 * (75 + 25 * 2 * 3 // 4))
    assert [tuple(r) for r in ranked_search.search_documents(docs, items).collect()] == [(1, 1, 1, 20_000_000 * weight * impact)]
    for left, right in ((docs.limit(0), items), (docs, items.limit(0))):
        assert ranked_search.search_documents(left, right).count() == 0
