"""The secret finder: fixed patterns against a plain scan, and the tagger against plain sums over all tag sequences.

All keys, passwords and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from vigie.llm import queries, secrets


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    letters = "".join
    word = "|".join(letters(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    assign = [("assign", m.start(), m.end()) for m in re.finditer(rf"""(?:{word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    access = [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(assign + access + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
                  key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def key(seed: int, n: int, letters: str = "0123456789abcdef") -> str:
    return "".join(random.Random(seed).choices(letters, k=n))


def test_patterns_equal_a_plain_scan():
    texts = [f"é token = \"{key(1, 40)}\" then", "secret=token: abcdefg", "PassWord:abcde", "paſſword=abcdefgh", "toKen=abcdefgh", "AKIA" + "AKIA" * 5,
             f"AKIA{key(2, 15, 'ABC')}", f"x{key(3, 24)}g{key(3, 23)}", "api_key'  =  'abc.def' APIKEY=\"abcdef", "passwd=" + "=" * 9, "", "token" + " " * 1000 + ":" + "a" * 30]
    for text in texts:
        assert [(secrets.KINDS[k], a, b) for k, a, b, _ in secrets.pattern_secrets(text)] == plain_spans(text)


def test_tags_are_the_best_of_all_and_sums_cover_all():
    draw = np.random.default_rng(2)
    tagger = secrets.SecretTagger()
    tagger.weights = draw.normal(0, 1, (12, 3))
    tagger.weights[:4, 0] += 6  # surely outside
    tagger.steps = draw.normal(0, 1, (3, 3))
    features = draw.integers(0, 12, (60, 2))
    bounds = np.array([0, 0, 1, 8, 14, 15, 15, 22, 30, 37, 45, 52, 60])

    def score(x, tags):
        around = [0, *tags, 0]
        return tagger.weights[x].sum(axis=1)[range(len(tags)), tags].sum() + tagger.steps[around[:-1], around[1:]].sum()

    got = tagger.decode(features, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            best = max(itertools.product(range(3), repeat=b - a), key=lambda tags: score(features[a:b], list(tags)))
            assert got[a:b].tolist() == list(best)
    x = features[:5]
    every = [list(tags) for tags in itertools.product(range(3), repeat=5)]
    chance = np.exp([score(x, tags) for tags in every])
    share, pairs = tagger._expected(x[None])
    assert share[0, 2, 1] == pytest.approx(chance[[tags[2] == 1 for tags in every]].sum() / chance.sum())
    counts = [sum(pair == (1, 2) for pair in zip(tags, tags[1:])) for tags in every]
    assert pairs[1, 2] == pytest.approx((chance * counts).sum() / chance.sum()) and pairs.sum() == pytest.approx(6)


def test_tagger_adds_secrets_that_no_pattern_names(spark, tmp_path):
    draw = random.Random(1)
    prose = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(60)) for _ in range(900)]
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(k, f"{text} token = \"{key(k, 32, mixed)}\" {text}" if k % 3 == 0 else text) for k, text in enumerate(prose)]
    hidden = key(5000, 32, mixed)
    rows += [(1000, f"{prose[1]} {hidden} {prose[2]}"), (1001, None), (1002, ""), (1003, f"é {prose[0]} token={key(7, 30)}")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.document_secrets(spark, folder).collect()}
    at = len(prose[1]) + 1
    assert got[1000]["spans"] == f"tagged:{at}:{at + 32}" and got[1000]["n_assign"] == 0
    for k, text in rows:
        base = plain_spans(text or "")
        assert got[k]["base_sha256"] == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in base).encode()).hexdigest()
        assert (got[k]["n_assign"], got[k]["n_access"], got[k]["n_hex"]) == tuple(sum(s[0] == kind for s in base) for kind in secrets.KINDS[:3])
        if k != 1000:
            assert "tagged" not in got[k]["spans"]


def test_texts_without_secrets(spark):
    frame = spark.createDataFrame([(1, "nothing here"), (None, None)], "doc_id long, text string")
    assert [r["secrets"] for r in secrets.find_secrets(frame).collect()] == [[], []]
    assert secrets.find_secrets(frame.limit(0)).count() == 0
