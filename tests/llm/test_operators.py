"""The training-data operators against brute force, round trips and small planted cases.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from vigie.llm import decontaminate, jaccard, masked_lm, pieces, quality, queries, sharding, token_counts, topk, toxicity, warc
from vigie.session import fresh_work_path

DOCS = "doc_id long, text string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_jaccard_classes_equal_all_pairs(spark):
    draw, rows = random.Random(1), [(1, None), (2, ""), (3, "one two"), (4, "One  TWO"), (5, " \n"), (6, "one two three")]
    for group in range(40):
        base = words(group, draw.choice([5, 8, 9, 12, 20, 40, 90, 300]))
        for _ in range(draw.randint(1, 8)):
            own = list(base)
            for _ in range(draw.randint(0, max(1, len(own) // 20))):
                own[draw.randrange(len(own))] = draw.choice(["new", "words", "here"])
            rows.append((len(rows) + 1, " ".join(own)))
    sets = {key: shingles(text) for key, text in rows}
    parent = {key: key for key in sets}

    def top(key):
        return key if parent[key] == key else top(parent[key])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    frame = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("a column of that name"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.jaccard_components(spark, frame).collect()}
    assert got == {key: (len(found), top(key)) for key, found in sets.items()}
    kept = jaccard.keep_one_of_each(frame)
    assert kept.columns == frame.columns and kept.count() == len({top(key) for key in sets})


def test_jaccard_links_texts_with_words_appended(spark):
    rows = []
    for pair in range(60):
        short, long = ((18, 21), (34, 41))[pair % 2]  # 14 and 17, 30 and 37 shingles
        text = [f"{word}{pair}" for word in words(pair, long)]
        rows += [(2 * pair, " ".join(text[:short])), (2 * pair + 1, " ".join(text))]
    got = jaccard.jaccard_components(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {key: key - key % 2 for key, _ in rows}


def test_a_large_family_of_near_copies_is_one_class(spark):
    base = words(7, 60)
    rows = [(k, " ".join([*base[:k % 50], f"changed{k}", *base[k % 50 + 1:]])) for k in range(1500)]
    apart = [(2000 + k, " ".join([*base[:30], *words(100 + k, 40)])) for k in range(50)]  # half the passage, then other words
    got = {r["doc_id"]: r["component_id"] for r in jaccard.jaccard_components(spark, spark.createDataFrame(rows + apart, DOCS)).collect()}
    near = {key: shingles(text) for key, text in rows[:50]}
    assert all(len(near[0] & own) * 100 >= 80 * len(near[0] | own) for own in near.values())
    assert got == {**{key: 0 for key, _ in rows}, **{key: key for key, _ in apart}}


def test_archives_hold_every_page_once(spark):
    long = "<p>" + "x" * 200
    rows = [(3, "http://a", long), (1, None, long), (2, "http://b\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "é" * 60)]
    index = warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["page_id"]: tuple(r)[1:5] for r in warc.read_archives(index).collect()}
    digest = {key: hashlib.sha256((html or "").encode()).hexdigest() for key, _, html in rows}
    size = {key: len((html or "").encode()) for key, _, html in rows}
    assert got == {key: (size[key], digest[key], "revisit" if key == 3 else "response", 1 if key == 3 else None) for key in digest}


def test_shards_are_gapless_and_stable(spark):
    rows = [(k % 500, "t" * (k % 7)) for k in range(900)] + [(None, None)] * 3
    out = sharding.shard_documents(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(out) == len(rows)
    for _, shard in out.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (out.groupby("doc_id", dropna=False)["shard"].nunique() == 1).all()
    assert set(out.loc[out["shard"] != out["grown_shard"], "grown_shard"]) == {8}


def test_top_k_equals_full_sort(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, draw.normal(0, 0.3, 10).round(2).tolist()) for k in range(300)] + [(k, [0.5] * 10) for k in range(300, 340)]
    rows = [*vectors, (400, None), (420, [float("nan")] * 10), (440, [None] * 10)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in topk.exact_top_k(frame, F.col("vec_id") % 20 == 0, 7).collect()]
    x = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 64).astype(int)
    expected = []
    for query in range(0, 340, 20):
        score = x @ x[query]
        best = [k for k in np.lexsort((np.arange(340), -score)) if k != query][:7]
        expected += [(query, place, k, score[k]) for place, k in enumerate(best, 1)]
    assert sorted(got) == sorted(expected)


def test_questions_with_other_values_are_found(spark):
    item = "A farmer has 12 apples and gives Anna 5 of them before Anna walks 3 km home with the rest."
    changed = item.replace("12", "40").replace("5", "7").replace("Anna", "Bella")
    mixed_up = item.replace("gives Anna", "gives Bella")
    other = "A farmer met somebody else on a very long road and said nothing to him all day."
    docs = [(1, f"Some text. {item} More."), (2, f"Some text. {changed} More."), (3, mixed_up), (4, other), (5, None), (6, "")]
    frame = spark.createDataFrame(docs, DOCS)
    bench = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    found = {r["doc_id"]: r["slots_changed"] > 0 for r in decontaminate.find_contamination(frame, bench).collect()}
    assert found == {1: False, 2: True}
    assert {r["doc_id"] for r in decontaminate.remove_contaminated(frame, bench).collect()} == {3, 4, 5, 6}


def held(item: str, texts: list[str]) -> list[bool]:
    """Whether each text holds the benchmark item."""
    found = {match[0] for match in decontaminate.BenchmarkIndex([item]).matches(texts)}
    return [k in found for k in range(len(texts))]


def test_different_values_of_a_question_may_become_equal():
    item = "A farmer has 12 apples and gives 5 of them to the boy who lives next door."
    assert held(item, [item.replace("12", "8").replace("5", "8")]) == [True]
    assert held(item.replace("5", "12"), [item]) == [False]


def test_every_occurrence_of_a_question_is_checked():
    item = "A farmer has 12 apples and gives Anna 5 of them before Anna walks 3 km home with the rest."
    mixed_up = item.replace("gives Anna", "gives Bella")
    start, rest = item[:item.index("before")], item[item.index("before"):]
    assert held(item, [f"{mixed_up} {item}", f"{start.replace('Anna', 'Tom')} and so on. {item}", f"{mixed_up} {mixed_up}",
                       f"{start} much later, and long {rest}"]) == [True, True, False, True]


def test_names_that_open_sentences_may_differ():
    item = "Anna buys 12 pears. Bella eats 5 of them. Anna sells 3 more to Tom. How many are left?"
    renamed = item.replace("Anna", "Carla").replace("Bella", "Dora")
    assert held(item, [renamed, renamed.replace("Carla sells", "Dora sells"), item.lower().replace("tom", "Tom")]) == [True, False, True]
    assert held("Who knows?", ["Somebody knows?", "Who knows?"]) == [False, True]


def test_short_items_match_whole_sentences_only():
    texts = ["I have 7 pears and nothing else.", "The answer is yes, of course.", "He said 42. Then he left.", "What is it? 42. Really.", "So. Yes. And no.",
             "It was\n12 km\naway", "It was 12 km away", "13 km"]
    assert held("42", texts) == [False] * 3 + [True] + [False] * 4
    assert held("Yes", texts) == [False] * 4 + [True] + [False] * 3
    assert held("12 km", texts) == [False] * 5 + [True] + [False] * 2
    assert held("11 12 13 14 15 16 17 18 19 20", ["1 2 3 4 5 6 7 8 9 10", "11 12 13 14 15 16 17 18 19 20"]) == [False, True]


def test_punctuation_does_not_tell_values_apart():
    item = "A farmer met Anna on the road to town and later gave twelve old apples to Anna."
    two = item.replace("met Anna", "met Bella").replace("to Anna", "to Clara")
    assert held(item, [item.replace("Anna", "Bella"), two]) == [True, False]


def test_long_white_space_does_not_change_token_counts(spark, monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["a  b", "one   two\n\n\nthree   ", "    ", "\t\t\tx \u3000\u3000\u3000\u3000y", "", None, "  lead"]
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    whole, spaces = (tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={}) for split in (token_counts.SPLIT, r"\s+"))
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("10000", "2")))
    assert [list(token_counts._parts(text)) for text in ("a  b", "c  ")] == [["a", " ", " b"], ["c", "  ", ""]]
    for text in filter(None, texts):
        cut = [token for k, part in enumerate(token_counts._parts(text)) for token in (spaces if k % 2 else whole).encode_ordinary(part)]
        assert cut == whole.encode_ordinary(text)
    monkeypatch.undo()
    long = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, " " * 1_000_000), (3, None)], DOCS)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(long, ranks).collect()}
    assert found[3] == 0 and found[1] == found[2] + 1  # "a" and " b" in place of one space


def test_token_totals_equal_plain_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = token_counts.count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), ranks, ["source", "lang"]).groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    got = queries.token_totals(spark, folder)
    assert {r["tokenizer"] for r in got.collect()} == {"byte_bpe_50k.tiktoken"}
    assert got.drop("tokenizer").exceptAll(plain).count() == 0 == plain.exceptAll(got.drop("tokenizer")).count()


def test_pieces_restore_texts_and_take_the_best_path():
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello world", None, "", "  two  spaces\n\nlines\t", "▁ marker 日本 😀", "a" * 300, " ".join(words(5, 400))]
    ids, bounds = model.encode(texts)
    assert model.decode(ids, bounds) == [text or "" for text in texts]
    score = dict(zip([model.spelling[a:b].tobytes() for a, b in zip([0, *model.spelled_to[:-1]], model.spelled_to)], model.scores))
    for run in [" Hello", " world", " unbelievable", " xqzzk"]:
        best = [0.0] + [-np.inf] * len(run)
        for end in range(1, len(run) + 1):
            best[end] = max(best[start] + score.get(run[start:end].encode(), -np.inf) for start in range(end))
        assert model.scores[model._segment([run])[0]].sum() == pytest.approx(best[-1])
        assert model._segment_long(run).tolist() == model._segment([run])[0].tolist()


def test_classifiers_tell_planted_texts_apart(spark):
    rows = [(k, " ".join(words(k, 60)) + (f" you {'grumf' + 'aeiou'[k % 5]} there." if k % 4 == 0 else " you said so.")) for k in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(900)] + [(1, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 4 == 0) for k in range(900, 1200)]) > 0.95 and 0 <= scores[5000] <= 1
    junk = [(k, " ".join(w + "###" for w in words(k, 50)) if k % 2 else "| ".join(words(k, 50)[:1] * 50)) for k in range(2000, 2100)]
    judged = {r["doc_id"]: r["keep"] for r in quality.score_quality(docs.union(spark.createDataFrame(junk, DOCS))).collect()}
    assert all(judged[k] for k in range(1200)) and not any(judged[k] for k in [*range(2000, 2100), 5000, 5001])


def test_token_store_adds_signed_batches_once(spark):
    schema = ("op string, source string, lang string, tokenizer string, tokens long, "
              "old_source string, old_lang string, old_tokenizer string, old_tokens long")
    store = fresh_work_path(spark, "test-store")
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None, None, None, None), ("insert", "a", None, "v1", None, None, None, None, None),
                                   ("insert", "b", "en", "v1", 7, None, None, None, None)], schema)
    second = spark.createDataFrame([("revise", "a", "en", "v2", 12, "a", "en", "v1", 10), ("delete", None, None, None, None, "b", "en", "v1", 7)], schema)
    assert [token_counts.commit_batch(spark, store, name, rows) for name, rows in (("1", first), ("2", second), ("1", first))] == [True, True, False]
    assert {tuple(r) for r in token_counts.totals(spark, store).collect()} == {("a", "en", "v2", 1, 12), ("a", None, "v1", 1, 0)}


def test_language_model_prefers_the_order_it_has_seen(spark):
    lines = ["the cat sat on the mat and the dog lay by the door . " * 100] * 300
    shuffled = "door mat the the . by sat lay and on cat the dog the " * 100
    docs = spark.createDataFrame([*enumerate(lines), (900, shuffled), (901, None)], DOCS).coalesce(1)
    got = {r["doc_id"]: r for r in masked_lm.score_documents(docs).collect()}
    assert got[0]["per_word"] > got[900]["per_word"] + 0.5 and got[901]["n_words"] == 0 and got[901]["per_word"] is None


def test_likelihood_does_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "GROUP_WORDS", 3000)
    monkeypatch.setattr(masked_lm, "CHUNK_WORDS", 500)
    rows = [(k, " ".join(words(k % 40, 20 + k % 90))) for k in range(300)] + [(7, None), (8, "  ")]
    frame = spark.createDataFrame(rows, DOCS)
    alone, spread = ({(r["doc_id"], r["n_words"]): r["log_likelihood"] for r in masked_lm.score_documents(part).collect()}
                     for part in (frame.coalesce(1), frame.repartition(8)))
    assert alone == pytest.approx(spread, abs=1e-9) and len(alone) == 302


def test_every_word_is_predicted_once_in_training():
    seen = []
    texts = [np.arange(5, dtype=np.uint16), np.zeros(0, np.uint16), np.array([9, 8, 7], np.uint16)]
    places = masked_lm.Places(texts, 99)
    for turn in range(masked_lm.ROUNDS):
        seen += places.row[places.words[places.place % masked_lm.ROUNDS == turn]].tolist()
    assert sorted(seen) == [0, 1, 2, 3, 4, 7, 8, 9]
    assert places.around(places.words)[[0, 2, 5]].tolist() == [[99, 99, 1, 2], [0, 1, 3, 4], [99, 99, 8, 7]]


def test_words_outside_the_vocabulary_keep_their_counts(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "VOCABULARY", 40)
    common = " ".join(f"w{k}" for k in range(40))
    rows = [(k, f"{common} {common} often-xy") for k in range(50)] + [(50, f"{common} {common} once-xy")]
    got = {r["doc_id"]: r["log_likelihood"] for r in masked_lm.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0] - got[50] == pytest.approx(np.log(50), abs=1e-4)
    sizes = [masked_lm.Vocabulary(np.arange(9, dtype=np.uint64), np.ones(9), np.arange(9), np.full(1 << 16, n)).n_classes for n in (1, 1e5)]
    assert sizes[0] < sizes[1]


def test_a_words_chance_within_its_class_depends_on_the_context(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "LEAST_CLASSES", 2)
    # "redxy" and "bigxy" are equally frequent and end alike, but each stands between words of its own.
    rows = [(k, " ".join(["one two redxy three four" if k % 2 else "five six bigxy seven eight"] * 40)) for k in range(600)]
    rows += [(900, "one two redxy three four"), (901, "one two bigxy three four"), (902, "five six bigxy seven eight"), (903, "five six redxy seven eight")]
    got = {r["doc_id"]: r["log_likelihood"] for r in masked_lm.score_documents(spark.createDataFrame(rows, DOCS)).where("doc_id >= 900").collect()}
    assert got[900] > got[901] + 1 and got[902] > got[903] + 1


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    labels, bench = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for out in (jaccard.jaccard_components(spark, docs), quality.score_quality(docs), toxicity.score_toxicity(docs, labels),
                decontaminate.find_contamination(docs, bench), masked_lm.score_documents(docs), sharding.shard_documents(docs),
                topk.exact_top_k(vectors, F.col("vec_id") == 0), warc.read_archives(warc.archive_pages(spark, pages))):
        assert out.count() == 0
