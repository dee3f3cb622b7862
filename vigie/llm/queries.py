"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.llm import (clusters, decontaminate, jaccard, masked_lm, pieces, quality, ranked_search, secrets, sharding, token_counts,
                       topk, toxicity, warc)
from vigie.session import fresh_work_path, written
from vigie.tables import read_table


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, normalise the archives and read each record back."""
    index = warc.archive_pages(spark, read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document by exact Jaccard similarity of word shingles."""
    return jaccard.jaccard_components(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight stable shards of the documents, with each row's slot in its shard."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), shards=8)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of a held-out fifth."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~_held_out(F.col("doc_id")))
    return toxicity.score_toxicity(documents, labels).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and the decision to keep or reject every document, learned without labels."""
    return quality.score_quality(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, also with other numbers, names or units."""
    return decontaminate.find_contamination(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                            read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for each vector whose id is divisible by 20."""
    return topk.exact_top_k(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0, 20)


def piece_encoding(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece pieces, and whether decoding gives its text back.

    The piece file defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = pieces.PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), model)


def token_totals(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a store that has seen every kind of change.

    All documents are first loaded with estimates (a token for four bytes). Batch by batch the counts then replace
    them: one half as revisions, the other as deletes and inserts. One batch is sent twice.
    The rank file defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names; its name is the version.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = fresh_work_path(spark, "token-store")
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source", "lang"])
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    counted = written(token_counts.count_tokens(documents.withColumn("size", size), ranks_file, ["doc_id", "source", "lang", "size"]), "token-counts")

    none = F.lit(None).cast("string")
    exact = [F.col("source"), F.col("lang"), F.lit(os.path.basename(ranks_file)), F.col("n_tokens")]
    estimate = [F.col("source"), F.col("lang"), F.lit("estimate"), F.floor(F.col("size") / 4)]
    nothing = [none, none, none, F.lit(0).cast("long")]

    def change(op: str, now: list[Column], before: list[Column]) -> Column:
        names = [*token_counts.GROUP, "tokens"]
        return F.struct(F.lit(op).alias("op"), *[c.alias(n) for c, n in zip(now, names)], *[c.alias(f"old_{n}") for c, n in zip(before, names)])

    def commit(batch: str, rows: DataFrame, *changes: Column) -> None:
        token_counts.commit_batch(spark, store, batch, rows.select(F.explode(F.array(*changes)).alias("c")).select("c.*"))

    commit("estimates", counted, change("insert", estimate, nothing))
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(4))
    for number in (0, 1, 1):
        commit(f"revised-{number}", counted.where(part == number), change("revise", exact, estimate))
    for number in (2, 3):
        commit(f"replaced-{number}", counted.where(part == number), change("delete", nothing, estimate), change("insert", exact, nothing))
    return token_counts.totals(spark, store)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked pseudo-likelihood of every document under a model of the whole corpus."""
    return masked_lm.score_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the vectors with 64 components, after five rounds in exact integers."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their weighted terms."""
    return ranked_search.search_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]), 20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of the patterns' finds, and the places of all.

    Places read ``kind:start:end`` and are joined by commas.
    """
    found = secrets.find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "tagged")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column | str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(by_pattern), 256).alias("base_sha256"),
                        places("secrets").alias("spans"))
