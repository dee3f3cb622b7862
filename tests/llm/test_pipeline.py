"""The corpus pipeline from raw documents to pieces."""

from __future__ import annotations

import corpus_pipeline
from vigie.llm import decontaminate, jaccard, quality


def test_pipeline_keeps_good_distinct_unleaked_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf0001)
    kept = docs.join(encoded.select("doc_id"), "doc_id")
    assert 0 < kept.count() == encoded.count() < docs.count()
    good = quality.keep_good(docs)
    assert kept.select("doc_id").exceptAll(good.select("doc_id")).count() == 0
    assert jaccard.keep_one_of_each(kept).count() == kept.count()
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert decontaminate.find_contamination(kept, benchmark).count() == 0
