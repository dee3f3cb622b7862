"""From raw documents to training pieces: good, civil, distinct and unleaked texts, encoded.

Every stage takes (spark, docs, data_dir) and works on all that the one before it kept; its
result is written and read again before the next. All but the last keep the columns of the
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigie.llm import decontaminate, jaccard, pieces, quality, toxicity
from vigie.session import fresh_work_path
from vigie.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return jaccard.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts with the piece file in the folder that TOKENIZER_DIR names."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's table."""
    folder = fresh_work_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
