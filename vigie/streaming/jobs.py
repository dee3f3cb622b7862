"""Structured Streaming versions of filing ingest and request scoring.

Both jobs use ``foreachBatch`` with an idempotent write: every micro-batch is
anti-joined against what the sink already holds before it appends. If the job
stops after a batch was written but before its offsets were committed, the
replayed batch inserts nothing, so a restart from the checkpoint never writes a
key twice. The sink table itself is the deduplication state, so no unbounded
streaming state is kept, and late rows are never dropped by a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import filings as Fi
from ..session import path_exists

RESPONSE_STREAM_SCHEMA = "file_name string, siren string, fetched_at timestamp, body string"
REQUEST_STREAM_SCHEMA = ("request_id bigint, received_at timestamp, age_estime double, tranche_effectif_num int, "
                         "code_departement string, code_ape string, categorie_juridique string, is_ess int")


def file_stream(spark: SparkSession, folder: str, schema: str, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (those matching ``pattern``) as a stream, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def without_late(batch: DataFrame, seen_path: str) -> DataFrame:
    """The bodies of a micro-batch but those fetched before one that was already processed for the same file."""
    session = batch.sparkSession
    if not path_exists(session, seen_path):
        return batch
    files = batch.select("file_name").distinct()
    latest = session.read.parquet(seen_path).join(files, "file_name", "left_semi").groupBy("file_name").agg(F.max("fetched_at").alias("_latest"))
    return batch.join(latest, "file_name", "left").where(F.col("_latest").isNull() | (F.col("fetched_at") >= F.col("_latest"))).drop("_latest")


def ingest_filings_stream(spark: SparkSession, responses: DataFrame, store_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Extract filings from each micro-batch of responses and append the keys not yet stored.

    The time of each file's latest body is kept beside the checkpoint, so an older body that lands later adds nothing,
    also after a restart. It is noted after the filings: a batch that runs twice meets its own notes, which let bodies
    of the same time pass, and finds its keys stored.
    """
    seen_path = f"{checkpoint}-seen"

    def handle(batch: DataFrame, epoch: int) -> None:
        store = batch.sparkSession.read.parquet(store_path)
        Fi.new_store_rows(Fi.extract_filings(without_late(batch, seen_path)), store).write.mode("append").parquet(store_path)
        batch.groupBy("file_name").agg(F.max("fetched_at").alias("fetched_at")).write.mode("append").parquet(seen_path)

    return _run(responses, handle, checkpoint, available_now)


def score_requests_stream(spark: SparkSession, requests: DataFrame, score: Callable[[DataFrame], DataFrame], output: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each micro-batch of requests, skipping request ids already scored."""
    def handle(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if path_exists(session, output):
            batch = batch.join(session.read.parquet(output).select("request_id"), "request_id", "left_anti")
        score(batch).write.mode("append").parquet(output)

    return _run(requests, handle, checkpoint, available_now)
