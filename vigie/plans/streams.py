"""Named streaming jobs: continuous filing ingest and continuous request scoring.

Each job keeps its sink and checkpoint under a stable folder derived from the
data folder, so running it again resumes from the checkpoint instead of
starting over. With the default ``availableNow`` trigger the job consumes what
has landed and stops, and the function returns the sink table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import prepare_for_model
from ..session import path_exists, work_path
from ..streaming import jobs as S
from ..tables import table_path
from .etl import working_store
from .models import score_request_rows, survival_bundle


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    return work_path(spark, "streams", f"{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}")


def stream_filing_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream landed response files through extraction into (a copy of) the filings store."""
    base = root or _root(spark, "filing-ingest", data_dir)
    store = f"{base}/store"
    if not path_exists(spark, store):
        working_store(spark, data_dir, store)
    folder, pattern = (source, None) if source else (data_dir, "filing_responses.parquet")
    responses = S.file_stream(spark, folder, S.RESPONSE_STREAM_SCHEMA, pattern, max_files)
    query = S.ingest_filings_stream(spark, responses, store, f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(store)


def stream_score_requests(spark: SparkSession, data_dir: str, root: str | None = None,
                          source: str | None = None, max_files: int | None = None, **params) -> DataFrame:
    """Stream scoring requests through the saved survival model; each request id is scored once."""
    bundle, _ = survival_bundle(spark, data_dir, **params)
    base = root or _root(spark, "score-requests", data_dir)
    out = f"{base}/scored"
    # The table may be one file or a folder of files; a stream takes either when its path is a pattern.
    landed = source or f"{table_path(data_dir, 'scoring_requests')[:-1]}[t]"
    requests = S.file_stream(spark, landed, S.REQUEST_STREAM_SCHEMA, max_files=max_files)
    query = S.score_requests_stream(spark, requests, lambda batch: score_request_rows(prepare_for_model(batch, bundle.spec), bundle),
                                    out, f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(out)
