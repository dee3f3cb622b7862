"""Streaming ingest over several landed files, with a restart, equals the batch merge."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vigie.plans import etl, models, streams
from vigie.tables import read_table


def test_filing_stream_restart_matches_batch(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    responses = read_table(spark, sf0001, "filing_responses")
    parts = responses.withColumn("_part", F.abs(F.hash("file_name")) % 3)
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{landing}/part{p}")
    source = str(tmp_path / "source")
    os.makedirs(source)
    root = str(tmp_path / "job")
    # first run sees two landed files, the restart sees the third as well
    for p in range(2):
        os.rename(next(f for f in _files(f"{landing}/part{p}")), f"{source}/part{p}.parquet")
    first = streams.stream_filing_ingest(spark, sf0001, root=root, source=source, max_files=1).count()
    os.rename(next(f for f in _files(f"{landing}/part2")), f"{source}/part2.parquet")
    final = streams.stream_filing_ingest(spark, sf0001, root=root, source=source, max_files=1)
    again = streams.stream_filing_ingest(spark, sf0001, root=root, source=source, max_files=1)
    batch = etl.append_filings(spark, sf0001)
    cols = ["siren", "date_cloture", "confidentialite", "donnees_liasses", "source"]
    assert first <= final.count()
    assert final.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(final.select(*cols)).count() == 0
    assert again.count() == final.count()
    assert final.groupBy("siren", "date_cloture").count().where("count > 1").count() == 0


def _files(folder):
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]


def test_older_bodies_that_land_later_add_nothing(spark, sf0001, tmp_path):
    def body(year):  # made up for the test
        return json.dumps({"bilans": [{"siren": "999999999", "dateCloture": f"{year}-12-31", "dateDepot": f"{year + 1}-05-01", "confidentiality": "Public", "typeRdd": [{"decision": "Comptes annuels"}]}]})

    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    schema = "file_name string, siren string, fetched_at timestamp, body string"
    counts = []
    for day, year in ((10, 2020), (5, 2018), (10, 2021), (12, 2022), (11, 2019)):  # each lands alone, the job restarts in between
        row = ("999999999.json", "999999999", dt.datetime(2026, 1, day), body(year))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(source)
        store = streams.stream_filing_ingest(spark, sf0001, root=root, source=source).where("siren = '999999999'")
        counts.append(sorted(r["date_cloture"].year for r in store.collect()))
    assert counts == [[2020], [2020], [2020, 2021], [2020, 2021, 2022], [2020, 2021, 2022]]


def test_requests_are_scored_once(spark, sf0001, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    requests = read_table(spark, sf0001, "scoring_requests")
    for part in range(2):
        requests.where(F.crc32(F.col("request_id").cast("string")) % 2 >= part).coalesce(1).write.mode("append").parquet(source)
        got = streams.stream_score_requests(spark, sf0001, root=root, source=source, max_files=1, rounds=5, rate=0.3)
    batch = models.score_requests(spark, sf0001, rounds=5, rate=0.3)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_requests_are_read_from_one_or_many_files(spark, sf0001, tmp_path, parts):
    folder = str(tmp_path / "tables")
    read_table(spark, sf0001, "companies").write.parquet(f"{folder}/companies.parquet")
    requests = read_table(spark, sf0001, "scoring_requests").repartition(parts)
    requests.write.parquet(f"{folder}/{'landed' if parts == 1 else 'scoring_requests.parquet'}")
    if parts == 1:
        os.rename(_files(f"{folder}/landed")[0], f"{folder}/scoring_requests.parquet")
    got = streams.stream_score_requests(spark, folder, rounds=5, rate=0.3)
    batch = models.score_requests(spark, folder, rounds=5, rate=0.3)
    assert got.count() == batch.count() > 0 and got.exceptAll(batch).count() == 0


def test_ids_follow_the_store_without_gaps(spark, sf0001):
    store = read_table(spark, sf0001, "filings_store")
    top, n = store.agg(F.max("id"), F.count("*")).first()
    merged = etl.append_filings(spark, sf0001)
    assert sorted(r["id"] for r in merged.where(F.col("id") > top).select("id").collect()) == list(range(top + 1, top + 1 + merged.count() - n))


def test_backups_are_replayed_once(spark, sf0001):
    path = etl.working_store(spark, sf0001)
    first, second = (etl.replay_filing_backups(spark, sf0001, path).first() for _ in range(2))
    backups = read_table(spark, sf0001, "filing_backups")
    assert first["files"] == backups.count() and first["rows_offered"] == second["rows_offered"]
    assert first["rows_inserted"] > 0 and second["rows_inserted"] == 0
    assert spark.read.parquet(path).count() == read_table(spark, sf0001, "filings_store").count() + first["rows_inserted"]
