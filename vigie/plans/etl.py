"""Named ingest, cleaning and filings jobs.

Jobs that must persist a table write it under ``output`` (a folder on shared
storage); when no folder is given they take a fresh one under the session's
checkpoint folder. Tables handed in as inputs are never modified: merges work
on a copy of the store made by the job itself.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as A
from ..operators import cleaning as C
from ..operators import filings as Fi
from ..operators import ranking as W
from ..operators import relational as J
from ..operators.scoring import build_master
from ..session import fresh_work_path, written
from ..sources.landed import write_json_array
from ..sources.register_csv import parse_register_lines
from ..tables import companies, read_table, risk_scores

LOG = logging.getLogger(__name__)


def ingest_register_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parse landed CSV lines and write them as Snappy Parquet, all columns strings."""
    out = output or fresh_work_path(spark, "register_parquet")
    parsed = parse_register_lines(read_table(spark, data_dir, "register_csv"))
    parsed.write.mode("overwrite").option("compression", "snappy").parquet(out)
    return spark.read.parquet(out)


def clean_register(spark: SparkSession, data_dir: str, output: str | None = None,
                   report: dict[str, int] | None = None) -> DataFrame:
    """Clean the raw register into the companies table and write it as Parquet.

    The row count after each step is logged, and added to ``report`` if that is a dict. It is counted while the
    table is written.
    """
    raw = read_table(spark, data_dir, "register_extract")
    judged = C.judged_rows(C.filter_scope(raw), read_table(spark, data_dir, "activity_codes_raw"))
    counts = Observation("register cleaning")
    dropped = [F.count_if(F.col("_reason") == reason).alias(reason) for reason in C.REASONS[2:]]
    kept = judged.observe(counts, F.count(F.lit(1)).alias("in_scope"), *dropped).where(F.col("_reason").isNull()).select(*C.COMPANY_ORDER)
    out = output or fresh_work_path(spark, "companies")
    kept.write.mode("overwrite").parquet(out)
    left = counts.get["in_scope"]
    steps = {"raw": raw.count(), "in_scope": left}
    for reason, step in zip(C.REASONS[2:], ("active_or_recent", "dated", "complete")):
        left -= counts.get[reason]
        steps[step] = left
    LOG.info("register cleaning: %s", steps)
    if report is not None:
        report.update(steps)
    return spark.read.parquet(out)


def register_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine every raw register row that cleaning drops, with the first rule it fails.

    Written as Parquet to ``output`` (a fresh work path by default); the number per reason is logged.
    """
    judged = C.judged_rows(read_table(spark, data_dir, "register_extract"), read_table(spark, data_dir, "activity_codes_raw"))
    path = output or fresh_work_path(spark, "register-rejects")
    C.register_rejects(judged).write.mode("overwrite").parquet(path)
    rejects = spark.read.parquet(path)
    LOG.info("register rejects: %s", {r["reason"]: r["count"] for r in rejects.groupBy("reason").count().collect()})
    return rejects


def build_activity_lookup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the nomenclature export and write it as CSV with a header."""
    lookup = C.build_activity_lookup(read_table(spark, data_dir, "activity_codes_raw"))
    out = output or fresh_work_path(spark, "activity_lookup")
    lookup.write.mode("overwrite").option("header", True).csv(out)
    return lookup


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_responses", ["file_name", "fetched_at", "body"])


def extract_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.extract_filings(_responses(spark, data_dir))


def response_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files read and bodies that are not a JSON object."""
    return Fi.count_unparsed(_responses(spark, data_dir))


def filing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.filing_inventory(_responses(spark, data_dir))


def first_line_item(spark: SparkSession, data_dir: str, code: str = "BJ") -> DataFrame:
    return Fi.first_line_item(_responses(spark, data_dir), code)


def working_store(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Copy the filings store to a folder this job owns, so merges never touch the input."""
    out = path or fresh_work_path(spark, "filings_store")
    read_table(spark, data_dir, "filings_store").write.mode("overwrite").parquet(out)
    return out


def merge_into_store(spark: SparkSession, batch: DataFrame, store_path: str,
                     payload_col: str = "payload") -> dict[str, int]:
    """Append the batch's new keys to the store at ``store_path``; existing rows win."""
    store = spark.read.parquet(store_path)
    fresh = written(Fi.new_store_rows(batch, store, payload_col), "merge")
    fresh.write.mode("append").parquet(store_path)
    counts = {"rows_offered": batch.count(), "rows_inserted": fresh.count()}
    LOG.info("filings store: %s", counts)
    return counts


def append_filings(spark: SparkSession, data_dir: str, store_path: str | None = None,
                   report: dict[str, int] | None = None) -> DataFrame:
    """Merge the filings extracted from the responses into (a copy of) the store."""
    path = store_path or working_store(spark, data_dir)
    batch = Fi.extract_filings(_responses(spark, data_dir))
    counts = merge_into_store(spark, batch, path)
    if report is not None:
        report.update(counts)
    return spark.read.parquet(path)


def replay_filing_backups(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Reload every backup file into (a copy of) the store and report what was offered and skipped."""
    path = store_path or working_store(spark, data_dir)
    backups = read_table(spark, data_dir, "filing_backups")
    offers = Fi.backup_offers(backups)
    offered = offers.count()
    batch = Fi.first_offer_per_key(offers)
    counts = merge_into_store(spark, batch, path)
    stats = Fi.backup_file_stats(backups)
    return stats.select("files", "empty_files", F.lit(offered).cast("long").alias("rows_offered"),
                        F.lit(counts["rows_inserted"]).cast("long").alias("rows_inserted"))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filings_store").where(Fi.usable_payload(F.col("donnees_liasses")))


def compute_financials(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Figures per usable stored filing; rows with non-zero assets are written as CSV (to a fresh work path by default)."""
    fin = written(Fi.compute_financials(_store(spark, data_dir)), "financials")
    fin.where(F.col("total_assets") != 0).write.mode("overwrite").option("header", True).csv(output or fresh_work_path(spark, "financials-csv"))
    return fin


def financial_extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.extraction_coverage(_store(spark, data_dir))


def reconcile_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filings store against its backups and the latest responses."""
    store = read_table(spark, data_dir, "filings_store").withColumnRenamed("donnees_liasses", "payload")
    backups = Fi.first_offer_per_key(Fi.backup_offers(read_table(spark, data_dir, "filing_backups")))
    return Fi.reconcile_filings(store, Fi.extract_filings(_responses(spark, data_dir)), backups)


def sector_financial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the companies of each sector typically file."""
    return A.sector_financial_profile(Fi.compute_financials(_store(spark, data_dir)), companies(spark, data_dir))


def closure_risk_by_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the closure share moves with filed accounts, by decile."""
    return A.closure_risk_by_financials(Fi.compute_financials(_store(spark, data_dir)), companies(spark, data_dir))


def _known(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fi.known_ids(read_table(spark, data_dir, "filings_store", ["siren"]),
                        read_table(spark, data_dir, "filing_backups", ["file_name"]),
                        read_table(spark, data_dir, "id_lists", ["body"]))


def pending_filing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with no stored, backed-up, batched or processed filings yet."""
    cands = companies(spark, data_dir, ["siren"]).where(F.col("siren").isNotNull()).distinct()
    return J.exclude_known_ids(cands, _known(spark, data_dir))


def sample_filing_batch(spark: SparkSession, data_dir: str, size: int = 20000, k: int = 5000, seed: int = 42,
                        output: str | None = None) -> DataFrame:
    """The next acquisition batch: top-k by 1-year and by 3-year risk, then a seeded random fill.

    Its ids are also written as one JSON array to ``output`` (a fresh work path by default).
    """
    master = build_master(companies(spark, data_dir), risk_scores(spark, data_dir), [])
    pool = written(J.exclude_known_ids(master.select("siren", "prob_1y", "prob_3y"), _known(spark, data_dir)), "batch-pool")
    top1 = pool.orderBy(F.col("prob_1y").desc(), "siren").limit(k).select("siren", F.lit("top_1y").alias("picked_by"))
    top3 = (pool.orderBy(F.col("prob_3y").desc(), "siren").limit(k).select("siren")
            .join(top1, "siren", "left_anti").select("siren", F.lit("top_3y").alias("picked_by")))
    tops = written(top1.unionByName(top3), "batch-tops")
    rest = pool.select("siren").join(tops, "siren", "left_anti")
    rand = (rest.orderBy(W.unit_hash(F.col("siren"), seed), "siren").limit(max(0, size - tops.count()))
            .select("siren", F.lit("random").alias("picked_by")))
    batch = written(tops.unionByName(rand), "batch")
    write_json_array(batch, "siren", output or fresh_work_path(spark, "batch-ids"))
    return batch
