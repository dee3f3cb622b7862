"""Laws of the acquisition work list, the sampled batch and the approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigie.operators import filings as Fi
from vigie.operators.quality import approx_distinct_companies
from vigie.plans import etl
from vigie.tables import read_table


def _known(spark, sf):
    return Fi.known_ids(read_table(spark, sf, "filings_store"), read_table(spark, sf, "filing_backups"),
                        read_table(spark, sf, "id_lists"))


def test_pending_ids_are_disjoint_from_known(spark, sf001):
    pending = etl.pending_filing_ids(spark, sf001)
    known = _known(spark, sf001)
    assert pending.join(known, "siren").count() == 0
    assert pending.count() == pending.distinct().count()
    assert known.where(F.length("siren") < 9).count() == 0


def test_sample_batch_laws(spark, sf001, tmp_path):
    out = str(tmp_path / "batch")
    batch = etl.sample_filing_batch(spark, sf001, size=600, k=100, seed=7, output=out).persist()
    again = etl.sample_filing_batch(spark, sf001, size=600, k=100, seed=7)
    assert batch.count() == batch.select("siren").distinct().count() == 600
    assert batch.join(_known(spark, sf001), "siren").count() == 0
    assert batch.where(F.col("picked_by") == "top_1y").count() == 100
    assert batch.exceptAll(again).count() == 0
    text = spark.read.text(out).collect()[0].value
    assert text.startswith('["') and text.count(",") == 599


def test_approx_distinct_within_tolerance(spark, sf001):
    raw = read_table(spark, sf001, "register_extract")
    approx = approx_distinct_companies(raw)
    exact = raw.groupBy(F.col("codedepartementetablissement").alias("department"),
                        F.substring("activiteprincipaleunitelegale", 1, 2).alias("division")).agg(
        F.count_distinct("siren").alias("exact"), F.count(F.lit(1)).alias("n"))
    both = approx.join(exact, ["department", "division"])
    assert both.count() == exact.count() == approx.count()
    bad = both.where(F.when(F.col("exact") > 1000, F.abs(F.col("companies") - F.col("exact")) > 0.05 * F.col("exact"))
                     .otherwise(F.abs(F.col("companies") - F.col("exact")) > 2)).count()
    assert bad == 0
    assert both.where(F.col("rows") != F.col("n")).count() == 0
