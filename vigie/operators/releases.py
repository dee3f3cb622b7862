"""A register's history: dated versions of every company, kept up by merging one release at a time.

Each merge is one folder of the store, named by the release's date. It holds the versions that this release
ended and all that are still open, so a merge reads the open versions of the one before it and nothing older.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

#: What makes a new version of a company when it changes.
TRACKED = ["department", "activity_code", "headcount_band", "closed"]
VERSION = ["siren", *TRACKED, "valid_from", "valid_to"]


def _merge_dates(spark: SparkSession, store: str) -> list[dt.date]:
    """The dates of the releases in the store, one for each merge, in order."""
    if not path_exists(spark, store):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [status.getPath().getName() for status in found]
    return sorted(dt.date.fromisoformat(name.removeprefix("release=")) for name in names if name.startswith("release="))


def next_versions(current: DataFrame, release: DataFrame, released_on: dt.date) -> DataFrame:
    """The open versions after a release, and those that it ends.

    A company that the release shows unchanged keeps its version. One that changed or is missing ends on the
    date of the release; new, changed and returning companies start a version there.
    """
    day = F.lit(released_on)
    old = current.select("siren", F.struct(*TRACKED).alias("was"), "valid_from")
    new = release.where("siren IS NOT NULL").select("siren", F.struct(*TRACKED).alias("now"))
    both = old.join(new, "siren", "full_outer")
    same = F.col("was").eqNullSafe(F.col("now"))
    none = F.lit(None).cast("date")
    kept = F.when(F.col("was").isNotNull(), F.struct(F.col("was").alias("state"), "valid_from", F.when(~same, day).alias("valid_to")))
    begun = F.when(F.col("now").isNotNull() & ~same, F.struct(F.col("now").alias("state"), day.alias("valid_from"), none.alias("valid_to")))
    return (both.select("siren", F.explode(F.array_compact(F.array(kept, begun))).alias("v"))
            .select("siren", "v.state.*", "v.valid_from", "v.valid_to"))


def merge_release(release: DataFrame, store: str, released_on: dt.date) -> None:
    """Merge a release, with one row per siren, into the history at ``store``.

    Releases are merged in the order of their dates. Merging the latest one again replaces its own merge, so a
    repeated delivery changes nothing and a corrected one counts in full. Rows without siren are left out.
    """
    spark = release.sparkSession
    dates = _merge_dates(spark, store)
    if dates and released_on < dates[-1]:
        raise ValueError(f"a release of {dates[-1]} is merged already; {released_on} comes too late")
    earlier = [day for day in dates if day < released_on]
    if earlier:
        current = spark.read.parquet(f"{store}/release={earlier[-1]}").where("valid_to IS NULL")
    else:
        current = release.select("siren", *TRACKED, F.lit(released_on).alias("valid_from")).limit(0)
    next_versions(current, release, released_on).write.mode("overwrite").parquet(f"{store}/release={released_on}")


def company_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every version in the history: those that ended, and those that the latest release shows."""
    latest = _merge_dates(spark, store)[-1]
    merged = spark.read.parquet(store)
    return merged.where(F.col("valid_to").isNotNull() | (F.col("release") == F.lit(latest))).select(*VERSION)


def register_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The companies as the register showed them on a day."""
    return versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))) \
        .select("siren", *TRACKED)
