"""Landed JSON files (one document per file) and JSON id lists, read as tables.

Whole files are read with ``wholetext`` so a pretty-printed document stays one
row; the file name comes from the file metadata column. Missing folders give
an empty table instead of an error, so a resumed acquisition can start before
any file has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

LANDED_SCHEMA = "file_name string, body string"


def read_landed_json(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """(file_name, body) for every file matching ``pattern`` in ``folder``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LANDED_SCHEMA)
    raw = spark.read.option("wholetext", True).option("pathGlobFilter", pattern).text(folder)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))


def read_lookup_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A code table from CSV with a header. The schema names the columns by position, and keeps codes such as ``01`` as text."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_json_array(df: DataFrame, column: str, path: str) -> None:
    """Write one column as a single JSON array text file (for bounded batches such as id lists)."""
    df.agg(F.to_json(F.array_sort(F.collect_list(column))).alias("value")).coalesce(1) \
        .write.mode("overwrite").text(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, predicate: str | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A relational table over JDBC; ``predicate`` is pushed to the database, reads split on a numeric key."""
    props = dict(properties or {})
    source = f"(SELECT * FROM {table} WHERE {predicate}) AS t" if predicate else table
    if partition_column and lower is not None and upper is not None:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, source, properties=props)
