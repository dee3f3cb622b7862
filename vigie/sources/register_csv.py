"""Landed register CSV text to an all-string table.

Lines arrive as (file_name, line_no, line). Parsing uses Spark's own CSV parser
through ``from_csv`` on each line, so quoting (';' inside quotes, '""' as a
quote) follows the CSV rules without any Python per row. Each file's header,
the line with the smallest ``line_no``, maps field positions to column names,
so files with a different column order still land in the right columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_blank
from ..session import fresh_work_path

REGISTER_CSV_COLUMNS = [
    "siren", "denominationunitelegale", "datecreationunitelegale", "datedebutunitelegale",
    "datecreationetablissement", "datefermetureetablissement", "datefermetureunitelegale",
    "etatadministratifetablissement", "etatadministratifunitelegale", "trancheeffectifsunitelegale",
    "categoriejuridiqueunitelegale", "activiteprincipaleunitelegale", "economiesocialesolidaireunitelegale",
    "codepostaletablissement", "codecommuneetablissement", "codedepartementetablissement",
    "coderegionetablissement", "geolocetablissement",
]

CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _fields(line, width: int):
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, {**CSV_OPTIONS, "maxColumns": str(max(width, 20480))})
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def parse_register_lines(lines: DataFrame, columns: Sequence[str] = REGISTER_CSV_COLUMNS) -> DataFrame:
    """One all-string row per non-blank, non-header line; missing fields are ''.

    One aggregate writes each file's header line to a work table of its own for
    this run, so files landed later are seen by the next run. Lines are split into as many
    fields as the widest header has. Spark broadcasts the header table when it
    is small; otherwise the shuffled join relies on adaptive skew splitting.
    """
    spark = lines.sparkSession
    path = fresh_work_path(spark, "register-headers")
    (lines.groupBy("file_name").agg(F.min("line_no").alias("_hdr_no"), F.min_by("line", "line_no").alias("_header"))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    width = stored.agg(F.max(F.size(F.split("_header", CSV_OPTIONS["sep"])))).first()[0] or 1
    names = F.transform(_fields(F.regexp_replace(F.col("_header"), "^\ufeff", ""), width), lambda x: F.trim(x))
    side = stored.select(F.col("file_name").alias("_hf"), "_hdr_no", names.alias("_names"))
    body = lines.join(side, lines["file_name"] == F.col("_hf"))
    body = body.where((F.col("line_no") != F.col("_hdr_no")) & ~is_blank(F.col("line")))
    parsed = body.withColumn("_f", _fields(F.col("line"), width))
    out = [F.col("file_name"), F.col("line_no")]
    for c in columns:
        pos = F.array_position(F.col("_names"), F.lit(c))
        val = F.when(pos > 0, F.element_at(F.col("_f"), pos.cast("int")))
        out.append(F.coalesce(val, F.lit("")).alias(c))
    return parsed.select(*out)


def read_register_csv(spark, path: str, sep: str = ";") -> DataFrame:
    """Landed register CSV files read directly: header per file, all strings, missing = ''.

    Spark's CSV reader drops each file's header line, pads short rows and
    truncates long ones in PERMISSIVE mode; header names lose a byte-order mark
    and surrounding spaces.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("mode", "PERMISSIVE").option("inferSchema", False).csv(path))
    clean = {c: c.replace("﻿", "").strip() for c in raw.columns}
    out = raw.withColumnsRenamed(clean)
    return out.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in out.columns])
