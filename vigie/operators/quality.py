"""Profiling and data-quality audits of raw and cleaned tables.

Per-column statistics are computed in one scan: either one wide aggregate of
conditional counts, or an unpivot to (column, value) pairs followed by a
two-level ``groupBy`` whose first level combines on the map side, so a value
repeated in most rows never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.codes import is_blank
from ..functions.numeric import count_where, round_half_even
from .history import attach_scalars


def _stack(pairs: list[tuple[str, object]], names: tuple[str, ...]) -> str:
    """A ``stack`` expression text over (literal name, column expression) pairs."""
    parts = []
    for name, expr in pairs:
        quoted = "'" + name.replace("'", "\\'") + "'"
        parts.append(f"{quoted}, {expr}")
    return f"stack({len(pairs)}, {', '.join(parts)}) as ({', '.join(names)})"


def _q(col: str) -> str:
    return "`" + col.replace("`", "``") + "`"


def missing_report(df: DataFrame, sentinels: Sequence[str] = ()) -> DataFrame:
    """Per column: Spark type, missing count (null, blank or sentinel) and percent, worst first."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(_q(f.name))
        if isinstance(f.dataType, StringType):
            miss = is_blank(c)
            if sentinels:
                miss = miss | c.isin(list(sentinels))
        else:
            miss = c.isNull()
        aggs.append(count_where(miss).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    pairs = [(f.name, f"_m{i}") for i, f in enumerate(df.schema.fields)]
    long = wide.selectExpr("_rows", _stack(pairs, ("column_name", "missing")))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_map = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return long.select(
        "column_name", type_map[F.col("column_name")].alias("data_type"),
        F.col("missing").cast("long").alias("missing"),
        round_half_even(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2).alias("missing_pct"),
    ).orderBy(F.col("missing").desc(), "column_name")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: rows, non-null, null, percent null and exact distinct non-null values."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(_q(f.name))).alias(f"_n{i}") for i, f in enumerate(fields)])
    pairs = [(f.name, f"_n{i}") for i, f in enumerate(fields)]
    nn = counts.selectExpr("rows", _stack(pairs, ("column_name", "non_null")))
    value_pairs = [(f.name, f"cast({_q(f.name)} as string)") for f in fields]
    values = df.selectExpr(_stack(value_pairs, ("column_name", "value"))).where(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct"))
    types = {f.name: f.dataType.simpleString() for f in fields}
    type_map = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    out = nn.join(distinct, "column_name", "left")
    return out.select(
        "column_name", type_map[F.col("column_name")].alias("data_type"),
        F.col("rows").cast("long").alias("rows"), F.col("non_null").cast("long").alias("non_null"),
        (F.col("rows") - F.col("non_null")).cast("long").alias("nulls"),
        round_half_even(F.lit(100.0) * (F.col("rows") - F.col("non_null")) / F.col("rows"), 2).alias("null_pct"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"))


def check_ids(df: DataFrame, prefix: str = "0", id_col: str = "siren",
              dept_col: str = "codedepartementetablissement") -> DataFrame:
    """Ids with the prefix: count, wrong length, duplicates and the 10 most frequent departments."""
    sel = df.where(F.col(id_col).startswith(prefix))
    per_id = sel.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    head = per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("ids"),
                      F.coalesce(F.sum(F.when(F.length(id_col) != 9, F.col("_n"))), F.lit(0)).cast("long")
                      .alias("wrong_length"),
                      F.count(F.lit(1)).alias("_distinct"))
    head = head.select("ids", "wrong_length", (F.col("ids") - F.col("_distinct")).alias("duplicates"))
    top = (sel.groupBy(dept_col).agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.col("_c").desc(), F.col(dept_col)).limit(10))
    top_arr = top.agg(F.array_sort(F.collect_list(F.struct(-F.col("_c"), F.col(dept_col).alias("d"))))
                      .alias("_s"))
    top_arr = top_arr.select(F.transform("_s", lambda x: x["d"]).alias("top_departments"))
    return attach_scalars(head, top_arr)


def compare_datasets(frames: dict[str, DataFrame], id_col: str = "siren") -> DataFrame:
    """Rows, columns, distinct ids and the columns only each dataset has."""
    names = list(frames)
    out = None
    for name in names:
        df = frames[name]
        others = set()
        for other in names:
            if other != name:
                others |= set(frames[other].columns)
        only = sorted(c for c in df.columns if c not in others)
        one = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(id_col)).alias("distinct_ids"))
        one = one.select(F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns"),
                         "distinct_ids",
                         F.array(*[F.lit(c) for c in only]).cast("array<string>").alias("only_here"))
        out = one if out is None else out.unionByName(one)
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of every non-null value of ``column`` and its share of non-null rows."""
    per = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.sum("rows").alias("_total"))
    return attach_scalars(per, total).select("value", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def approx_distinct_companies(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct companies, estimated, and exact rows per (raw department, activity division).

    A theta sketch keeps the 2 ** ``log_entries`` smallest hashes of a group: up to that many companies the count
    is exact, beyond it the standard error is 0.8 %. Sketches are merged before the shuffle.
    """
    keyed = df.select(F.col("codedepartementetablissement").alias("department"),
                      F.substring(F.col("activiteprincipaleunitelegale"), 1, 2).alias("division"), "siren")
    return keyed.groupBy("department", "division").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("siren", log_entries)), F.lit(0)).cast("long").alias("companies"),
        F.count(F.lit(1)).alias("rows"))
