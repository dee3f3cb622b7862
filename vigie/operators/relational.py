"""Keys, deduplication, unions and set differences.

One-row-per-key picks are written as a ``groupBy`` with ``min`` over a struct
of sort keys rather than a ``row_number`` window: the aggregate combines on the
map side, so a key holding a third of all rows is reduced to one row per task
before the shuffle instead of landing whole in a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import normalize_code


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     tie_break_all: bool = True) -> DataFrame:
    """Keep, per key, the row that sorts first on ``order`` (ascending; negate for descending).

    With ``tie_break_all`` every column follows the order columns as a final
    tie-breaker, so the pick never depends on row order or partitioning. Callers
    whose order is already unique per key turn it off, so wide columns (JSON
    payloads) are not carried twice through the shuffle.
    """
    cols = df.columns
    rest = [F.col(c) for c in cols if c not in keys] if tie_break_all else []
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [c.alias(f"_r{i}") for i, c in enumerate(rest)]
    fields.append(F.struct(*[F.col(c) for c in cols]).alias("_row"))
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_m"))
    return picked.select(*[F.col(f"_m._row.{c}").alias(c) for c in cols])


def dedup_companies(companies: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per siren: closed first, latest closure, oldest, smallest name, then all columns in table order.

    ``columns`` names those wanted beside siren; all by default. Rows are compared column by column, so nothing after
    the last wanted one can change its value: it is neither read nor shuffled. Each column travels once.
    """
    epoch = F.lit("1970-01-01").cast("date")
    # what the smallest row is found by, and how each column is read back from it
    order = {
        "closed": ([-F.col("closed")], lambda c: -c),
        "closed_on": ([F.col("closed_on").isNull().cast("int"), -F.datediff("closed_on", epoch)], lambda _, days: F.date_add(epoch, -days)),
        "age": ([-F.col("age")], lambda a: -a),
    }
    kept = [c for c in companies.columns if c != "siren"]
    ranked = [c for c in (*order, "name") if c in kept] + [c for c in kept if c not in order and c != "name"]
    wanted = [c for c in kept if columns is None or c in columns]
    ranked = ranked[:max((ranked.index(c) + 1 for c in wanted), default=0)]
    fields, back = [], {}
    for c in ranked:
        keys, restore = order.get(c, ([F.col(c)], lambda v: v))
        names = [f"_{len(fields) + i}" for i in range(len(keys))]
        fields += [key.alias(name) for key, name in zip(keys, names)]
        back[c] = restore(*[F.col(f"_m.{name}") for name in names]).cast(companies.schema[c].dataType)
    if not fields:
        return companies.select("siren").distinct()
    best = companies.groupBy("siren").agg(F.min(F.struct(*fields)).alias("_m"))
    return best.select("siren", *[back[c].alias(c) for c in wanted]).select(*[c for c in companies.columns if c == "siren" or c in wanted])


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key in ``order``, with their rank from 1.

    Each task keeps at most ``n`` rows of a key before the shuffle, so a very frequent key stays small. The order
    has to be unique within a key.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, place).where(F.col(rank) <= n)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per siren, the score with the latest ``scored_at`` among non-null ``mu`` (ties: smallest mu)."""
    usable = scores.where(F.col("mu").isNotNull()).select("siren", "mu", "sigma", "scored_at")
    order = [-F.unix_micros(F.col("scored_at")), F.col("mu"), F.col("sigma")]
    return pick_one_per_key(usable, ["siren"], order, tie_break_all=False)


def scored_companies(companies: DataFrame, scores: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated companies that have a usable score, with its ``mu`` and ``sigma`` and the wanted ``columns``.

    Both inputs are aggregated on ``siren``; the join reuses that partitioning
    and adds no exchange of its own.
    """
    return dedup_companies(companies, columns).join(latest_scores(scores).drop("scored_at"), "siren", "inner")


def union_populations(*frames: DataFrame) -> DataFrame:
    """Stack extracts by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_options(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null combinations of ``cols``, as report filters offer them."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond).select(*cols).distinct()


def exclude_known_ids(candidates: DataFrame, known: DataFrame, key: str = "siren") -> DataFrame:
    """Candidates whose key is not in ``known`` (a left anti join)."""
    return candidates.join(known.select(key).distinct(), key, "left_anti")


def pad_siren(col: Column) -> Column:
    """A company id as 9 characters: trimmed, '.0' dropped, left-padded with zeros."""
    return normalize_code(col, 9)
