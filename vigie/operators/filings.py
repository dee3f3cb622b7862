"""Filed accounts: response documents, the filings store, backups and financial figures.

Response bodies are parsed with explicit schemas. Sub-documents whose exact
JSON must survive (payloads) are declared as strings, which Spark's JSON reader
fills with the raw text of the value. Payload figures are read through
``map<string,variant>`` so numbers and strings keep their JSON type, which the
truthiness rules need (number 0 is empty, the string "0" is not).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import iso_date
from ..session import written
from .history import attach_scalars
from .relational import pad_siren, pick_one_per_key

# Words that mark a filed document as annual accounts (matched in lower case).
ACCOUNT_KEYWORDS = ["bilan", "comptes annuels", "liasse", "comptes de l'exercice", "clôture"]

# Line-item codes tried in order for each figure; the first non-empty one wins.
ASSET_CODES = ["AT", "210", "BJ", "DL", "BP", "232"]
REVENUE_CODES = ["EE", "218", "0G", "010", "FL"]
NET_RESULT_CODES = ["DI", "310", "HN", "120"]

SOURCE_STRUCT = "STRUCT"
SOURCE_DOCUMENT = "PDF_DOCUMENT"
DEFAULT_CONFIDENTIALITY = "Public"

RESPONSE_SCHEMA = "bilansSaisis array<string>, bilans array<string>, actes array<string>"
STRUCT_ENTRY_SCHEMA = "siren string, dateCloture string, confidentiality string, bilanSaisi string"
DOCUMENT_ENTRY_SCHEMA = ("siren string, dateCloture string, dateDepot string, confidentiality string, "
                         "libelle string, typeRdd array<struct<decision: string>>")
BACKUP_ENTRY_SCHEMA = "siren string, date_cloture string, confidentialite string, liasses string, source string"

STORE_COLUMNS = ["id", "siren", "date_cloture", "confidentialite", "donnees_liasses", "created_at", "source"]



def latest_bodies(responses: DataFrame) -> DataFrame:
    """Per file, the body with the latest ``fetched_at`` (ties: greatest body text)."""
    best = responses.groupBy("file_name").agg(F.max(F.struct("fetched_at", "body")).alias("_m"))
    return best.select("file_name", F.col("_m.fetched_at").alias("fetched_at"), F.col("_m.body").alias("body"))


def parse_responses(bodies: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed response) and ``is_object``; non-object bodies get a null doc."""
    keys = F.json_object_keys(F.col("body"))
    parsed = F.from_json(F.col("body"), RESPONSE_SCHEMA)
    is_object = keys.isNotNull() & F.ltrim(F.col("body")).startswith("{")
    return bodies.withColumns({"is_object": is_object, "doc": F.when(is_object, parsed)})


def structured_candidates(parsed: DataFrame) -> DataFrame:
    rows = parsed.where(F.col("is_object")).select(
        "file_name", F.posexplode(F.coalesce(F.col("doc.bilansSaisis"), F.array())).alias("_pos", "_raw"))
    e = F.from_json(F.col("_raw"), STRUCT_ENTRY_SCHEMA)
    keys = F.json_object_keys(F.col("_raw"))
    has_payload = F.array_contains(keys, "bilanSaisi")
    has_conf = F.array_contains(keys, "confidentiality")
    rows = rows.withColumn("_e", e).where(F.col("_e").isNotNull())
    return rows.select(
        "file_name", F.col("_e.siren").alias("siren"), iso_date(F.col("_e.dateCloture")).alias("date_cloture"),
        F.when(has_conf, F.col("_e.confidentiality")).otherwise(F.lit(DEFAULT_CONFIDENTIALITY)).alias("confidentialite"),
        F.when(has_payload, F.coalesce(F.col("_e.bilanSaisi"), F.lit("null"))).otherwise(F.col("_raw")).alias("payload"),
        F.lit(SOURCE_STRUCT).alias("source"), F.lit(0).alias("_src"), (-F.col("_pos")).alias("_order"))


def document_candidates(parsed: DataFrame, keywords: Sequence[str] = ACCOUNT_KEYWORDS) -> DataFrame:
    docs = F.concat(F.coalesce(F.col("doc.bilans"), F.array()), F.coalesce(F.col("doc.actes"), F.array()))
    rows = parsed.where(F.col("is_object")).select("file_name", F.posexplode(docs).alias("_pos", "_raw"))
    rows = rows.withColumn("_e", F.from_json(F.col("_raw"), DOCUMENT_ENTRY_SCHEMA)).where(F.col("_e").isNotNull())
    label = F.lower(F.coalesce(F.col("_e.libelle"), F.lit("")))
    decisions = F.lower(F.array_join(F.transform(F.coalesce(F.col("_e.typeRdd"), F.array()),
                                                 lambda r: F.coalesce(r["decision"], F.lit(""))), " "))
    match = F.lit(False)
    for k in keywords:
        match = match | label.contains(k) | decisions.contains(k)
    keys = F.json_object_keys(F.col("_raw"))
    date_text = F.coalesce(F.when(F.col("_e.dateCloture") != "", F.col("_e.dateCloture")), F.col("_e.dateDepot"))
    return rows.where(match).select(
        "file_name", F.col("_e.siren").alias("siren"), iso_date(date_text).alias("date_cloture"),
        F.when(F.array_contains(keys, "confidentiality"), F.col("_e.confidentiality"))
        .otherwise(F.lit(DEFAULT_CONFIDENTIALITY)).alias("confidentialite"),
        F.col("_raw").alias("payload"), F.lit(SOURCE_DOCUMENT).alias("source"), F.lit(1).alias("_src"),
        F.col("_pos").alias("_order"))


def extract_filings(responses: DataFrame) -> DataFrame:
    """One resolved filing per (siren, closing date): structured beats document,
    the last structured entry wins, the first document wins."""
    parsed = parse_responses(latest_bodies(responses))
    cands = structured_candidates(parsed).unionByName(document_candidates(parsed))
    cands = cands.where(F.col("siren").isNotNull() & F.col("date_cloture").isNotNull())
    # (source, signed position, file) is unique within a key, so no full-row tie-break is needed
    best = pick_one_per_key(cands, ["siren", "date_cloture"], [F.col("_src"), F.col("_order"), F.col("file_name")],
                            tie_break_all=False)
    return best.select("siren", "date_cloture", "confidentialite", "payload", "source")


def count_unparsed(responses: DataFrame) -> DataFrame:
    """Bodies (latest per file) that are not a JSON object."""
    parsed = parse_responses(latest_bodies(responses))
    return parsed.agg(F.count(F.lit(1)).alias("files"),
                      F.count_if(~F.col("is_object")).alias("unparsed_bodies"))


def filing_inventory(responses: DataFrame) -> DataFrame:
    parsed = parse_responses(latest_bodies(responses)).where(F.col("is_object"))
    dates = F.transform(F.coalesce(F.col("doc.bilansSaisis"), F.array()),
                        lambda e: F.get_json_object(e, "$.dateCloture"))
    years = F.transform(F.filter(dates, lambda d: d.isNotNull()), lambda d: F.substring(d, 1, 4))
    return parsed.select(
        F.regexp_replace(F.col("file_name"), r"\.json$", "").alias("siren"),
        F.size(F.coalesce(F.col("doc.bilans"), F.array())).cast("int").alias("pdf_filings"),
        F.size(F.coalesce(F.col("doc.bilansSaisis"), F.array())).cast("int").alias("structured_filings"),
        years.alias("years"))


FIRST_ITEM_SCHEMA = ("bilansSaisis array<struct<bilanSaisi: struct<bilan: struct<detail: struct<"
                     "pages: array<struct<liasses: array<struct<code: string, m1: string>>>>>>>>>")


def first_line_item(responses: DataFrame, code: str = "BJ") -> DataFrame:
    """``m1`` of the first matching line on the first page of the first structured filing."""
    bodies = parse_responses(latest_bodies(responses))
    doc = F.when(F.col("is_object"), F.from_json(F.col("body"), FIRST_ITEM_SCHEMA))
    first = F.try_element_at(doc["bilansSaisis"], F.lit(1))
    page = F.try_element_at(first["bilanSaisi"]["bilan"]["detail"]["pages"], F.lit(1))
    hit = F.try_element_at(F.filter(page["liasses"], lambda l: l["code"] == F.lit(code)), F.lit(1))
    m1 = F.trim(hit["m1"])
    value = F.when(m1.rlike(r"^[+-]?\d+$"), m1.try_cast("bigint"))
    return bodies.select(F.regexp_replace(F.col("file_name"), r"\.json$", "").alias("siren"), value.alias("value"))


# ---- filings store payloads -------------------------------------------------------------------

def usable_payload(col: Column) -> Column:
    """Payloads worth parsing: not SQL null, not '{}' and not 'null' (pushed into the scan)."""
    return col.isNotNull() & ~col.isin("{}", "null")


def _truthy(v: Column) -> Column:
    """JSON truthiness of a variant: null, '', 0, false, {} and [] are empty."""
    t = F.schema_of_variant(v)
    as_str = F.try_variant_get(v, "$", "string")
    as_num = F.try_variant_get(v, "$", "double")
    return (F.when(v.isNull() | (t == "VOID"), False)
            .when(t == "STRING", as_str != "")
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(t.startswith("OBJECT") | t.startswith("ARRAY"), ~F.to_json(v).isin("{}", "[]"))
            .otherwise(F.coalesce(as_num != 0, F.lit(True))))


ITEM_SCHEMA = "array<struct<liasses: array<struct<code: string, m1: variant, m3: variant>>>>"


def payload_items(payload: Column) -> tuple[Column, Column, Column]:
    """(parsed top-level map, flattened line items, nested flag) of a stored payload."""
    top = F.coalesce(F.from_json(payload, "map<string,variant>"),
                     F.create_map().cast("map<string,variant>"))
    whole = F.try_element_at(top, F.lit("bilanSaisi"))
    inner = F.try_element_at(top, F.lit("bilan"))
    pages = F.coalesce(F.try_variant_get(whole, "$.bilan.detail.pages", ITEM_SCHEMA),
                       F.when(whole.isNull(), F.try_variant_get(inner, "$.detail.pages", ITEM_SCHEMA)))
    nested = F.map_contains_key(top, F.lit("bilanSaisi")) | F.map_contains_key(top, F.lit("bilan"))
    lines = F.flatten(F.transform(F.coalesce(pages, F.array()),
                                  lambda p: F.coalesce(p["liasses"], F.array())))
    items = F.transform(lines, lambda l: F.struct(
        l["code"].alias("code"), F.when(_truthy(l["m1"]), l["m1"]).otherwise(l["m3"]).alias("val")))
    items = F.filter(items, lambda i: (i["code"].isNotNull() & (i["code"] != "")) & i["val"].isNotNull()
                     & ~F.coalesce(F.is_variant_null(i["val"]), F.lit(False)))
    return top, items, nested


def _lookup(top: Column, items: Column, use_items: Column, code: str) -> Column:
    last = F.try_element_at(F.filter(items, lambda i: i["code"] == F.lit(code)), F.lit(-1))["val"]
    return F.when(use_items, last).otherwise(F.try_element_at(top, F.lit(code)))


def _figure(top: Column, items: Column, use_items: Column, codes: Sequence[str]) -> Column:
    """First truthy value among ``codes`` as a number; 0 when none; null for non-numeric text."""
    expr = None
    for code in codes:
        v = _lookup(top, items, use_items, code)
        num = F.try_variant_get(v, "$", "double")
        expr = F.when(_truthy(v), num) if expr is None else expr.when(_truthy(v), num)
    return expr.otherwise(F.lit(0.0))


def financial_figures(store: DataFrame) -> DataFrame:
    """Raw (signed) assets, revenue and net result of usable stored filings, with payload flags."""
    return payload_figures(store.where(usable_payload(F.col("donnees_liasses"))))


def payload_figures(rows: DataFrame) -> DataFrame:
    """The figures of every row; a payload that holds none gives zeros."""
    top, items, nested = payload_items(F.col("donnees_liasses"))
    rows = rows.select("id", "siren", "date_cloture", top.alias("_top"), items.alias("_items"),
                       nested.alias("nested"))
    use_items = F.col("nested") & (F.size(F.col("_items")) > 0)
    return rows.select(
        "id", "siren", "date_cloture",
        _figure(F.col("_top"), F.col("_items"), use_items, ASSET_CODES).alias("assets_raw"),
        _figure(F.col("_top"), F.col("_items"), use_items, REVENUE_CODES).alias("revenue_raw"),
        _figure(F.col("_top"), F.col("_items"), use_items, NET_RESULT_CODES).alias("net_result"),
        (F.size(F.col("_top")) == 0).alias("empty"), "nested")


def compute_financials(store: DataFrame) -> DataFrame:
    """Absolute assets and revenue, net result, profitability and asset intensity per filing."""
    fig = financial_figures(store)
    assets = F.abs(F.col("assets_raw"))
    revenue = F.abs(F.col("revenue_raw"))
    den = F.when(revenue == 0, F.lit(1.0)).otherwise(revenue)
    return fig.select("id", "siren", "date_cloture", assets.alias("total_assets"), revenue.alias("revenue"),
                      "net_result", (F.col("net_result") / den).alias("profitability"),
                      (assets / den).alias("asset_intensity"))


def extraction_coverage(store: DataFrame) -> DataFrame:
    fig = financial_figures(store)
    n = F.count(F.lit(1))
    return fig.agg(
        n.alias("filings"),
        F.when(n > 0, F.lit(100.0) * F.count_if(F.col("assets_raw") > 0) / n).alias("pct_assets"),
        F.when(n > 0, F.lit(100.0) * F.count_if(F.col("revenue_raw") > 0) / n).alias("pct_revenue"),
        F.count_if(F.col("assets_raw") > 0).alias("exploitable"),
        F.count_if(F.col("empty")).alias("empty_payloads"),
        F.count_if(F.col("nested")).alias("nested_payloads"))


def reconcile_filings(store: DataFrame, responses: DataFrame, backups: DataFrame) -> DataFrame:
    """Which filings the store lacks, holds without figures, or holds with other figures than another source.

    Each source has siren, date_cloture and payload. A filing is 'missing' from the store; 'empty' there while
    another source has figures; 'different' from the figures of another source; or 'ok'. Where a source repeats a
    filing, one of its payloads with the largest figures speaks for it. Rows without siren or date are left out.
    """
    names = ["store", "responses", "backups"]
    rows = reduce(DataFrame.unionByName, [
        source.select(F.lit(k).alias("id"), "siren", "date_cloture", F.col("payload").alias("donnees_liasses"))
        for k, source in enumerate((store, responses, backups))]).where("siren IS NOT NULL AND date_cloture IS NOT NULL")
    figures = payload_figures(rows).select("id", "siren", "date_cloture", F.struct(
        F.abs("assets_raw").alias("assets"), F.abs("revenue_raw").alias("revenue"), "net_result").alias("figures"))
    per = figures.groupBy("siren", "date_cloture").agg(*[F.max(F.when(F.col("id") == k, F.col("figures"))).alias(name) for k, name in enumerate(names)])

    def readable(name: str) -> Column:
        return reduce(Column.__or__, [F.coalesce(F.col(f"{name}.{f}") != 0, F.lit(False)) for f in ("assets", "revenue", "net_result")])

    others = names[1:]
    elsewhere = reduce(Column.__or__, [readable(name) for name in others])
    differs = reduce(Column.__or__, [readable(name) & ~F.col(name).eqNullSafe(F.col("store")) for name in others])
    status = (F.when(F.col("store").isNull(), "missing").when(~readable("store") & elsewhere, "empty")
              .when(readable("store") & differs, "different").otherwise("ok"))
    return per.select("siren", "date_cloture", *[F.col(name).isNotNull().alias(f"in_{name}") for name in names], status.alias("status"))


# ---- idempotent store merges ------------------------------------------------------------------

def new_store_rows(batch: DataFrame, store: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Batch rows whose (siren, date_cloture) is not yet stored, with the run time and ids that follow the store's largest."""
    fresh = batch.join(store.select("siren", "date_cloture"), ["siren", "date_cloture"], "left_anti")
    # the partition goes into the upper bits of this number, the place in it into the lower 33
    number = F.monotonically_increasing_id()
    fresh = written(fresh.select("siren", "date_cloture", "confidentialite", F.col(payload_col).alias("donnees_liasses"),
                                 F.current_timestamp().alias("created_at"), "source", F.shiftright(number, 33).alias("_part"),
                                 number.bitwiseAND((1 << 33) - 1).alias("_at")), "new-filings")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = fresh.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    top = store.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    placed = attach_scalars(fresh.join(F.broadcast(parts), "_part"), top)
    return placed.withColumn("id", F.col("_max_id") + F.col("_before") + F.col("_at") + 1).select(*STORE_COLUMNS)


def backup_offers(backups: DataFrame) -> DataFrame:
    """Elements of backup files as offered rows, in file and element order."""
    arr = F.from_json(F.col("body"), "array<string>")
    rows = backups.select("file_name", arr.alias("_arr"))
    rows = rows.select("file_name", F.posexplode(F.coalesce(F.col("_arr"), F.array())).alias("_pos", "_raw"))
    e = F.from_json(F.col("_raw"), BACKUP_ENTRY_SCHEMA)
    rows = rows.withColumn("_e", e)
    return rows.select(
        "file_name", "_pos", F.col("_e.siren").alias("siren"),
        iso_date(F.col("_e.date_cloture")).alias("date_cloture"),
        F.col("_e.confidentialite").alias("confidentialite"), F.col("_e.liasses").alias("payload"),
        F.col("_e.source").alias("source")).where(F.col("siren").isNotNull() & F.col("date_cloture").isNotNull())


def first_offer_per_key(offers: DataFrame) -> DataFrame:
    best = pick_one_per_key(offers, ["siren", "date_cloture"], [F.col("file_name"), F.col("_pos")],
                            tie_break_all=False)
    return best.select("siren", "date_cloture", "confidentialite", "payload", "source")


def backup_file_stats(backups: DataFrame) -> DataFrame:
    arr = F.from_json(F.col("body"), "array<string>")
    return backups.agg(F.count(F.lit(1)).alias("files"),
                       F.count_if(F.coalesce(F.size(arr) == 0, F.lit(False))).alias("empty_files"))


# ---- known ids for acquisition ------------------------------------------------------------------

def id_list_ids(id_lists: DataFrame) -> DataFrame:
    """Every id of the JSON-array bodies, trimmed, '.0' dropped, padded to 9; nulls and blanks skipped."""
    arr = F.from_json(F.col("body"), "array<string>")
    rows = id_lists.select(F.explode(F.coalesce(arr, F.array())).alias("_v"))
    v = F.trim(F.col("_v"))
    return rows.where(v.isNotNull() & (v != "")).select(pad_siren(v).alias("siren"))


def known_ids(store: DataFrame, backups: DataFrame, id_lists: DataFrame) -> DataFrame:
    ids = store.select("siren").unionByName(
        backups.select(F.regexp_replace(F.col("file_name"), r"\.json$", "").alias("siren"))).unionByName(
        id_list_ids(id_lists))
    return ids.where(F.col("siren").isNotNull()).distinct()
