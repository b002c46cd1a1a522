"""Tables behind dashboards: hits, daily figures, pages, products and corrections.

All but the change feed look at the current version of every visit, so visits that were exported
again or delivered twice count once. A hit that isn't an object uses up its place in the list and
counts as nothing. Visits whose hits can't be read have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.bind import let
from visitflow.functions.jsoncells import as_list, as_object, json_text, value_text
from visitflow.functions.numbers import is_bigint_text
from visitflow.functions.text import clean_text, normalize_label
from visitflow.operators.flatten import parse_visit_cells
from visitflow.plans.expansion import ROW_KEYS, expanded
from visitflow.session import configure, stored

_DAY = 86_400
_VISIT_VALUES = ["visitor_id", "visit_number", "visit_start_time", "visit_date", "channel"]


def current_visits(df: DataFrame, columns: list[str]) -> DataFrame:
    """``visit_id`` and ``columns`` of the latest export of every visit.

    Winners are found on narrow keys; the wide cells are shuffled once, by visit.
    """
    configure(df.sparkSession)
    place = F.struct("exported_at", *ROW_KEYS)
    latest = df.groupBy("visit_id").agg(F.max(place).alias("latest"))
    rows = df.select("visit_id", place.alias("place"), *[c for c in columns if c != "visit_id"])
    return rows.join(latest, "visit_id").where("place = latest").drop("place", "latest").dropDuplicates(["visit_id"])


def utc_day(seconds: Column) -> Column:
    """The date in UTC of a time in seconds since 1970."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / _DAY).cast("int"))


def _whole_number(v: Column) -> Column:
    """A variant that is a whole number, written as text or number; null for anything else."""
    return let(value_text(v), lambda t: F.when(is_bigint_text(t), t.try_cast("bigint")))


def _hits(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per object in the hits of every current visit: hit_index and its fields, ``hit``."""
    parsed = parse_visit_cells(current_visits(df, [*columns, "hits"]), ["hits"])
    each = parsed.select("visit_id", *columns, F.posexplode(as_list(F.col("hits_v"))).alias("place", "element"))
    found = each.select("visit_id", *columns, (F.col("place") + 1).cast("bigint").alias("hit_index"), F.inline(F.array(F.struct(as_object(F.col("element")).alias("hit")))))
    return found.where("hit IS NOT NULL")


def hit_table(df: DataFrame) -> DataFrame:
    """One typed row per hit. ``hit_time`` is in UTC, and null for hits without a time."""
    hit = F.col("hit")
    hits = _hits(df, ["visit_start_time"]).select(
        "visit_id", "visit_start_time", "hit_index", "hit", as_object(hit["page"]).alias("page"), as_object(hit["transaction"]).alias("sale")
    )
    page, sale = F.col("page"), F.col("sale")
    since = (F.col("visit_start_time") * 1000 + _whole_number(hit["time"])).cast("decimal(18,0)") / 1000
    moment = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=since.cast("decimal(18,6)"))
    return hits.select(
        "visit_id", "hit_index", moment.alias("hit_time"), value_text(hit["type"]).alias("type"),
        value_text(page["hostname"]).alias("hostname"), value_text(page["pagePath"]).alias("page_path"),
        clean_text(value_text(page["pageTitle"])).alias("page_title"),
        value_text(sale["transactionId"]).alias("transaction_id"), _whole_number(sale["transactionRevenue"]).alias("transaction_revenue"),
    )


def _types(hits: Column) -> Column:
    """The type of each hit, null for those that aren't objects."""
    return F.coalesce(F.transform(as_list(hits), lambda h: value_text(as_object(h)["type"])), F.array().cast("array<string>"))


def daily_kpis(df: DataFrame) -> DataFrame:
    """Visits, visitors, page views, transactions and revenue per day (UTC), channel and country."""
    parsed = parse_visit_cells(current_visits(df, ["visit_start_time", "visitor_id", "channel", "revenue", "geo", "hits"]), ["geo", "hits"], as_written=False)
    visits = parsed.select(
        utc_day(F.col("visit_start_time")).alias("day"),
        normalize_label(F.col("channel")).alias("channel"), clean_text(value_text(as_object(F.col("geo_v"))["country"])).alias("country"),
        "visitor_id", F.nanvl("revenue", F.lit(None).cast("double")).alias("revenue"), F.inline(F.array(F.struct(_types(F.col("hits_v")).alias("types")))),
    )

    def hits_of(kind: str) -> Column:
        return F.sum(F.size(F.filter("types", lambda t: t == kind))).cast("bigint")

    return visits.groupBy("day", "channel", "country").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"),
        hits_of("PAGE").alias("pageviews"), hits_of("TRANSACTION").alias("transactions"), F.sum("revenue").alias("revenue"),
    )


def page_report(df: DataFrame) -> DataFrame:
    """Views, visits, entrances, exits and mean seconds until the next view, per page path."""

    def view(h: Column) -> Column:
        return let(as_object(h), lambda o: F.struct(value_text(o["type"]).alias("type"), value_text(as_object(o["page"])["pagePath"]).alias("page_path"), _whole_number(o["time"]).alias("time")))

    def placed(views: Column) -> Column:
        return F.transform(views, lambda v, i: F.struct(
            v["page_path"].alias("page_path"), (i == 0).alias("entrance"), (i == F.size(views) - 1).alias("exit"),
            (F.try_element_at(views, i + 2)["time"] - v["time"]).alias("wait"),
        ))

    parsed = parse_visit_cells(current_visits(df, ["hits"]), ["hits"])
    views = F.filter(F.transform(as_list(F.col("hits_v")), view), lambda v: v["type"] == "PAGE")
    each = parsed.select("visit_id", F.inline(let(views, placed)))
    # Once per visit and page first, so that visits are counted without a distinct.
    by_visit = each.groupBy("visit_id", "page_path").agg(
        F.count(F.lit(1)).alias("views"), F.count_if("entrance").alias("entrances"), F.count_if("exit").alias("exits"), F.sum("wait").alias("wait"), F.count("wait").alias("waits")
    )
    return by_visit.groupBy("page_path").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("visits"), F.sum("entrances").alias("entrances"), F.sum("exits").alias("exits"),
        F.try_divide(F.sum("wait"), F.sum("waits") * 1000).alias("avg_seconds"),
    )


def product_sales(df: DataFrame) -> DataFrame:
    """Visits, impressions, units sold and revenue per product, over every product of every hit."""
    products = _hits(df, []).select("visit_id", (value_text(F.col("hit")["type"]) == "TRANSACTION").alias("sale"), F.explode(as_list(F.col("hit")["product"])).alias("product"))
    product = F.col("product")
    fields = products.select("visit_id", "sale", F.inline(F.array(F.struct(as_object(product).alias("product"))))).where("product IS NOT NULL")
    each = fields.select(
        "visit_id", value_text(product["productSKU"]).alias("sku"), (json_text(product["isImpression"]) == "true").alias("impression"),
        F.when(F.col("sale"), _whole_number(product["productQuantity"])).alias("quantity"), _whole_number(product["productPrice"]).alias("price"),
    )
    by_visit = each.groupBy("visit_id", "sku").agg(
        F.count_if("impression").alias("impressions"), F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")
    )
    return by_visit.groupBy("sku").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
    )


def change_feed(df: DataFrame) -> DataFrame:
    """Every value that differs from the export before: visit_id, version (from 2), name, old_value, new_value.

    Copies of a delivered row are one version. Null and absent values are equal, and so are cells
    that say the same in JSON and as Python literals. Only visits with several versions are parsed.
    """
    places = df.select("visit_id", "exported_at", *ROW_KEYS).dropDuplicates(["visit_id", *ROW_KEYS])
    versions = places.select(
        "visit_id", *ROW_KEYS, F.row_number().over(Window.partitionBy("visit_id").orderBy("exported_at", *ROW_KEYS)).cast("bigint").alias("version"),
        F.count(F.lit(1)).over(Window.partitionBy("visit_id")).alias("versions"),
    ).where("versions > 1")
    rows = df.join(versions, ["visit_id", *ROW_KEYS]).dropDuplicates(["visit_id", "version"])
    revenue = F.nanvl("revenue", F.lit(None).cast("double"))
    plain = F.array(*[F.struct(F.lit(n).alias("name"), v.cast("string").alias("value")) for n, v in [*((c, F.col(c)) for c in _VISIT_VALUES), ("revenue", revenue)]])
    cells = expanded(rows.withColumn("plain", plain), keep=["visit_id", "version", "versions", "plain"])
    values = stored(cells.select("visit_id", "version", "versions", F.inline(F.concat("plain", "pairs"))).where("value IS NOT NULL"), "versions")
    new = values.where("version > 1").selectExpr("visit_id", "version", "name", "value AS new_value")
    old = values.where("version < versions").selectExpr("visit_id", "version + 1 AS version", "name", "value AS old_value")
    both = new.join(old, ["visit_id", "version", "name"], "full")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select("visit_id", "version", "name", "old_value", "new_value")


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table in place of what ``path`` held, so that a rerun never doubles rows, and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
