"""What visitors do across visits: returning, buying, and which channel brought them.

All tables look at the current version of every visit. Visitors are known by ``visitor_id``, exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.jsoncells import as_list, as_object, value_text
from visitflow.functions.text import normalize_label
from visitflow.operators.flatten import parse_visit_cells
from visitflow.plans.dashboards import current_visits, utc_day

#: Shop actions on the way to a purchase, in order, with the code that exports give them.
FUNNEL = {"viewed": "2", "carted": "3", "checked_out": "5", "purchased": "6"}
DIRECT = "direct"


def visitor_retention(df: DataFrame) -> DataFrame:
    """Per week of a first visit and later week: visitors who came back, and their share of that first week's visitors.

    Weeks begin on Monday, in UTC. The visits of one visitor are reduced to one row per week before
    anything is compared, so visitors with very many visits cost no more than others.
    """
    week = F.date_trunc("week", utc_day(F.col("visit_start_time"))).cast("date")
    weeks = current_visits(df, ["visitor_id", "visit_start_time"]).select("visitor_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("visitor_id"))
    later = (F.date_diff("week", "first_week") / 7).cast("bigint")
    counts = weeks.withColumn("first_week", first).groupBy("first_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # One row per pair of weeks is left here.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_week"))
    return counts.select("first_week", "weeks_later", "visitors", (F.col("visitors") / everyone).alias("share"))


def _steps(actions: Column) -> Column:
    """How many steps of the funnel a list of actions passes in order, whatever lies between."""
    codes = F.array(*[F.lit(code) for code in FUNNEL.values()])
    return F.aggregate(actions, F.lit(0), lambda done, action: F.when(action == F.get(codes, done), done + 1).otherwise(done))


def shopping_funnel(df: DataFrame) -> DataFrame:
    """Per channel: visits, and how many of them view a product, put one in the cart, check out and buy, in this order."""
    parsed = parse_visit_cells(current_visits(df, ["channel", "hits"]), ["hits"], as_written=False)
    actions = F.transform(as_list(F.col("hits_v")), lambda hit: value_text(as_object(as_object(hit)["eCommerceAction"])["action_type"]))
    visits = parsed.select(normalize_label(F.col("channel")).alias("channel"), F.inline(F.array(F.struct(_steps(actions).alias("steps")))))
    return visits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(F.col("steps") >= step).alias(name) for step, name in enumerate(FUNNEL, 1)]
    )


def credit_sales(df: DataFrame) -> DataFrame:
    """Every visit with revenue, and the visit whose channel last brought its visitor.

    That is the visitor's last visit, up to the sale itself, whose channel is known and not direct.
    Without one, the sale is credited to itself. Visits are ordered within each day first; then only
    each day's last such visit is carried forward, so no task holds all visits of a busy visitor.
    """
    visits = current_visits(df, ["visitor_id", "visit_start_time", "channel", "revenue"]).select(
        "visit_id", "visitor_id", "visit_start_time", utc_day(F.col("visit_start_time")).alias("day"),
        normalize_label(F.col("channel")).alias("channel"), F.nanvl("revenue", F.lit(None).cast("double")).alias("revenue"),
    )
    brought = F.when(~F.col("channel").isin("", DIRECT), F.struct("visit_start_time", "visit_id", "channel"))
    so_far = Window.partitionBy("visitor_id", "day").orderBy("visit_start_time", "visit_id").rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("visitor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sales = visits.withColumn("today", F.last(brought, ignorenulls=True).over(so_far)).where("revenue > 0")
    days = visits.groupBy("visitor_id", "day").agg(F.max(brought).alias("latest")).select(
        "visitor_id", "day", F.last("latest", ignorenulls=True).over(days_before).alias("earlier")
    )
    credit = F.coalesce("today", "earlier", F.struct("visit_start_time", "visit_id", "channel"))
    return sales.join(days, ["visitor_id", "day"]).withColumn("credit", credit).select(
        "visit_id", "visitor_id", "channel", "revenue", F.col("credit.visit_id").alias("credited_visit_id"), F.col("credit.channel").alias("credited_channel")
    )
