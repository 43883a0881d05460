"""Operational business jobs rebuilt on the shared tables: registrations, app economics, inventory
positions, referral pairs, facility plans, progressive tax, time-expanded shipment edges and product
page attributes.

Where a job needs an input the tables do not carry, the input is derived from them by a stated rule
(each function's docstring says which), so the work still grows with the tables.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import load


# --- net registrations -----------------------------------------------------------------------------

def compute_net_registrations(events: DataFrame, inactive_days: int = 30) -> DataFrame:
    """Daily sign-ups minus account deletions, cumulative, on one date spine.

    An account signs up on the day of its first ``signup`` event. The event table records no deletions, so an account counts as
    deleted ``inactive_days`` after its last event when that day falls inside the table's time range.
    """
    ev = events.select("user_id", "event_type", F.to_date("ts").alias("day"))
    first = ev.where((F.col("event_type") == "signup") & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("day").alias("day"))
    signups = first.groupBy("day").agg(F.count(F.lit(1)).alias("signups"))
    bounds = ev.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    spark = events.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "day date, signups bigint, deletions bigint, cum_signups bigint, "
                                         "cum_deletions bigint, net_registrations bigint")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    last = ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("day").alias("last"))
    deletions = (last.select(F.date_add("last", inactive_days).alias("day"))
                 .where(F.col("day") <= hi).groupBy("day").agg(F.count(F.lit(1)).alias("deletions")))
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    daily = (spine.join(signups, "day", "left").join(deletions, "day", "left")
             .select("day", F.coalesce("signups", F.lit(0)).alias("signups"),
                     F.coalesce("deletions", F.lit(0)).alias("deletions")))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return daily.select("day", "signups", "deletions",
                        F.sum("signups").over(w).alias("cum_signups"), F.sum("deletions").over(w).alias("cum_deletions"),
                        (F.sum("signups").over(w) - F.sum("deletions").over(w)).alias("net_registrations"))


def net_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative sign-ups minus cumulative deletions per day on a shared date spine."""
    return compute_net_registrations(load(spark, base, "events"))


# --- app economics ---------------------------------------------------------------------------------

def compute_app_economics(sessions: DataFrame, emails: DataFrame, cost_per_send: float = 0.05) -> DataFrame:
    """Per month, country and network: installs, revenue, spend and mean payout per install.

    Installs and revenue are the app rows of the web analytics table (sessions, transaction revenue);
    the country is the app market's last path segment and the network the lower-cased campaign id
    ('organic' when missing). Spend is the campaign's sends in the month times ``cost_per_send``, shared
    among its countries by their installs (equally if there are none), so that it adds up to the campaign's
    spend. Spend of a month without app rows has a null country.
    """
    app = sessions.where(F.col("dataset") == "analytics_app")
    network = F.coalesce(F.nullif(F.lower(F.trim("ga_campaigns")), F.lit("(not set)")), F.lit("organic"))
    month = F.date_trunc("month", "event_date").cast("date")
    inst = (app.groupBy(month.alias("month"),
                        F.lower(F.element_at(F.split("app_market", "/"), -1)).alias("country"),
                        network.alias("network"))
            .agg(F.sum("ga_sessions").alias("installs"), F.sum("ga_transactions_revenue").alias("revenue")))
    spend = (emails.groupBy(F.date_trunc("month", "email_created").cast("date").alias("month"),
                            F.lower(F.trim("email_id")).alias("network"))
             .agg((F.count(F.lit(1)) * F.lit(cost_per_send)).alias("spend")))
    same = Window.partitionBy("month", "network")
    part = F.coalesce(F.try_divide("installs", F.sum("installs").over(same)), 1 / F.count(F.lit(1)).over(same))
    out = inst.withColumn("part", part).join(spend, ["month", "network"], "full")
    return out.select("month", "country", "network", F.coalesce("installs", F.lit(0)).cast("bigint").alias("installs"), "revenue",
                      F.coalesce(F.col("spend") * F.coalesce("part", F.lit(1.0)), F.lit(0.0)).alias("spend"),
                      F.when(F.col("installs") > 0, F.col("revenue") / F.col("installs")).alias("payout_per_install"))


def app_economics(spark: SparkSession, base: str) -> DataFrame:
    """Installs per month, country and network with spend, revenue and mean payout per install."""
    return compute_app_economics(load(spark, base, "web_sessions"), load(spark, base, "emails"))


# --- inventory position ----------------------------------------------------------------------------

def compute_inventory_position(lineitem: DataFrame, supplier: DataFrame, slow_site: int = 0) -> DataFrame:
    """Stock per site, item and day rolled forward from settled movements.

    A line is a movement of ``l_quantity`` of part ``l_partkey`` at the supplier's nation (the site) on
    its ship date: returned lines (flag R) are receipts that add stock and settle one day later, all
    others are orders that subtract and settle two days later; site ``slow_site`` always takes two days.
    One row per (site, item, settlement day) with the day's change and the running position.
    """
    lines = lineitem.join(supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("site")),
                          "l_suppkey")
    receipt = F.col("l_returnflag") == "R"
    lag = F.when(F.col("site") == slow_site, 2).when(receipt, 1).otherwise(2)
    signed = F.when(receipt, F.col("l_quantity")).otherwise(-F.col("l_quantity"))
    moves = lines.select("site", F.col("l_partkey").alias("item"),
                         F.date_add(F.to_date("l_shipdate"), lag).alias("day"), signed.alias("q"))
    daily = moves.groupBy("site", "item", "day").agg(F.sum("q").alias("change"))
    w = Window.partitionBy("site", "item").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("position", F.sum("change").over(w))


def inventory_position(spark: SparkSession, base: str) -> DataFrame:
    """Stock per site, item and day from orders and receipts with settlement lags."""
    return compute_inventory_position(load(spark, base, "lineitem"), load(spark, base, "supplier"))


# --- referral pairs --------------------------------------------------------------------------------

# Part types treated as specialist services.
SPECIALIST_TYPES = ["LARGE", "PROMO"]


def compute_referral_pairs(orders: DataFrame, lineitem: DataFrame, part: DataFrame, months: int = 2,
                           specialist=SPECIALIST_TYPES) -> DataFrame:
    """Members (customers) with a non-specialist charge under 1 followed by a specialist charge over 1
    within ``months`` months. A charge is a line's extended price in thousands; a line is specialist
    when its part type is listed.

    Per member, lines are ordered by date and each specialist line looks back to the latest earlier
    cheap non-specialist line with a window, so no pair of lines is ever formed.
    """
    lines = (lineitem.select("l_orderkey", "l_partkey", (F.col("l_extendedprice") / 1000).alias("charge"))
             .join(orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("member"),
                                 F.to_date("o_orderdate").alias("day")), "l_orderkey")
             .join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type"), "l_partkey"))
    spec = F.col("p_type").isin(specialist)
    x = lines.withColumn("cheap_day", F.when(~spec & (F.col("charge") < 1), F.col("day")))
    w = Window.partitionBy("member").orderBy("day", F.col("cheap_day").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("last_cheap", F.last("cheap_day", ignorenulls=True).over(w))
    hits = x.where(spec & (F.col("charge") > 1) & F.col("last_cheap").isNotNull()
                   & (F.col("day") <= F.add_months("last_cheap", months)))
    return hits.groupBy("member").agg(F.min("last_cheap").alias("first_cheap_day"),
                                      F.min("day").alias("first_specialist_day"),
                                      F.count(F.lit(1)).alias("specialist_lines"))


def referral_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Members whose cheap general charge is followed by a specialist charge within two months."""
    return compute_referral_pairs(load(spark, base, "orders"), load(spark, base, "lineitem"), load(spark, base, "part"))


# --- facility plans --------------------------------------------------------------------------------

def compute_facility_costs(orders: DataFrame, customer: DataFrame, nation: DataFrame, supplier: DataFrame,
                           capacity_per_supplier: int = 100, fixed_per_supplier: float = 1000.0) -> DataFrame:
    """Fixed plus travel cost of every non-empty set of open regional centres.

    Demand is the order count per customer nation; a centre sits in each region, its fixed cost and
    capacity grow with the region's suppliers, and the distance from a nation to a centre is one plus
    the difference of region keys. Each nation goes to its nearest open centre (ties to the smaller
    region); a plan is flagged when a centre gets more demand than its capacity. Plans are the subsets
    of the region list, a set bounded by the region table, and are attached as a literal array.
    """
    demand = (orders.join(customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey"), "o_custkey")
              .groupBy("c_nationkey").agg(F.count(F.lit(1)).alias("demand"))
              .join(nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey"), "c_nationkey"))
    centres = (supplier.join(nation.select(F.col("n_nationkey").alias("s_nationkey"), "n_regionkey"), "s_nationkey")
               .groupBy("n_regionkey").agg(F.count(F.lit(1)).alias("suppliers")).collect())
    if len(centres) > 16:
        raise ValueError("too many candidate centres to enumerate every plan")
    info = {r["n_regionkey"]: r["suppliers"] for r in centres}
    regions = sorted(info)
    plans = [list(c) for k in range(1, len(regions) + 1) for c in itertools.combinations(regions, k)]
    arr = F.array(*[F.struct(F.lit(i).alias("plan"), F.array(*[F.lit(r) for r in p]).alias("open"))
                    for i, p in enumerate(plans)])
    x = demand.withColumn("p", F.explode(arr)).select("*", "p.plan", "p.open")
    nearest = F.array_min(F.transform("open", lambda r: F.struct((F.abs(F.col("n_regionkey") - r) + 1).alias("d"),
                                                                  r.alias("centre"))))
    x = x.withColumn("nc", nearest)
    load_per = x.groupBy("plan", "open", F.col("nc.centre").alias("centre")).agg(
        F.sum(F.col("demand") * F.col("nc.d")).alias("travel"), F.sum("demand").alias("load"))
    cap = F.create_map(*[v for r in regions for v in (F.lit(r), F.lit(info[r] * capacity_per_supplier))])
    fixed = F.aggregate("open", F.lit(0.0), lambda acc, r: acc + cap[r] / capacity_per_supplier * fixed_per_supplier)
    return (load_per.groupBy("plan", "open").agg(F.sum("travel").alias("travel_cost"),
                                                 F.max((F.col("load") > cap[F.col("centre")]).cast("int")).alias("breach"))
            .select("plan", F.col("open").alias("open_regions"), fixed.alias("fixed_cost"), "travel_cost",
                    (fixed + F.col("travel_cost")).alias("total_cost"), (F.col("breach") == 1).alias("capacity_breach")))


def facility_costs(spark: SparkSession, base: str) -> DataFrame:
    """Cost of each candidate set of open regional centres, nations sent to the nearest open centre."""
    return compute_facility_costs(load(spark, base, "orders"), load(spark, base, "customer"),
                                  load(spark, base, "nation"), load(spark, base, "supplier"))


# --- progressive tax -------------------------------------------------------------------------------

# Tax bands: (lower bound, rate); each band runs to the next band's lower bound.
TAX_BANDS = [(0.0, 0.0), (2000.0, 0.1), (5000.0, 0.2), (8000.0, 0.3)]


def progressive_tax(amount: Column, bands=TAX_BANDS) -> Column:
    """Marginal-rate tax: each band's rate applies to the part of the amount inside the band."""
    lows = [b[0] for b in bands]
    highs = lows[1:] + [None]
    arr = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).cast("double").alias("hi"), F.lit(r).alias("rate"))
                    for (lo, r), hi in zip(bands, highs)])
    return F.aggregate(arr, F.lit(0.0), lambda acc, b: acc + F.greatest(
        F.lit(0.0), F.least(amount, F.coalesce(b["hi"], amount)) - b["lo"]) * b["rate"])


def progressive_tax_job(spark: SparkSession, base: str) -> DataFrame:
    """Tax per customer account balance under the marginal band table."""
    c = load(spark, base, "customer")
    return c.select("c_custkey", "c_acctbal", progressive_tax(F.col("c_acctbal")).alias("tax"))


PROGRESSIVE_TAX_SQL = """
SELECT c_custkey, c_acctbal,
       greatest(0, least(c_acctbal, 5000) - 2000) * 0.1 + greatest(0, least(c_acctbal, 8000) - 5000) * 0.2
       + greatest(0, c_acctbal - 8000) * 0.3 + greatest(0, least(c_acctbal, 2000) - 0) * 0.0 AS tax
FROM customer
"""


# --- time-expanded shipment edges ------------------------------------------------------------------

def compute_time_expanded_edges(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                                supplier: DataFrame) -> DataFrame:
    """Weekly schedule of shipments as time-expanded edges: count of lines from (weekday, supplier
    nation) to (next weekday with wrap, customer nation). Weekday 0 is Monday."""
    x = (lineitem.select("l_orderkey", "l_suppkey", "l_shipdate")
         .join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey")
         .join(customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("destination")), "o_custkey")
         .join(supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("origin")), "l_suppkey"))
    day = F.weekday("l_shipdate")
    return (x.groupBy(day.alias("day"), "origin", F.pmod(day + 1, F.lit(7)).alias("next_day"), "destination")
            .agg(F.count(F.lit(1)).alias("flights")))


def time_expanded_edges(spark: SparkSession, base: str) -> DataFrame:
    """Shipments from (day, origin) to (next day with wrap, destination) in the weekly schedule."""
    return compute_time_expanded_edges(load(spark, base, "lineitem"), load(spark, base, "orders"),
                                       load(spark, base, "customer"), load(spark, base, "supplier"))


TIME_EXPANDED_EDGES_SQL = """
SELECT CAST(isodow(l.l_shipdate) - 1 AS INTEGER) AS day, s.s_nationkey AS origin,
       CAST(isodow(l.l_shipdate) % 7 AS INTEGER) AS next_day, c.c_nationkey AS destination, count(*) AS flights
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
JOIN supplier s ON s.s_suppkey = l.l_suppkey
GROUP BY 1, 2, 3, 4
"""


# --- product page attributes -----------------------------------------------------------------------

def unescape(col: Column) -> Column:
    out = col
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return F.trim(F.regexp_replace(out, r"\s+", " "))


def compute_listing_attributes(pages: DataFrame) -> DataFrame:
    """Title, heading, price and label/value specifications of each stored page, normalised.

    Specifications come from table rows (th/td) and definition lists (dt/dd): a label counts only with the
    value right after it, so header rows give none. Labels are lower-cased and trimmed; of equal labels the
    first counts. Price is the first currency amount on the page, as a number.
    """
    html = F.col("html")

    def strip(c: Column) -> Column:
        return unescape(F.regexp_replace(c, "<[^>]+>", " "))

    pair = F.lit(r"(?s)<(?:th|dt)\b[^>]*>((?:(?!<(?:th|dt|td|dd)\b).)*?)</(?:th|dt)>\s*<(?:td|dd)\b[^>]*>(.*?)</(?:td|dd)>")
    spec_keys = F.transform(F.regexp_extract_all(html, pair, 1), lambda s: F.lower(strip(s)))
    spec_vals = F.transform(F.regexp_extract_all(html, pair, 2), lambda s: strip(s))
    amount = r"[0-9](?:[0-9.,]*[0-9])?"
    price_txt = F.regexp_extract(F.regexp_extract(html, rf"[$€£]\s*{amount}|{amount}\s*(?:[$€£]|EUR\b|USD\b)", 0), amount, 0)
    price = F.expr("try_cast(regexp_replace(regexp_replace(price_txt, '[.,](?=[0-9]{3}(?:[^0-9]|$))', ''), ',', '.') AS double)")
    return (pages.select("page_id", "url", html,
                         F.lower(F.regexp_extract(html, r"<html[^>]*\blang=\"([^\"]+)\"", 1)).alias("lang"),
                         strip(F.regexp_extract(html, r"(?s)<title[^>]*>(.*?)</title>", 1)).alias("title"),
                         strip(F.regexp_extract(html, r"(?s)<h1[^>]*>(.*?)</h1>", 1)).alias("heading"),
                         price_txt.alias("price_txt"), spec_keys.alias("k"), spec_vals.alias("v"),
                         F.size(F.regexp_extract_all(html, F.lit(r"<p[ >]"), 0)).alias("paragraphs"),
                         F.size(F.regexp_extract_all(html, F.lit(r"<a\s"), 0)).alias("links"))
            .select("page_id", F.lower(F.parse_url("url", F.lit("HOST"))).alias("host"), "lang", "title", "heading",
                    price.alias("price"), F.map_from_arrays(F.array_distinct("k"),
                                                            F.transform(F.array_distinct("k"),
                                                                        lambda key: F.element_at("v", F.array_position("k", key).cast("int"))))
                    .alias("specifications"), "paragraphs", "links"))


def listing_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Title, heading, price and specifications from the stored product pages."""
    return compute_listing_attributes(load(spark, base, "pages"))
