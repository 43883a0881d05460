"""Car-hire booking jobs: the current bookings table, headline counts, per-booking values, weekly series
and e-mail campaign attribution.

The booking export holds several versions of a booking; every job reads a booking at its latest
version (greatest ``updated_at``) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import latest_version, quarantine
from quarry.session import fresh_path
from quarry.sources.sinks import read_current, upsert_snapshot, write_quarantine
from quarry.sources.tables import load

COMMISSIONS = ["booking_supplier_commission", "additional_travel_insurance_commission",
               "additional_deductible_insurance_commission"]
PRICES = ["booking_price", "additional_travel_insurance_price", "additional_deductible_insurance_price"]

LATEST_BOOKINGS_SQL = """latest AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1)"""


def latest_bookings(bookings: DataFrame) -> DataFrame:
    return latest_version(bookings, "booking_id", "updated_at")


def null_safe_sum(cols: list[str]):
    """Sum where a null term counts as 0, but the sum is null when every term is null."""
    total = F.coalesce(F.col(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return F.when(F.coalesce(*[F.col(c) for c in cols]).isNull(), F.lit(None)).otherwise(total)


# --- headline counts -------------------------------------------------------------------------------

def compute_booking_kpis(bookings: DataFrame) -> DataFrame:
    latest = latest_bookings(bookings)
    # one row per booking after the version step, so plain counts are distinct counts
    return latest.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count(F.when(F.col("booking_is_cancelled") == F.lit(False), 1)).alias("total_departures"),
        F.count_distinct(F.trim("customer_id")).alias("total_customers"))


def booking_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Bookings, departures (not cancelled) and distinct customers, one row."""
    return compute_booking_kpis(load(spark, base, "bookings"))


BOOKING_KPIS_SQL = f"""
WITH {LATEST_BOOKINGS_SQL}
SELECT count(DISTINCT booking_id) AS total_bookings,
       count(DISTINCT CASE WHEN booking_is_cancelled = false THEN booking_id END) AS total_departures,
       count(DISTINCT trim(customer_id)) AS total_customers
FROM latest
"""


# --- per-booking values ----------------------------------------------------------------------------

def compute_booking_values(bookings: DataFrame) -> DataFrame:
    latest = latest_bookings(bookings)
    days = (F.datediff(F.to_date("booking_dest_date"), F.to_date("booking_dep_date")) + 1).cast("int")
    return latest.select(
        "booking_id",
        days.alias("rental_days"),
        F.when(days >= 1, F.col("booking_price").cast("double") / days).alias("average_price_per_day"),
        null_safe_sum(PRICES).cast("decimal(14,2)").alias("total_transaction_value"),
        null_safe_sum(COMMISSIONS).cast("decimal(14,2)").alias("net_revenue"))


def booking_values(spark: SparkSession, base: str) -> DataFrame:
    """Per booking: price per rental day, total transaction value and net revenue."""
    return compute_booking_values(load(spark, base, "bookings"))


BOOKING_VALUES_SQL = f"""
WITH {LATEST_BOOKINGS_SQL}
SELECT booking_id,
       CAST(date_diff('day', CAST(booking_dep_date AS DATE), CAST(booking_dest_date AS DATE)) + 1 AS INTEGER) AS rental_days,
       CASE WHEN date_diff('day', CAST(booking_dep_date AS DATE), CAST(booking_dest_date AS DATE)) + 1 >= 1
            THEN CAST(booking_price AS DOUBLE) / (date_diff('day', CAST(booking_dep_date AS DATE), CAST(booking_dest_date AS DATE)) + 1)
       END AS average_price_per_day,
       CASE WHEN coalesce(booking_price, additional_travel_insurance_price, additional_deductible_insurance_price) IS NULL THEN NULL
            ELSE CAST(coalesce(booking_price, 0) + coalesce(additional_travel_insurance_price, 0)
                      + coalesce(additional_deductible_insurance_price, 0) AS DECIMAL(14,2)) END AS total_transaction_value,
       CASE WHEN coalesce(booking_supplier_commission, additional_travel_insurance_commission,
                          additional_deductible_insurance_commission) IS NULL THEN NULL
            ELSE CAST(coalesce(booking_supplier_commission, 0) + coalesce(additional_travel_insurance_commission, 0)
                      + coalesce(additional_deductible_insurance_commission, 0) AS DECIMAL(14,2)) END AS net_revenue
FROM latest
"""


# --- weekly series ---------------------------------------------------------------------------------

def week_ending_monday(ts_col):
    """The first Monday on or after the date (weeks run Tuesday to Monday, labelled by their end)."""
    return F.next_day(F.date_sub(F.to_date(ts_col), 1), "Mon")


def compute_weekly_bookings(bookings: DataFrame) -> DataFrame:
    latest = latest_bookings(bookings)
    net = (F.coalesce(F.col(COMMISSIONS[0]), F.lit(0)) + F.coalesce(F.col(COMMISSIONS[1]), F.lit(0))
           + F.coalesce(F.col(COMMISSIONS[2]), F.lit(0)))
    weekly = (latest.withColumn("week_end", week_ending_monday("booking_creation"))
              .groupBy("week_end")
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.count(F.when(F.col("booking_is_cancelled") == F.lit(True), 1)).alias("cancelled"),
                   F.sum(net).alias("net_revenue")))
    # The calendar spine has one row per week between the first and last week: tiny, built from two numbers.
    spine = (weekly.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")))
    return (spine.join(weekly, "week_end", "left")
            .select("week_end",
                    F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                    F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
                    F.coalesce("net_revenue", F.lit(0)).cast("decimal(18,2)").alias("net_revenue")))


def weekly_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Bookings created and net revenue per week ending Monday, empty weeks as zero."""
    return compute_weekly_bookings(load(spark, base, "bookings"))


WEEKLY_BOOKINGS_SQL = f"""
WITH {LATEST_BOOKINGS_SQL},
w AS (SELECT CAST(booking_creation AS DATE) + CAST((8 - isodow(CAST(booking_creation AS DATE))) % 7 AS INTEGER) AS week_end,
             booking_is_cancelled,
             coalesce(booking_supplier_commission, 0) + coalesce(additional_travel_insurance_commission, 0)
             + coalesce(additional_deductible_insurance_commission, 0) AS net
      FROM latest),
agg AS (SELECT week_end, count(*) AS bookings, count(CASE WHEN booking_is_cancelled THEN 1 END) AS cancelled,
               sum(net) AS net_revenue FROM w GROUP BY week_end),
spine AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM agg)
SELECT s.week_end, CAST(coalesce(a.bookings, 0) AS BIGINT) AS bookings, CAST(coalesce(a.cancelled, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(a.net_revenue, 0) AS DECIMAL(18,2)) AS net_revenue
FROM spine s LEFT JOIN agg a USING (week_end)
"""


# --- current bookings table ------------------------------------------------------------------------

def booking_rules():
    return [
        ("return_before_pickup", F.col("booking_dest_date") < F.col("booking_dep_date")),
        ("negative_price", F.col("booking_price") < 0),
        ("cancelled_flag_missing", F.col("booking_is_cancelled").isNull()),
    ]


def prepare_current_bookings(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows at their latest version with a trimmed customer id, and the quarantined rows."""
    valid, bad = quarantine(export, booking_rules())
    latest = latest_bookings(valid.dropDuplicates(["booking_id", "updated_at"]))
    return latest.withColumn("customer_id", F.trim("customer_id")), bad.dropDuplicates()


def merge_by_version(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    return latest_bookings(old.unionByName(new))


def load_current_bookings(spark: SparkSession, export: DataFrame, target: str) -> DataFrame:
    """Upsert one export into the current-bookings table at ``target``; returns the new current table.

    Quarantined rows of the load go to ``<target>_quarantine`` (replaced when the same export is loaded again).
    """
    rows, bad = prepare_current_bookings(export)
    write_quarantine(bad, target)
    return upsert_snapshot(spark, target, rows, merge_by_version)


def booking_current_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the booking export (declared schema) into a fresh current-bookings table and return it."""
    export = load(spark, base, "bookings", declared=True)
    target = fresh_path(spark, "bookings_current")
    load_current_bookings(spark, export, target)
    return read_current(spark, target)


BOOKING_CURRENT_LOAD_SQL = """
WITH valid AS (
  SELECT DISTINCT * FROM bookings
  WHERE NOT (booking_dest_date < booking_dep_date) AND booking_price >= 0 AND booking_is_cancelled IS NOT NULL),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1)
SELECT booking_id, trim(customer_id) AS customer_id, booking_is_cancelled, booking_creation, booking_dep_date,
       booking_dest_date, booking_price, additional_travel_insurance_price, additional_deductible_insurance_price,
       booking_supplier_commission, additional_travel_insurance_commission, additional_deductible_insurance_commission,
       updated_at
FROM latest
"""


# --- campaign attribution --------------------------------------------------------------------------

def compute_campaign_attribution(emails: DataFrame, bookings: DataFrame, sessions: DataFrame,
                                 lo_days: int = 0, hi_days: int = 6) -> DataFrame:
    """Per campaign: attributed bookings, sends, opens, clicks and the campaign's web traffic.

    Every fact is aggregated on its own before the final join, so no sum is inflated by fan-out. The
    attribution join is an equi-join on (customer, booking day): each open or click day is expanded to
    the 7 days it can credit, which also splits a customer with very many bookings across many keys.
    """
    e = emails.withColumn("customer", F.trim("customer_id"))
    # one row per (campaign, recipient) first, so the counts need no distinct aggregates
    recipients = e.groupBy("email_id", "customer").agg(
        F.max("email_created").alias("created"),
        F.max(F.col("email_open").isNotNull().cast("int")).alias("opened"),
        F.max(F.col("email_click").isNotNull().cast("int")).alias("clicked"))
    sends = (recipients.groupBy("email_id")
             .agg(F.to_date(F.max("created")).alias("campaign_date"),
                  F.count(F.lit(1)).alias("emails_sent"),
                  F.sum("opened").cast("bigint").alias("emails_opened"),
                  F.sum("clicked").cast("bigint").alias("emails_clicked")))

    touch = (e.select("email_id", "customer",
                      F.explode(F.array_compact(F.array(F.to_date("email_open"), F.to_date("email_click")))).alias("d"))
             .distinct()
             .select("email_id", "customer",
                     F.explode(F.sequence(F.date_add("d", lo_days), F.date_add("d", hi_days))).alias("day"))
             .distinct())
    live = latest_bookings(bookings).where(F.col("booking_is_cancelled") == F.lit(False))
    bk = live.select("booking_id", F.trim("customer_id").alias("customer"),
                     F.to_date("booking_creation").alias("day"))
    attributed = (touch.join(bk, ["customer", "day"]).select("email_id", "booking_id").distinct()
                  .groupBy("email_id").agg(F.count(F.lit(1)).alias("bookings")))

    web = (sessions.where(F.col("ga_campaigns").isNotNull())
           .groupBy(F.lower(F.trim("ga_campaigns")).alias("campaign_key"))
           .agg(F.sum("ga_sessions").alias("sessions"),
                F.sum("ga_transactions").alias("transactions"),
                F.sum("ga_transactions_revenue").alias("transaction_revenue"),
                F.sum(F.when(F.col("ga_transactions") > 0, F.col("ga_transactions_revenue"))).alias("net_revenue")))

    out = (sends.join(attributed, "email_id", "left")
           .join(web, F.lower(sends.email_id) == web.campaign_key, "left"))
    return out.select(
        F.col("email_id").alias("campaign_id"), "campaign_date",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        "emails_sent", "emails_opened", "emails_clicked",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("transactions").cast("bigint").alias("transactions"),
        "transaction_revenue", "net_revenue")


CAMPAIGN_SCHEMA = ("campaign_id string, campaign_date date, bookings bigint, emails_sent bigint, "
                   "emails_opened bigint, emails_clicked bigint, sessions bigint, transactions bigint, "
                   "transaction_revenue double, net_revenue double")


def write_campaign_table(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Store one row per campaign at ``target``; the computed rows replace earlier ones of their campaigns."""
    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else new.unionByName(old.join(new, "campaign_id", "left_anti"))

    return upsert_snapshot(spark, target, rows, merge)


def campaign_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Build the campaign table from sends, bookings and web sessions; returns the written table."""
    rows = compute_campaign_attribution(load(spark, base, "emails"), load(spark, base, "bookings"),
                                        load(spark, base, "web_sessions"))
    return write_campaign_table(spark, rows, fresh_path(spark, "campaigns"))


CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH {LATEST_BOOKINGS_SQL},
e AS (SELECT *, trim(customer_id) AS customer FROM emails),
sends AS (SELECT email_id, CAST(max(email_created) AS DATE) AS campaign_date,
                 count(DISTINCT customer) AS emails_sent,
                 count(DISTINCT CASE WHEN email_open IS NOT NULL THEN customer END) AS emails_opened,
                 count(DISTINCT CASE WHEN email_click IS NOT NULL THEN customer END) AS emails_clicked
          FROM e GROUP BY email_id),
touch AS (SELECT email_id, customer, CAST(email_open AS DATE) AS d FROM e WHERE email_open IS NOT NULL
          UNION SELECT email_id, customer, CAST(email_click AS DATE) FROM e WHERE email_click IS NOT NULL),
bk AS (SELECT booking_id, trim(customer_id) AS customer, CAST(booking_creation AS DATE) AS day
       FROM latest WHERE booking_is_cancelled = false),
att AS (SELECT t.email_id, count(DISTINCT b.booking_id) AS bookings
        FROM touch t JOIN bk b ON t.customer = b.customer AND date_diff('day', t.d, b.day) BETWEEN 0 AND 6
        GROUP BY t.email_id),
web AS (SELECT lower(trim(ga_campaigns)) AS k, sum(ga_sessions) AS sessions, sum(ga_transactions) AS transactions,
               sum(ga_transactions_revenue) AS transaction_revenue,
               sum(CASE WHEN ga_transactions > 0 THEN ga_transactions_revenue END) AS net_revenue
        FROM web_sessions WHERE ga_campaigns IS NOT NULL GROUP BY 1)
SELECT s.email_id AS campaign_id, s.campaign_date, CAST(coalesce(a.bookings, 0) AS BIGINT) AS bookings,
       s.emails_sent, s.emails_opened, s.emails_clicked, CAST(w.sessions AS BIGINT) AS sessions,
       CAST(w.transactions AS BIGINT) AS transactions, w.transaction_revenue, w.net_revenue
FROM sends s LEFT JOIN att a USING (email_id) LEFT JOIN web w ON lower(s.email_id) = w.k
"""
