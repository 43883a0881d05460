"""Workstation activity and call-centre logs: loading logons, foreign device use, chains of shared PCs and redial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.graph import shortest_paths
from quarry.session import fresh_path
from quarry.sources.sinks import merge_partitions, write_quarantine
from quarry.sources.tables import load

# Canonical spellings of the workstation actions.
ACTIONS = ["Logon", "Logoff", "Connect", "Disconnect"]


# --- logon load ------------------------------------------------------------------------------------

def canonical_action():
    key = F.lower(F.trim("action"))
    mapping = F.create_map(*[x for a in ACTIONS for x in (F.lit(a.lower()), F.lit(a))])
    return mapping[key]


def load_logons(spark: SparkSession, export: DataFrame, target: str) -> DataFrame:
    """Append one activity export to the event table at ``target`` (partitioned by event_date).

    Unknown actions go to ``<target>_quarantine``; an event_id already stored is not added again, so
    reruns and restarts never store an event twice. Late rows land in their own date partition.
    """
    x = export.withColumn("_canon", canonical_action())
    bad = x.where(F.col("_canon").isNull()).drop("_canon").withColumn("reason", F.lit("unknown_action"))
    write_quarantine(bad.dropDuplicates(["event_id"]), target)
    good = (x.where(F.col("_canon").isNotNull()).withColumn("action", F.col("_canon")).drop("_canon")
            .withColumn("event_date", F.to_date("datetime")))
    merge_partitions(spark, target, good, ["event_id"], "event_date")
    return spark.read.parquet(target)


def logon_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the activity export (declared schema) into a fresh daily-partitioned event table."""
    export = load(spark, base, "logons", declared=True)
    return load_logons(spark, export, fresh_path(spark, "logon_events")).select(
        "event_id", "datetime", "user", "pc", "action", "event_date")


LOGON_LOAD_SQL = """
WITH e AS (SELECT * FROM logons QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT event_id, datetime, "user", pc,
       CASE lower(trim(action)) WHEN 'logon' THEN 'Logon' WHEN 'logoff' THEN 'Logoff'
            WHEN 'connect' THEN 'Connect' WHEN 'disconnect' THEN 'Disconnect' END AS action,
       CAST(datetime AS DATE) AS event_date
FROM e WHERE lower(trim(action)) IN ('logon', 'logoff', 'connect', 'disconnect')
"""


# --- foreign device use ----------------------------------------------------------------------------

def compute_foreign_device_use(logons: DataFrame, owners: DataFrame) -> DataFrame:
    ev = logons.dropDuplicates(["event_id"]).where(F.col("action").isin("Logon", "Connect"))
    assigned = owners.where(F.col("pc").isNotNull()).select("user", "pc").distinct()
    users = assigned.select("user").distinct()
    return (ev.join(users, "user", "left_semi")
            .join(assigned, ["user", "pc"], "left_anti")
            .select("event_id", "datetime", "user", "pc",
                    F.when(F.col("action") == "Logon", "logon").otherwise("device").alias("kind")))


def foreign_device_use(spark: SparkSession, base: str) -> DataFrame:
    """Logons and drive connects on a PC other than the ones assigned to the user."""
    return compute_foreign_device_use(load(spark, base, "logons"), load(spark, base, "pc_owners"))


FOREIGN_SQL = """
e AS (SELECT * FROM logons QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
a AS (SELECT DISTINCT "user", pc FROM pc_owners WHERE pc IS NOT NULL),
fu AS (SELECT event_id, datetime, "user", pc, CASE WHEN action = 'Logon' THEN 'logon' ELSE 'device' END AS kind
       FROM e WHERE action IN ('Logon', 'Connect') AND "user" IN (SELECT "user" FROM a)
         AND NOT EXISTS (SELECT 1 FROM a WHERE a."user" = e."user" AND a.pc = e.pc))"""

FOREIGN_DEVICE_USE_SQL = f"WITH {FOREIGN_SQL}\nSELECT * FROM fu"


def foreign_device_summary(spark: SparkSession, base: str) -> DataFrame:
    """Foreign PC use per user and day: logons, device connects, distinct PCs, first and last seen."""
    fu = compute_foreign_device_use(load(spark, base, "logons"), load(spark, base, "pc_owners"))
    return (fu.groupBy("user", F.to_date("datetime").alias("day"))
            .agg(F.count(F.when(F.col("kind") == "logon", 1)).alias("foreign_logons"),
                 F.count(F.when(F.col("kind") == "device", 1)).alias("foreign_devices"),
                 F.count_distinct("pc").alias("distinct_pcs"),
                 F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen")))


FOREIGN_DEVICE_SUMMARY_SQL = f"""
WITH {FOREIGN_SQL}
SELECT "user", CAST(datetime AS DATE) AS day, count(*) FILTER (WHERE kind = 'logon') AS foreign_logons,
       count(*) FILTER (WHERE kind = 'device') AS foreign_devices, count(DISTINCT pc) AS distinct_pcs,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM fu GROUP BY 1, 2
"""


# --- exposure over shared PCs ----------------------------------------------------------------------

def compute_device_exposure_paths(logons: DataFrame, owners: DataFrame) -> DataFrame:
    """From the user with most drive connects on other people's PCs, a shortest chain of shared PCs to every other user.

    A user and a PC are linked by any logon or drive connect. ``path`` alternates users and PCs, and ``pcs``
    counts the PCs on it. Users out of reach are absent; without foreign drive connects nothing is returned.
    """
    plugging = compute_foreign_device_use(logons, owners).where("kind = 'device'").groupBy("user").agg(F.count("*").alias("n"))
    start = plugging.orderBy(F.desc("n"), "user").first()
    # A letter in front keeps a user and a PC of the same name apart.
    links = (logons.where(F.col("action").isin("Logon", "Connect"))
             .select(F.concat(F.lit("u"), "user").alias("person"), F.concat(F.lit("p"), "pc").alias("machine")).distinct())
    paths = shortest_paths(links, "person", "machine", "u" + start["user"] if start else "")
    return paths.where(F.col("node").startswith("u")).select(
        F.substring("node", 2, 2**31 - 1).alias("user"), (F.col("hops") / 2).cast("int").alias("pcs"),
        F.transform("path", lambda node: F.substring(node, 2, 2**31 - 1)).alias("path"))


def device_exposure_paths(spark: SparkSession, base: str) -> DataFrame:
    """How a drive could travel: shortest chains of shared PCs from the heaviest user of foreign PCs."""
    return compute_device_exposure_paths(load(spark, base, "logons"), load(spark, base, "pc_owners"))


# Users within reach and the PCs between; the path itself may be any of the shortest ones.
DEVICE_EXPOSURE_SQL = f"""
WITH RECURSIVE {FOREIGN_SQL},
s AS (SELECT "user" FROM fu WHERE kind = 'device' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
l AS (SELECT DISTINCT "user", pc FROM logons WHERE action IN ('Logon', 'Connect')),
n AS (SELECT DISTINCT a."user" AS one, b."user" AS other FROM l a JOIN l b USING (pc)),
r("user", pcs) AS (SELECT "user", 0 FROM s UNION SELECT n.other, r.pcs + 1 FROM r JOIN n ON n.one = r."user" WHERE r.pcs < 12)
SELECT "user", min(pcs) AS pcs FROM r GROUP BY 1
"""


# --- redials ---------------------------------------------------------------------------------------

def compute_redial_counts(calls: DataFrame) -> DataFrame:
    """Later calls by the same phone that day, and calls on the next two days; masked for condition n.

    Daily counts per phone are aggregated once and joined back on (phone, day + 1) and (phone, day + 2),
    so no call is ever paired with another call.
    """
    c = calls.dropDuplicates(["call_id"]).withColumn("day", F.to_date("call_ts"))
    w = Window.partitionBy("phone", "day")
    wo = w.orderBy("call_ts", "call_id")
    c = c.withColumn("redial1", (F.count(F.lit(1)).over(w) - F.row_number().over(wo)).cast("int"))
    daily = c.groupBy("phone", "day").agg(F.count(F.lit(1)).cast("int").alias("n"))
    d1 = daily.select("phone", F.date_sub("day", 1).alias("day"), F.col("n").alias("redial2"))
    d2 = daily.select("phone", F.date_sub("day", 2).alias("day"), F.col("n").alias("redial3"))
    out = c.join(d1, ["phone", "day"], "left").join(d2, ["phone", "day"], "left")
    masked = F.coalesce(F.lower(F.trim("condition")) == "n", F.lit(False))
    return out.select("call_id", "phone", "call_ts",
                      F.when(masked, None).otherwise(F.col("redial1")).cast("int").alias("redial1"),
                      F.when(masked, None).otherwise(F.coalesce("redial2", F.lit(0))).cast("int").alias("redial2"),
                      F.when(masked, None).otherwise(F.coalesce("redial3", F.lit(0))).cast("int").alias("redial3"))


def redial_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per call: redials the same day and calls on each of the next two days."""
    return compute_redial_counts(load(spark, base, "calls"))


REDIAL_COUNTS_SQL = """
WITH c AS (SELECT *, CAST(call_ts AS DATE) AS day FROM calls QUALIFY row_number() OVER (PARTITION BY call_id) = 1),
d AS (SELECT phone, day, count(*) AS n FROM c GROUP BY 1, 2),
r AS (SELECT c.*, count(*) OVER (PARTITION BY phone, day)
                  - row_number() OVER (PARTITION BY phone, day ORDER BY call_ts, call_id) AS r1 FROM c)
SELECT r.call_id, r.phone, r.call_ts,
       CASE WHEN lower(trim(condition)) = 'n' THEN NULL ELSE CAST(r1 AS INTEGER) END AS redial1,
       CASE WHEN lower(trim(condition)) = 'n' THEN NULL ELSE CAST(coalesce(d1.n, 0) AS INTEGER) END AS redial2,
       CASE WHEN lower(trim(condition)) = 'n' THEN NULL ELSE CAST(coalesce(d2.n, 0) AS INTEGER) END AS redial3
FROM r LEFT JOIN d d1 ON d1.phone = r.phone AND d1.day = r.day + 1
       LEFT JOIN d d2 ON d2.phone = r.phone AND d2.day = r.day + 2
"""
