import pytest
from conftest import assert_same, duck

from quarry.plans import bookings, web
from quarry.sources.sinks import write_quarantine
from quarry.sources.tables import load

CASES = [
    (bookings.booking_kpis, bookings.BOOKING_KPIS_SQL),
    (bookings.booking_values, bookings.BOOKING_VALUES_SQL),
    (bookings.weekly_bookings, bookings.WEEKLY_BOOKINGS_SQL),
    (bookings.booking_current_load, bookings.BOOKING_CURRENT_LOAD_SQL),
    (bookings.campaign_attribution, bookings.CAMPAIGN_ATTRIBUTION_SQL),
    (web.session_market, web.SESSION_MARKET_SQL),
    (web.market_daily_sessions, web.MARKET_DAILY_SESSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base, sql))


def test_current_load_is_idempotent_and_merges(spark, odd, tmp_path):
    from quarry.sources.tables import load
    export = load(spark, odd, "bookings", declared=True)
    target = str(tmp_path / "current")
    first = bookings.load_current_bookings(spark, export, target).collect()
    again = bookings.load_current_bookings(spark, export, target).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    # a later export with a newer version of one booking replaces it; an older one changes nothing
    from pyspark.sql import functions as F
    one = export.where(F.col("booking_price") >= 0).where(F.col("booking_is_cancelled").isNotNull()).limit(1)
    newer = one.withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")) \
               .withColumn("booking_is_cancelled", F.lit(True))
    bid = one.first()["booking_id"]
    cur = bookings.load_current_bookings(spark, newer, target)
    row = cur.where(F.col("booking_id") == bid).collect()
    assert len(row) == 1 and row[0]["booking_is_cancelled"] is True
    older = one.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 1000 DAYS"))
    cur2 = bookings.load_current_bookings(spark, older, target)
    assert cur2.where(F.col("booking_id") == bid).first()["booking_is_cancelled"] is True
    assert cur2.count() == len(first)


def test_market_rule_cases(spark):
    import datetime as dt
    # Invented landing pages covering the fallbacks.
    rows = [
        (dt.date(2023, 4, 1), "analytics_abc", "https://www.site.example/It-Es/x?a=1", None, None),
        (dt.date(2023, 4, 1), "analytics_abc", "site.example/de/", None, None),
        (dt.date(2023, 4, 1), "analytics_abc", "http://site.example/NL", None, None),
        (dt.date(2023, 3, 1), "analytics_abc", "http://site.example/nl", None, None),
        (dt.date(2023, 4, 1), "analytics_app", None, "site.example/IT", "it"),
    ]
    df = spark.createDataFrame(rows, "event_date date, dataset string, landing_page string, app_market string, "
                                     "app_language string")
    got = [(r["market_code"], r["language"]) for r in web.market_columns(df).collect()]
    assert got == [("es", "it"), (None, None), ("nl", "nl"), ("es", "es"), ("es", "es")]


def test_campaigns_and_rejects_of_repeated_loads(spark, odd, tmp_path):
    rows = bookings.compute_campaign_attribution(*[load(spark, odd, t) for t in ("emails", "bookings", "web_sessions")])
    target = str(tmp_path / "campaigns")
    n = bookings.write_campaign_table(spark, rows, target).count()
    assert n > 0 and bookings.write_campaign_table(spark, rows, target).count() == n
    for batch in ([1, 2], [1, 2], [3]):
        write_quarantine(spark.createDataFrame([(k,) for k in batch], "id int"), target)
    assert sorted(r.id for r in spark.read.parquet(target + "_quarantine").collect()) == [1, 2, 3]
