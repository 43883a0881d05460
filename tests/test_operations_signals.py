import datetime as dt

import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from quarry.plans import operations, signals


@pytest.mark.parametrize("fn,sql", [(operations.progressive_tax_job, operations.PROGRESSIVE_TAX_SQL),
                                    (operations.time_expanded_edges, operations.TIME_EXPANDED_EDGES_SQL)],
                         ids=["progressive_tax", "time_expanded_edges"])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001, sql))


def test_progressive_tax_bands(spark):
    df = spark.createDataFrame([(0.0,), (1000.0,), (3000.0,), (9000.0,), (-5.0,)], "a double")
    got = [r.t for r in df.select(operations.progressive_tax(F.col("a")).alias("t")).collect()]
    assert got == pytest.approx([0.0, 0.0, 100.0, 300 + 600 + 300, 0.0])


def test_spectral_flux_known_answer(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=i), [1.0] * 40 if i == 10 else [0.0] * 40) for i in range(100)]
    df = spark.createDataFrame(rows, "user_id long, frame timestamp_ntz, bins array<double>")
    flux = {r.frame: r.flux for r in signals.spectral_flux(df).collect()}
    assert flux[t0 + dt.timedelta(hours=10)] == 40.0
    assert all(v == 0.0 for k, v in flux.items() if k != t0 + dt.timedelta(hours=10))


def test_peak_merge_and_matching(spark):
    t0 = dt.datetime(2024, 1, 1)
    # flux with peaks at hours 0, 1, 3 and 4 (each a local maximum of its own window of one)
    rows = [(1, t0 + dt.timedelta(hours=h), v) for h, v in [(0, 5.0), (1, 5.0), (3, 5.0), (4, 5.0)]]
    df = spark.createDataFrame(rows, "user_id long, frame timestamp_ntz, flux double")
    peaks = signals.pick_peaks(df, half_width=0, threshold=-1.0, min_gap_frames=3).orderBy("t").collect()
    assert [int(p.t - peaks[0].t) for p in peaks] == [0, 4]
    found = spark.createDataFrame([(1, 0.02), (1, 3.5)], "user_id long, t double")
    truth = spark.createDataFrame([(1, 0.04), (1, 3.55)], "user_id long, t double")
    m = signals.match_events(found, truth, "user_id", 0.025).first()
    assert (m.precision, m.recall, m.f) == (0.5, 0.5, 0.5)


def test_lowpass_steady_state(spark):
    rows = [("s", i, 7.5) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    out = signals.lowpass(df, "k", "i", "v", 0.1).collect()
    assert all(abs(r.filtered - 7.5) < 1e-9 for r in out)
    b, a = signals.butterworth2(0.1)
    assert abs(sum(b) / sum(a) - 1) < 1e-12


def test_operational_jobs_run(spark, sf001):
    for fn in (operations.net_registrations, operations.app_economics, operations.inventory_position,
               operations.referral_pairs, operations.facility_costs, operations.listing_attributes,
               signals.signal_onsets, signals.bent_edges):
        assert fn(spark, sf001).count() > 0, fn.__name__
    nr = operations.net_registrations(spark, sf001).orderBy("day").collect()
    assert nr[-1].net_registrations == nr[-1].cum_signups - nr[-1].cum_deletions


def test_campaign_spend_is_shared_among_countries(spark):
    app = "event_date date, dataset string, app_market string, ga_campaigns string, ga_sessions long, ga_transactions_revenue double"
    day = dt.date(2024, 3, 5)
    sessions = spark.createDataFrame([(day, "analytics_app", "x/es", "C1", 3, 30.0), (day, "analytics_app", "x/it", "c1", 1, None),
                                      (day, "analytics_app", "x/it", None, 5, 1.0), (day, "analytics_abc", "x/fr", "c1", 9, 9.0)], app)
    sends = [("C1", dt.datetime(2024, 3, d)) for d in range(1, 9)] + [("C2", dt.datetime(2024, 3, 1))]
    emails = spark.createDataFrame(sends, "email_id string, email_created timestamp_ntz")
    got = {(r.country, r.network): r.spend for r in operations.compute_app_economics(sessions, emails, 1.0).collect()}
    assert got == {("es", "c1"): 6.0, ("it", "c1"): 2.0, ("it", "organic"): 0.0, (None, "c2"): 1.0}


def test_listing_labels_keep_their_own_values(spark):
    # Invented product pages.
    table = "<table><tr><th>Name</th><th>Value</th></tr><tr><th>Colour</th><td>red</td></tr><tr><th> Size </th> <td><b>10</b> cm</td></tr></table>"
    pages = spark.createDataFrame([(1, "http://a.test/1", f"<p>Only 1.234,50 € today</p>{table}"), (2, None, "<dl><dt>Age</dt><dd>3</dd></dl> $ 12.50, was $20"), (3, None, None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.price, r.specifications) for r in operations.compute_listing_attributes(pages).collect()}
    assert got == {1: (1234.5, {"colour": "red", "size": "10 cm"}), 2: (12.5, {"age": "3"}), 3: (None, None)}


def test_an_account_registers_once(spark):
    rows = [(1, "signup", "2024-01-01"), (1, "signup", "2024-01-03"), (2, "signup", "2024-01-03"), (None, "signup", "2024-01-03"), (2, "view", "2024-01-04")]
    events = spark.createDataFrame(rows, "user_id long, event_type string, ts string")
    got = operations.compute_net_registrations(events).orderBy("day").collect()
    assert [r.signups for r in got] == [1, 0, 1, 0]


def test_a_kinked_edge_bends_and_a_straight_one_does_not(spark):
    from quarry.plans.signals import bent_segments
    # Invented edges: a straight one, a kinked one, and a straight one in two pieces with a pause of 40 days.
    rows = [("straight", x, 100 + 0.1 * x) for x in range(200)] + [("kinked", x, 100.0 + (x if x < 150 else 300 - x)) for x in range(300)]
    rows += [("paused", x, 50.0) for x in range(300) if not 130 <= x < 170] + [("short", x, 50.0) for x in range(30)]
    got = bent_segments(spark.createDataFrame(rows, "symbol string, x int, y double")).orderBy("symbol", "segment").collect()
    assert [(r["symbol"], r["segment"], r["days"], r["is_bent"]) for r in got] == [("kinked", 0, 300, True), ("paused", 0, 130, False), ("paused", 1, 130, False), ("straight", 0, 200, False)]


def test_event_matching_finds_all_matches(spark):
    from quarry.plans.signals import match_events
    # The nearest true time of the first event is the only one within reach of the second.
    found = spark.createDataFrame([(7, 1.0), (7, 2.0)], "k long, t double")
    truth = spark.createDataFrame([(7, 0.2), (7, 1.1)], "k long, t double")
    assert match_events(found, truth, "k", 1.0).first()[3] == 2
