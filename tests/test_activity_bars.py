import pytest
from conftest import duck

from quarry.plans import activity


def test_logon_load_rerun_adds_nothing(spark, odd, tmp_path):
    from quarry.sources.tables import load
    export = load(spark, odd, "logons", declared=True)
    target = str(tmp_path / "events")
    n1 = activity.load_logons(spark, export, target).count()
    n2 = activity.load_logons(spark, export, target).count()
    assert n1 == n2
    # a second export that repeats half of the events adds only the new ones
    from pyspark.sql import functions as F
    extra = export.limit(10).withColumn("event_id", F.concat(F.col("event_id"), F.lit("-x")))
    n3 = activity.load_logons(spark, export.limit(50).unionByName(extra), target).count()
    assert n3 == n1 + extra.where(F.lower(F.trim("action")).isin("logon", "logoff", "connect", "disconnect")) \
        .dropDuplicates(["event_id"]).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_device_exposure_paths(spark, request, which):
    base = request.getfixturevalue(which)
    got = activity.device_exposure_paths(spark, base).toPandas()
    expected = duck(base, activity.DEVICE_EXPOSURE_SQL)
    assert len(got) > 1 and dict(zip(got.user, got.pcs)) == dict(zip(expected.user, expected.pcs))
    links = set(duck(base, """SELECT DISTINCT "user", pc FROM logons WHERE action IN ('Logon', 'Connect')""").itertuples(index=False, name=None))
    start = got.user[got.pcs == 0].item()
    for user, pcs, path in got.itertuples(index=False):
        assert len(path) == 2 * pcs + 1 and path[0] == start and path[-1] == user
        assert all((path[i], path[i + 1]) in links and (path[i + 2], path[i + 1]) in links for i in range(0, len(path) - 2, 2))


def test_paths_over_a_long_chain(spark):
    from quarry.operators.graph import shortest_paths
    edges = spark.createDataFrame([(f"n{i:02}", f"n{i + 1:02}") for i in range(11)] + [("n00", "x"), ("lone", "pair")], "a string, b string")
    got = {r.node: r.path for r in shortest_paths(edges, "a", "b", "n00").collect()}
    assert got.pop("x") == ["n00", "x"]
    assert got == {f"n{i:02}": [f"n{j:02}" for j in range(i + 1)] for i in range(12)}
    assert shortest_paths(edges, "a", "b", "absent").isEmpty()
