"""Small hand-made cases (with nulls, ties and empty input) for the general operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import scalar
from quarry.operators import features, frame, learn


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, "a", 10.0, dt.date(2024, 1, 1)), (2, "b", None, dt.date(2024, 1, 2)),
            (3, "a", 30.0, dt.date(2024, 1, 4)), (4, None, 40.0, dt.date(2024, 1, 5)),
            (5, "c", 50.0, dt.date(2024, 1, 5))]
    return spark.createDataFrame(rows, "id long, cat string, x double, d date")


def test_projection_and_filters(small):
    assert frame.project(small, prefix="c").columns == ["cat"]
    assert frame.project(small, dtype="double").columns == ["x"]
    assert frame.filter_any_column(small, "a").count() == 2
    assert frame.drop_null_rows(small).count() == 3
    assert frame.drop_null_rows(small, thresh=4).count() == 3
    got = [r.cat for r in frame.recode(small, "cat", {"a": "A"}).orderBy("id").collect()]
    assert got == ["A", "b", "A", None, "c"]
    col = frame.case_when([(F.col("x") > 5, "big"), (F.col("x") > 20, "huge")], "none", last_wins=True)
    assert [r.k for r in small.orderBy("id").select(col.alias("k")).collect()] == ["big", "none", "huge", "huge", "huge"]


def test_windows(small):
    ff = frame.fill_directional(small, "x", [], ["id"]).orderBy("id").collect()
    assert [r.x for r in ff] == [10.0, 10.0, 30.0, 40.0, 50.0]
    bf = frame.fill_directional(small, "x", [], ["id"], "backward").orderBy("id").collect()
    assert [r.x for r in bf] == [10.0, 30.0, 30.0, 40.0, 50.0]
    cs = frame.cumsum(small.fillna(0.0, ["x"]), "x", [], ["id"]).orderBy("id").collect()
    assert [r.x_cumsum for r in cs] == [10.0, 10.0, 40.0, 80.0, 130.0]
    ro = frame.rolling(small.fillna(0.0, ["x"]), "x", 2, [], ["id"]).orderBy("id").collect()
    assert ro[0].x_mean_2 is None and ro[1].x_mean_2 == 5.0
    pts = small.where(F.col("x").isNotNull()).select(F.lit("k").alias("key"), F.col("id").alias("t"), "x")
    it = {r.t: r.x for r in frame.interpolate(pts, "t", "x", ["key"]).collect()}
    assert it[2] == 20.0 and it[3] == 30.0
    e = {r.x: r.ecdf for r in frame.ecdf(small, "x").collect()}
    assert e[50.0] == 1.0 and e[10.0] == 0.25
    sw = frame.sequence_windows(small.fillna(0.0, ["x"]), "x", 2, [], ["id"]).orderBy("id").collect()
    assert sw[0].inputs == [10.0, 0.0] and sw[0].target == 30.0


def test_aggregates_and_reshape(spark, small):
    assert frame.group_agg(small, ["cat"], {"x": ["sum", "count"]}).where("cat = 'a'").first().x_sum == 40.0
    fan = spark.createDataFrame([("g", 1, 5.0), ("g", 1, 5.0), ("g", 2, None), ("g", 3, 2.0)], "g string, pk int, v double")
    assert frame.sum_once_per_key(fan, ["g"], "v", "pk").first().v_sum == 7.0
    q = frame.quantiles(small, "x", [0.5], method="midpoint").first()
    assert q["q0.5"] == 35.0
    wide = frame.pivot(small.where(F.col("cat").isNotNull()), ["id"], "cat", "x", "sum", ["a", "b", "c"])
    assert set(wide.columns) == {"id", "a", "b", "c"}
    long = frame.melt(wide, ["id"], ["a", "b", "c"])
    assert long.count() == 4 * 3
    rs = frame.row_stats(spark.createDataFrame([(1.0, None, 3.0)], "a double, b double, c double"), ["a", "b", "c"]).first()
    assert (rs.row_sum, rs.row_mean, rs.row_range) == (4.0, 2.0, 2.0)


def test_joins_and_sets(spark, small):
    other = spark.createDataFrame([(1,), (3,), (9,)], "id long")
    assert frame.join_membership(small, other, "id", "semi").count() == 2
    assert frame.join_membership(small, other, "id", "anti").count() == 3
    assert frame.join_membership(small, other, "id").where("is_member").count() == 2
    bands = spark.createDataFrame([(0.0, 35.0, "low"), (30.0, 100.0, "mid")], "lo double, hi double, label string")
    filled = frame.join_range(small.withColumn("band", F.lit(None).cast("string")), bands, "x", "lo", "hi", "label", "band")
    assert {r.id: r.band for r in filled.collect()}[3] == "mid"
    a = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    b = spark.createDataFrame([(2,), (3,)], "v int")
    assert sorted(r.v for r in frame.set_ops(a, b, "union").collect()) == [1, 2, 3]
    assert [r.v for r in frame.set_ops(a, b, "intersect").collect()] == [2]
    assert [r.v for r in frame.set_ops(a, b, "difference").collect()] == [1]
    left = spark.createDataFrame([("c1", dt.date(2024, 1, 1))], "k string, d date")
    right = spark.createDataFrame([("c1", dt.date(2024, 1, 7)), ("c1", dt.date(2024, 1, 8))], "k string, e date")
    assert frame.join_time_band(left, right, "k", "d", "e", 0, 6).count() == 1
    grid = frame.param_grid(spark.range(2), {"p": [1, 2], "q": ["a"]})
    assert grid.count() == 4


def test_scalar_functions(spark):
    # Invented listing texts for the quantity parser.
    df = spark.createDataFrame([("$1,200",), ("1,000+",), ("3.5k",), ("2M",), ("3 yrs 6 mths",), ("n/a",)], "s string")
    got = [r.q for r in df.select(scalar.parse_quantity(F.col("s")).alias("q")).collect()]
    assert got == [1200.0, 1000.0, 3500.0, 2000000.0, 3.5, None]
    r = spark.createDataFrame([("  Hello   World ", '{"a": {"b": 3}}')], "t string, j string").select(
        scalar.string_clean(F.col("t"), "title").alias("c"), scalar.json_fields(F.col("j"), {"b": "$.a.b"})["b"].alias("b"),
        scalar.regex_extract(F.col("t"), r"(xyz)").alias("none")).first()
    assert (r.c, r.b, r.none) == ("Hello World", "3", None)
    parts = spark.createDataFrame([(dt.datetime(2024, 3, 4, 6, 30),)], "ts timestamp").select(
        *[v.alias(k) for k, v in scalar.date_parts(F.col("ts")).items()]).first()
    assert parts.weekday == 0 and parts.quarter == "Q1" and parts.season == "spring"
    v = spark.createDataFrame([([1.0, 2.0],)], "v array<double>").select(
        scalar.linear_map(F.col("v"), [[0.0, 1.0], [2.0, 0.0]]).alias("o")).first().o
    assert v == [2.0, 2.0]


def test_features(spark, small):
    enc = features.label_encode(small, "cat", "first", "id").orderBy("id").collect()
    assert [r.cat_code for r in enc] == [0, 1, 0, -1, 2]
    oh = features.one_hot(small, "cat", drop_first=True)
    assert "cat_a" not in oh.columns and "cat_b" in oh.columns
    z = features.scale(small.fillna(0.0, ["x"]), ["x"], "minmax").agg(F.min("x"), F.max("x")).first()
    assert tuple(z) == (0.0, 1.0)
    n = features.normalize_rows(spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "a double, b double"), ["a", "b"]).collect()
    assert (n[0].a, n[0].b, n[1].a) == (0.6, 0.8, 0.0)


def test_learning_helpers(spark):
    rows = [(i, float(i), 1 if i >= 5 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, s double, y int")
    sweep = {r.t: r for r in learn.threshold_sweep(df, "s", "y", 0, 10).collect()}
    assert sweep[5].accuracy == 1.0 and sweep[5].is_best
    roc = learn.roc_curve(df, "s", "y").first()
    assert roc.auc == 1.0
    base = learn.baseline_classifier(df, "id", [0, 1])
    assert base.where(F.col("prediction").isin(0, 1)).count() == 10


def test_resample_fills_empty_days(spark):
    from quarry.operators.timeseries import resample
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), 2.0), (dt.datetime(2024, 1, 4, 1), 3.0)], "ts timestamp, v double")
    got = [(str(r.bucket), r.v) for r in resample(df, "ts", "v", "D").orderBy("bucket").collect()]
    assert got == [("2024-01-01", 2.0), ("2024-01-02", 0.0), ("2024-01-03", 0.0), ("2024-01-04", 3.0)]
    wk = [str(r.bucket) for r in resample(df, "ts", "v", "W-MON").collect()]
    assert sorted(wk) == ["2024-01-01", "2024-01-08"]


def test_stepwise_picks_planted_regressors(spark):
    import numpy as np
    from quarry.operators.regression import stepwise_regression
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = 2 * x[:, 0] - 3 * x[:, 2] + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    steps = stepwise_regression(df, ["a", "b", "c"], "y")
    assert set(steps[1]["features"]) == {"a", "c"}


def test_file_sources_round_trip(spark, tmp_path):
    import io
    import zipfile

    from quarry.sources import files
    # A header with a byte-order mark and padding, as some exports write it.
    p = tmp_path / "a.csv"
    p.write_text("﻿ id , name\n1,x\n2,y\n", encoding="utf-8")
    df = files.scan_csv(spark, str(p))
    assert df.columns == ["id", "name"] and df.count() == 2
    z = tmp_path / "z"
    z.mkdir()
    for i in range(2):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"part{i}.csv", "a,b\n1,2\n")
            zf.writestr("readme.txt", "skip me")
        (z / f"arc{i}.zip").write_bytes(buf.getvalue())
    rows = files.scan_zip_csv(spark, str(z / "*.zip")).collect()
    assert len(rows) == 4 and sorted(r.fields for r in rows)[0] == ["1", "2"]
    fw = tmp_path / "fw.txt"
    fw.write_text("001abc 12\n002de  xx\n")
    got = files.scan_fixed_width(spark, str(fw), [3, 4, 3], ["id", "code", "n"], ["int", "string", "int"]).orderBy("id").collect()
    assert [(r.id, r.code, r.n) for r in got] == [(1, "abc", 12), (2, "de", None)]
    out = tmp_path / "out"
    files.sink_report({"one": df}, str(out))
    assert spark.read.parquet(str(out / "one")).count() == 2


def test_scan_workbooks(spark, tmp_path):
    import zipfile

    from quarry.sources import files
    # A minimal made-up workbook with one sheet and shared strings.
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
          '<sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
    ss = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>name</t></si>'
          '<si><t>alpha</t></si></sst>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>7</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>3.5</v></c></row></sheetData></worksheet>')
    path = tmp_path / "book.xlsx"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", ss)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    rows = files.scan_workbooks(spark, str(tmp_path / "*.xlsx"), "Data").orderBy("row_no").collect()
    assert [r.cells for r in rows] == [["name", "7"], ["alpha", None, "3.5"]]
