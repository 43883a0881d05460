"""Signal jobs: onset detection (spectral flux, peak picking, matching), a causal low-pass filter and
bent-edge detection, each rebuilt over series derived from the shared tables.

Sequential filters run as ordered folds per series; everything else is windows and aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.density import grid_dbscan
from quarry.operators.fold import fold_sorted
from quarry.plans.packets import epoch_seconds
from quarry.session import written
from quarry.sources.tables import load

EVENT_TYPES = ["signup", "click", "purchase", "view", "error"]


# --- onsets ----------------------------------------------------------------------------------------

def event_frames(events: DataFrame, frame: str = "1 hour") -> DataFrame:
    """Per user and hourly frame, a spectrum of event counts by type (one bin per event type)."""
    f = events.select("user_id", F.date_trunc("hour", "ts").alias("frame"), "event_type")
    counts = f.groupBy("user_id", "frame").agg(*[F.count(F.when(F.col("event_type") == t, 1)).alias(t)
                                                  for t in EVENT_TYPES])
    return counts.select("user_id", "frame", F.array(*[F.col(t).cast("double") for t in EVENT_TYPES]).alias("bins"))


def spectral_flux(frames: DataFrame, key: str = "user_id") -> DataFrame:
    """Sum over bins of the positive change from the previous frame (a missing frame counts as zeros)."""
    w = Window.partitionBy(key).orderBy("frame")
    prev = F.lag("bins").over(w)
    prev_frame = F.lag("frame").over(w)
    zeros = F.array_repeat(F.lit(0.0), F.size("bins"))
    prev_bins = F.when(prev_frame == F.col("frame") - F.expr("INTERVAL 1 HOUR"), prev).otherwise(zeros)
    return frames.withColumn("flux", F.aggregate(F.zip_with("bins", prev_bins, lambda a, b: F.greatest(a - b, F.lit(0.0))),
                                                 F.lit(0.0), lambda acc, v: acc + v))


def pick_peaks(flux: DataFrame, key: str = "user_id", half_width: int = 3, threshold: float = 0.5,
               min_gap_frames: int = 3) -> DataFrame:
    """Peaks of the flux: values above the centred moving mean plus ``threshold`` that are the local
    maximum of their window; then peaks within ``min_gap_frames`` of the last kept one are dropped
    greedily (an ordered fold per key)."""
    w = Window.partitionBy(key).orderBy("frame")
    around = w.rowsBetween(-half_width, half_width)
    x = flux.withColumn("t", epoch_seconds("frame") / 3600)
    x = x.withColumn("_mean", F.avg("flux").over(around)).withColumn("_max", F.max("flux").over(around))
    cand = x.where((F.col("flux") > F.col("_mean") + threshold) & (F.col("flux") == F.col("_max")))

    def greedy(batches):
        last_key, last_t = None, None
        for pdf in batches:
            keep = []
            for k, t in zip(pdf[key].to_numpy(), pdf["t"].to_numpy()):
                if k != last_key or t - last_t > min_gap_frames:
                    keep.append(True)
                    last_key, last_t = k, t
                else:
                    keep.append(False)
            yield pdf[np.array(keep, dtype=bool)] if len(pdf) else pdf

    return fold_sorted(cand.select(key, "frame", "t", "flux"), [key], ["t"], greedy, cand.select(key, "frame", "t", "flux").schema)


def match_events(found: DataFrame, truth: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Per key: precision, recall and F of a one-to-one matching of found to true times within
    ``tolerance``, as many as can be matched; both empty counts as perfect."""
    f = found.select(key, F.col("t").alias("t"), F.lit("f").alias("src"))
    g = truth.select(key, F.col("t").alias("t"), F.lit("g").alias("src"))

    def kernel(batches):
        rows = []
        cur, fs, gs = None, [], []

        def flush():
            if cur is None:
                return
            fs.sort()
            gs.sort()
            tp = i = j = 0
            while i < len(fs) and j < len(gs):
                # Whichever time is too early for the other side's next one is too early for all later ones.
                hit = abs(fs[i] - gs[j]) <= tolerance
                tp += hit
                i, j = i + (hit or fs[i] < gs[j]), j + (hit or fs[i] >= gs[j])
            p = tp / len(fs) if fs else (1.0 if not gs else 0.0)
            r = tp / len(gs) if gs else (1.0 if not fs else 0.0)
            rows.append((cur, len(fs), len(gs), tp, p, r, 2 * p * r / (p + r) if p + r else 0.0))

        for pdf in batches:
            for k, t, s in zip(pdf[key].to_numpy(), pdf["t"].to_numpy(), pdf["src"].to_numpy()):
                if k != cur:
                    flush()
                    cur, fs, gs = k, [], []
                (fs if s == "f" else gs).append(t)
        flush()
        yield pd.DataFrame(rows, columns=[key, "found", "truth", "matched", "precision", "recall", "f"])

    schema = f"{key} long, found long, truth long, matched long, precision double, recall double, f double"
    return fold_sorted(f.unionByName(g), [key], ["t"], kernel, schema)


def signal_onsets(spark: SparkSession, base: str, tolerance_frames: float = 1.0) -> DataFrame:
    """Onsets in per-user hourly event spectra: flux, peak picking and matching against the hours that
    hold a sign-up (the annotated onsets); one row per user with precision, recall and F."""
    ev = load(spark, base, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    peaks = pick_peaks(spectral_flux(event_frames(ev)))
    truth = (ev.where(F.col("event_type") == "signup")
             .select("user_id", (epoch_seconds(F.date_trunc("hour", "ts").cast("timestamp_ntz")) / 3600).alias("t"))
             .distinct())
    return match_events(peaks, truth, "user_id", tolerance_frames)


# --- low-pass filter -------------------------------------------------------------------------------

def butterworth2(cutoff: float) -> tuple[list[float], list[float]]:
    """Second-order Butterworth low-pass coefficients (b, a) by the bilinear transform; ``cutoff`` is a
    fraction of the Nyquist frequency."""
    k = math.tan(math.pi * cutoff / 2)
    norm = 1 / (1 + math.sqrt(2) * k + k * k)
    b0 = k * k * norm
    return [b0, 2 * b0, b0], [1.0, 2 * (k * k - 1) * norm, (1 - math.sqrt(2) * k + k * k) * norm]


def lowpass_kernel(key: str, value: str, out: str, cutoff: float):
    b, a = butterworth2(cutoff)

    def kernel(batches):
        cur, x1, x2, y1, y2 = None, 0.0, 0.0, 0.0, 0.0
        for pdf in batches:
            ys = np.empty(len(pdf))
            for i, (k, x) in enumerate(zip(pdf[key].to_numpy(), pdf[value].to_numpy(dtype=float))):
                if k != cur:
                    # steady state: as if the first value had always been the input
                    cur, x1, x2, y1, y2 = k, x, x, x, x
                y = b[0] * x + b[1] * x1 + b[2] * x2 - a[1] * y1 - a[2] * y2
                x2, x1, y2, y1 = x1, x, y1, y
                ys[i] = y
            yield pdf.assign(**{out: ys})

    return kernel


def lowpass(df: DataFrame, key: str, order: str, value: str, cutoff: float = 0.1, out: str = "filtered") -> DataFrame:
    """Causal second-order Butterworth low-pass per key, started at steady state."""
    data = df.select(key, order, value).where(F.col(value).isNotNull())
    schema = data.schema.add(out, "double")
    return fold_sorted(data, [key], [order], lowpass_kernel(key, value, out, cutoff), schema)


def lowpass_filter(spark: SparkSession, base: str) -> DataFrame:
    """Closing prices per symbol through a causal Butterworth low-pass (cutoff 0.1 of Nyquist)."""
    bars = load(spark, base, "price_bars").dropDuplicates(["symbol", "bar_time"])
    return lowpass(bars, "symbol", "bar_time", "Last", 0.1)


# --- bent edges ------------------------------------------------------------------------------------

def bent_segments(points: DataFrame, reach: float = 6.0, min_points: int = 10, min_span: int = 100, max_deviation: float = 0.2) -> DataFrame:
    """Edge segments among the points (symbol, x, y) of each symbol, x in whole days, and whether they bend.

    Segments are density clusters, with a day counting as much as a hundredth of the symbol's mean level: a pause or a
    jump of more than about ``reach`` starts a new one. Segments with at least ``min_points`` points spanning
    ``min_span`` days are kept, resampled onto every day by linear interpolation, smoothed by the low-pass filter, and
    compared with their least-squares line: a segment is bent when the largest deviation exceeds ``max_deviation`` of
    its mean level.
    """
    points = points.where("symbol IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    level = points.groupBy("symbol").agg(F.avg(F.abs("y")).alias("mean_level"))
    pts = written(points.join(level, "symbol").select(F.monotonically_increasing_id().alias("id"), "symbol", "x", "y", F.array(
        F.col("x").cast("double"), F.when(F.col("mean_level") > 0, 100 * F.col("y") / F.col("mean_level")).otherwise(0.0)).alias("vec")), "edge-points")
    clusters = grid_dbscan(pts, 2, reach, 3, ["symbol"]).where("label IS NOT NULL").select("id", F.col("label").alias("seg"))
    pts = pts.join(clusters, "id").select("symbol", "x", "y", "seg")
    seg_stats = pts.groupBy("symbol", "seg").agg(F.count(F.lit(1)).alias("n"), (F.max("x") - F.min("x")).alias("span"))
    kept = pts.join(seg_stats.where((F.col("n") >= min_points) & (F.col("span") >= min_span)), ["symbol", "seg"])
    ws = Window.partitionBy("symbol", "seg").orderBy("x")
    nxt = kept.withColumn("x2", F.lead("x").over(ws)).withColumn("y2", F.lead("y").over(ws))
    grid = nxt.select("symbol", "seg", F.explode(F.sequence("x", F.coalesce(F.col("x2") - 1, F.col("x")))).alias("gx"),
                      "x", "y", "x2", "y2")
    interp = grid.select("symbol", "seg", "gx", F.when(F.col("x2").isNull(), F.col("y")).otherwise(
        F.col("y") + (F.col("y2") - F.col("y")) * (F.col("gx") - F.col("x")) / (F.col("x2") - F.col("x"))).alias("gy"))
    keyed = interp.withColumn("k", F.concat_ws("|", "symbol", F.col("seg").cast("string")))
    smooth = lowpass(keyed, "k", "gx", "gy", 0.2, "sy")
    fit = smooth.groupBy("k").agg(F.regr_slope("sy", "gx").alias("b"), F.regr_intercept("sy", "gx").alias("a"),
                                  F.avg("sy").alias("level"), F.min("gx").alias("x0"), F.max("gx").alias("x1"),
                                  F.count(F.lit(1)).alias("days"))
    dev = smooth.join(fit, "k").groupBy("k", "level", "x0", "x1", "days", "b").agg(
        F.max(F.abs(F.col("sy") - (F.col("a") + F.col("b") * F.col("gx")))).alias("max_deviation"))
    parts = F.split("k", r"\|")
    number = F.row_number().over(Window.partitionBy(parts[0]).orderBy("x0", "k")) - 1
    return dev.select(parts[0].alias("symbol"), number.alias("segment"),
                      F.date_add(F.lit("2000-01-01").cast("date"), F.col("x0").cast("int")).alias("start_day"),
                      F.date_add(F.lit("2000-01-01").cast("date"), F.col("x1").cast("int")).alias("end_day"),
                      "days", F.col("b").alias("slope"), "max_deviation",
                      (F.col("max_deviation") > F.lit(max_deviation) * F.abs(F.col("level"))).alias("is_bent"))


def bent_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge segments in each symbol's close curve and whether they bend."""
    bars = load(spark, base, "price_bars").dropDuplicates(["symbol", "bar_time"])
    return bent_segments(bars.select("symbol", F.datediff(F.to_date("bar_time"), F.lit("2000-01-01")).alias("x"), F.col("Last").alias("y")))
