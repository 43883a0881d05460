"""Consecutive global ranks without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in the given order.

    The sort is a distributed range sort; consecutive numbers come from ``zipWithIndex``, which only
    counts rows per partition on the driver, so no partition has to hold all rows.
    """
    ordered = df.orderBy(*order)
    schema = T.StructType(ordered.schema.fields + [T.StructField(name, T.LongType(), False)])
    rdd = ordered.rdd.zipWithIndex().map(lambda ri: tuple(ri[0]) + (ri[1] + 1,))
    return df.sparkSession.createDataFrame(rdd, schema)
