import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.sources.sinks import merge_partitions


def test_a_stopped_load_keeps_what_was_stored(spark, tmp_path):
    target, schema = str(tmp_path / "table"), "id long, day string"
    merge_partitions(spark, target, spark.createDataFrame([(1, "a"), (2, "b")], schema), ["id"], "day")
    new = spark.createDataFrame([(2, "b"), (3, "a"), (4, "b"), (4, "b")], schema)
    with pytest.raises(Exception, match="stopped"):
        broken = new.withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")))
        merge_partitions(spark, target, broken, ["id"], "day")
    assert {1, 2} <= {r.id for r in spark.read.parquet(target).collect()}
    for _ in range(2):
        merge_partitions(spark, target, new, ["id"], "day")
        assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4]
