"""Reading the input tables, with declared schemas for the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D12 = T.DecimalType(12, 2)

# Declared schemas of the raw exports; reading with them avoids inference and fixes the types.
SCHEMAS: dict[str, T.StructType] = {
    "bookings": T.StructType([
        T.StructField("booking_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("booking_is_cancelled", T.BooleanType()),
        T.StructField("booking_creation", T.TimestampNTZType()),
        T.StructField("booking_dep_date", T.TimestampNTZType()),
        T.StructField("booking_dest_date", T.TimestampNTZType()),
        T.StructField("booking_price", D12),
        T.StructField("additional_travel_insurance_price", D12),
        T.StructField("additional_deductible_insurance_price", D12),
        T.StructField("booking_supplier_commission", D12),
        T.StructField("additional_travel_insurance_commission", D12),
        T.StructField("additional_deductible_insurance_commission", D12),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "packets": T.StructType([
        T.StructField("capture_id", T.StringType()),
        T.StructField("no", T.LongType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("tcp_flags", T.StringType()),
        T.StructField("info", T.StringType()),
        T.StructField("capture_label", T.StringType()),
    ]),
    "logons": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user", T.StringType()),
        T.StructField("pc", T.StringType()),
        T.StructField("action", T.StringType()),
    ]),
    "price_bars": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Last", T.DoubleType()),
        T.StructField("ATR", T.DoubleType()),
        T.StructField("FractalSell", T.DoubleType()),
        T.StructField("FractalWk", T.DoubleType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` from folder ``base``; with ``declared`` the schema above is imposed."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
