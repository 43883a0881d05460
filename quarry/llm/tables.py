"""Helpers the text operators share: table paths and Arrow batches seen as byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import written


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_bytes(column: str = "text"):
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary")).alias(column)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into parts of about ``max_bytes`` of text (one longer text stays whole).

    Yields the part, the bytes of its texts laid end to end, and the offsets where each text starts
    (one more offset closes the last text).
    """
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            part = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[part[0]:part[-1]], part - part[0]
            first = last


def located(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` written to shared storage, in the struct ``doc``, each with a locator ``row``."""
    return written(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "located-documents")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``located`` rows whose locator is not in ``dropped``; ids may be missing or shared."""
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")


def unused(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
