"""Ordered folds: per-key recurrences that no window function can express.

Rows are hash-partitioned by key and sorted within each partition by (key, order); a pandas kernel
then walks the partition's Arrow batches in order and carries its state across batch boundaries.
Memory is bounded by the batch size, never by the size of a key, and the work for many keys runs in
parallel over partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def fold_sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                kernel: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema,
                partitions: int | None = None) -> DataFrame:
    """Apply ``kernel`` to each partition's batches, rows sorted by ``keys`` then ``order``."""
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parts.sortWithinPartitions(*keys, *order).mapInPandas(kernel, schema)
