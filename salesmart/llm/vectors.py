"""Sums of fixed-size count vectors over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

FAN_IN = 64


def summed(vectors: DataFrame, partitions: int | None = None) -> np.ndarray | None:
    """Sum of the int64 vectors in the binary column ``vector``, or None without rows.

    Vectors are added in levels of 64 partitions.  A task holds a running sum and one
    batch of vectors, and the driver gets the total.  Each partition must have one vector at most.
    ``partitions`` says how many there are at most; counting them would run the shuffles before ``vectors`` once more.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for value in batch["vector"]:
                vector = np.frombuffer(value, np.int64)
                total = vector.copy() if total is None else total + vector
        if total is not None:
            yield pd.DataFrame({"vector": [total.tobytes()]})

    partitions = partitions or vectors.rdd.getNumPartitions()
    while partitions > 1:
        partitions = -(-partitions // FAN_IN)
        vectors = vectors.repartition(partitions).mapInPandas(add, "vector binary")
    total = vectors.first()
    return None if total is None else np.frombuffer(total.vector, np.int64)
