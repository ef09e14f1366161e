"""Run one pass of an iterative fit: compute partial matrices in each task and sum them with Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Tried in each pass, from a Newton step (0) to a reweighted least squares step (1), which never increases the loss.
DAMPING_FACTORS = (0.0, 0.001, 0.01, 0.03, 0.1, 0.3, 1.0)


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not reach its tolerance within the maximum number of passes."""


def sum_over_batches(
    df: DataFrame,
    summarize_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``summarize_batch`` to each Arrow batch of ``df`` and sum the results.

    Each task sums its own batches and a shuffle combines the partial sums, so the driver collects one
    array of the given ``shape`` regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(summarize_batch, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "slot BIGINT, value DOUBLE")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return result
