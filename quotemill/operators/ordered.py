"""Lag, lead and running aggregates over ordered groups of any size.

A plain window sends a whole group to one task. This module splits large groups into consecutive slices and runs the
window within each slice. State is propagated between slices through a one-row summary of each. Slice boundaries only
affect load balancing; the results always match those of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from quotemill.workspace import get_parallelism

MIN_SLICE_ROWS = 25_000
MAX_SLICES = 32_768

_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be evaluated per slice.

    ``within`` evaluates the function over one slice. ``summary`` aggregates a slice, given its sort key.
    ``carried`` runs over a group's summaries, and ``combined`` merges its result with that of ``within``.
    ``misled_by_copies`` means that rows must be deduplicated before the scan rather than after it.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]
    misled_by_copies: bool = False


def previous(value: Column) -> Scan:
    """Build a scan for the previous row's ``value`` (null in the first row). Wrap nullable values in a struct."""
    return _offset_scan(value, lag, max_by)


def lead_scan(value: Column) -> Scan:
    """Build a scan for the next row's ``value`` (null in the last row). Wrap nullable values in a struct."""
    return replace(_offset_scan(value, lead, min_by), misled_by_copies=True)


def running_max(value: Column) -> Scan:
    """Build a scan for the maximum non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda _: F.max(value),
        carried=lambda summary, window: F.max(summary).over(
            _cumulative_window(window, -1)
        ),
        combined=greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over all preceding rows (zero in the first row)."""
    return Scan(
        within=lambda window: zeroifnull(
            F.sum(value).over(_cumulative_window(window, -1))
        ),
        summary=lambda _: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, -1)
        ),
        combined=lambda partial_sum, carry: partial_sum + zeroifnull(carry),
        misled_by_copies=True,
    )


def ordered_scan(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    drop_copies: bool = False,
) -> DataFrame:
    """Add a column for each of ``scans``, partitioned by ``key_cols`` and computed in ascending ``order``.

    Keys must not be null; with no key columns, all rows form one group. With ``drop_copies``, rows with the same
    key and order values are treated as duplicates, and only one of them is kept.
    """
    bounds = _SliceBounds.sampled_from(df, key_cols, order)
    if drop_copies and (
        (bounds and bounds.repeated)
        or any(scan.misled_by_copies for scan in scans.values())
    ):
        # Duplicates cannot be split across slices, so deduplicate before the shuffle. Otherwise the window does it.
        df, drop_copies = df.distinct(), False

    sort_key = struct(*order)
    sliced_df = bounds.with_slice(df) if bounds else df
    slice_window = Window.partitionBy(
        *(["_slice"] if bounds else []), *key_cols
    ).orderBy(*order)
    partial_results = {name: scan.within(slice_window) for name, scan in scans.items()}
    is_duplicate = (
        lag(sort_key).over(slice_window).eqNullSafe(sort_key)
        if drop_copies
        else lit(False)
    )
    scanned_df = sliced_df.withColumns(
        {**partial_results, "_is_copy": is_duplicate}
    ).filter("NOT _is_copy")
    if not bounds:
        return scanned_df.select(*df.columns, *scans)

    summary_window = Window.partitionBy(*key_cols).orderBy("_slice")
    carry_df = (
        bounds.with_slice(df.filter(bounds.is_cut))
        .groupBy("_slice", *key_cols)
        .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        .withColumns(
            {
                f"_{name}": scan.carried(col(name), summary_window)
                for name, scan in scans.items()
            }
        )
        .drop(*scans)
    )
    results = [
        scan.combined(col(name), col(f"_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return scanned_df.join(carry_df, ["_slice", *key_cols], "left").select(
        *df.columns, *results
    )


@dataclass(frozen=True)
class _SliceBounds:
    """Slice boundaries, stored in the sorted array ``bounds`` of length ``size``.

    ``point`` is a row's range key: its group hash followed by its order values. ``is_cut`` is true if the row's
    group contains a boundary. ``repeated`` is true if a single range key has more rows than fit in one slice.
    """

    point: Column
    bounds: Column
    size: int
    is_cut: Column
    repeated: bool

    @classmethod
    def sampled_from(
        cls, df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
    ) -> _SliceBounds | None:
        """Pick evenly spaced boundaries from a sample, as in range partitioning. Return None if no group is large.

        The number of boundaries is capped at roughly ``MAX_SLICES``, regardless of table size.
        """
        row_count = df.count()
        num_slices = min(
            _SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICES
        )
        rows_per_slice = max(MIN_SLICE_ROWS, row_count // num_slices)
        if row_count <= rows_per_slice:
            return None

        group = xxhash64(lit(0), *key_cols)
        range_key = struct(group.alias("_group"), *order)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.sample(fraction=stride / rows_per_slice, seed=0).select(
            range_key.alias("point")
        )
        rank = row_number().over(Window.partitionBy("point._group").orderBy("point"))
        bounds_df = sample_df.withColumn("rank", rank).filter(col("rank") % stride == 0)
        rows = bounds_df.select("point._group", to_json("point")).collect()
        if not rows:
            return None
        groups, json_keys = map(set, zip(*rows, strict=True))
        key_type = sample_df.schema["point"].dataType.toNullable()
        # One JSON literal is much faster to add to the plan than thousands of separate ones, and is constant-folded.
        bounds = sort_array(
            from_json(lit(f"[{','.join(sorted(json_keys))}]"), ArrayType(key_type))
        )
        return cls(
            range_key.cast(key_type),
            bounds,
            len(json_keys),
            group.isin(sorted(groups)),
            len(json_keys) < len(rows),
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or below the row's range key (constant in an unsplit group).

        Uses a binary search with one projection per step so that code generation covers the whole search.
        """
        slice_index = col("_slice")
        df = df.withColumns({"_point": self.point, "_slice": lit(0)})
        for bit in reversed(range(self.size.bit_length())):
            bound_reached = get(self.bounds, slice_index + ((1 << bit) - 1)) <= col(
                "_point"
            )
            df = df.withColumn(
                "_slice", slice_index + when(bound_reached, 1 << bit).otherwise(0)
            )
        return df.drop("_point")


def _offset_scan(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[..., Column],
) -> Scan:
    return Scan(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combined=coalesce,
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
