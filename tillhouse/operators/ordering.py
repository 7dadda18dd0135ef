"""Row numbering and running aggregates over groups too large for one task.

A window function processes a whole group in one task. These operators range-partition the rows
evenly, compute within each range, and combine the results using one summary row per range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.skew import detect_hot_keys
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Number all rows from ``after + 1`` without gaps. ``order`` must be unique per row."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition. Generated IDs are consecutive within a partition.
    range_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in range_stats), initial=after + 1)
    offsets = [0] * (range_stats[-1][0] + 1 if range_stats else 1)
    for (partition_id, first_serial, _), start in zip(range_stats, starts):
        offsets[partition_id] = start - first_serial
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return partitioned.withColumn(output_col, F.col("_serial") + offset).drop(
        "_range", "_serial"
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows in a group, or over the following rows.

    ``aggregate`` must give the same result when applied to its own partial results, as ``sum``,
    ``min`` and ``max`` do. The result is null when the window frame is empty.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    successors: bool = False


def count_preceding_rows() -> RunningAggregate:
    """Return an aggregate that counts the preceding rows; null for the first row."""
    return RunningAggregate(F.sum, F.lit(1))


def previous_row(order: Sequence[str], *columns: str) -> RunningAggregate:
    """Return an aggregate that gives the previous row's ``order`` and ``columns`` as a struct."""
    return RunningAggregate(F.max, F.struct(*order, *columns))


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, or globally if ``keys`` is empty.

    ``order`` is ascending and must be unique within a group. Only hot keys are range-partitioned;
    the other groups use a plain window. If given, ``sized_like`` is used to detect hot keys. It
    should be cheaper to read than ``rows`` and have at least as many rows per key.
    """
    if not keys:
        return _aggregate_by_range(rows, keys, order, measures)
    sizing_df = rows if sized_like is None else sized_like
    # Any group beyond this limit is only a fraction of a task's normal input.
    (is_hot,) = detect_hot_keys(
        sizing_df, [keys], most=4 * get_shuffle_partitions(rows.sparkSession)
    )
    window_cols = _build_window_columns(keys, order, measures)
    if is_hot is None:
        return rows.withColumns(window_cols)
    hot_rows = _aggregate_by_range(rows.where(is_hot), keys, order, measures)
    return rows.where(~is_hot).withColumns(window_cols).unionByName(hot_rows)


def count_smaller(
    rows: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows ``equal`` to and ``smaller`` than each distinct value in a group."""
    value_counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    smaller = RunningAggregate(F.sum, F.col("equal"))
    running_counts = with_running(
        value_counts, keys, [value_col], sized_like=rows, smaller=smaller
    )
    return running_counts.fillna(0, ["smaller"])


def _aggregate_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates over large groups. Assumes at most a few per shuffle partition."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    chunk_cols = {
        "_range": F.spark_partition_id(),
        "_group": F.struct(*keys) if keys else F.lit(0),
    }
    chunks = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order).withColumns(chunk_cols)
    )

    partials = chunks.groupBy(*chunk_cols).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    merge_measures = {
        name: replace(measure, value=F.col(name)) for name, measure in measures.items()
    }
    carryover = partials.withColumns(
        _build_window_columns(["_group"], ["_range"], merge_measures)
    )

    local_cols = _build_window_columns(list(chunk_cols), order, measures)
    combined_cols = {
        name: _COMBINE[measure.aggregate](local_cols[name], F.col(name))
        for name, measure in measures.items()
    }
    # Safe to broadcast: the number of chunks is at most the number of groups plus ranges.
    joined = chunks.repartitionById(num_partitions, "_range").join(
        F.broadcast(carryover), list(chunk_cols)
    )
    return joined.withColumns(combined_cols).select(*rows.columns, *measures)


def _build_window_columns(
    keys: Sequence[str], order: Sequence[str], measures: dict[str, RunningAggregate]
) -> dict[str, Column]:
    return {
        name: measure.aggregate(measure.value).over(
            _exclusive_window(keys, order, measure)
        )
        for name, measure in measures.items()
    }


def _exclusive_window(
    keys: Sequence[str], order: Sequence[str], measure: RunningAggregate
) -> WindowSpec:
    # Spark recomputes an unbounded following frame for every row, so reverse the sort order and
    # use an unbounded preceding frame instead.
    direction = F.desc if measure.successors else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


_COMBINE: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}
