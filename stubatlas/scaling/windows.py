"""Row numbers, running sums and lag/lead values over groups of any size.

A standard window sorts each group in a single task. Here, large groups are range-partitioned by their sort order
and windowed per range. Per-range totals then supply the carry-over from preceding or following ranges.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from stubatlas.scaling.skew import find_oversized_groups
from stubatlas.settings import WINDOW_ROWS_PER_TASK
from stubatlas.sources.storage import materialize


class RunningAggregate(NamedTuple):
    """A sum or nearest non-null value over the preceding or following rows, excluding the current row."""

    value: Column
    is_sum: bool = False
    looks_ahead: bool = False

    def over(self, value: Column | str, keys: list[str], order: list[str]) -> Column:
        frame = self._frame(keys, order)
        if self.is_sum:
            return coalesce(F.sum(value).over(frame), lit(0))
        return last(value, ignorenulls=True).over(frame)

    def total(self, value: str, order: list[str]) -> Column:
        """Return the partial aggregate of an entire range, to be carried over to other ranges."""
        if self.is_sum:
            return F.sum(value)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(value, when(isnotnull(value), struct(*order)))

    def combine(self, within_range: Column, carry: Column) -> Column:
        return (
            within_range + coalesce(carry, lit(0))
            if self.is_sum
            else coalesce(within_range, carry)
        )

    def _frame(self, keys: list[str], order: list[str]) -> WindowSpec:
        # Reverse the sort order to look ahead, because an UNBOUNDED FOLLOWING frame takes quadratic time.
        sort_cols = [desc(name) for name in order] if self.looks_ahead else order
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over all preceding rows. The first row gets 0."""
    return RunningAggregate(value, is_sum=True)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over all following rows. The last row gets 0."""
    return RunningAggregate(value, is_sum=True, looks_ahead=True)


def last_before(value: Column) -> RunningAggregate:
    """Select the last non-null value in the preceding rows."""
    return RunningAggregate(value)


def first_after(value: Column) -> RunningAggregate:
    """Select the first non-null value in the following rows."""
    return RunningAggregate(value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    fits: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order``. Keys must not be null.

    Group sizes are checked first. Set ``fits`` to skip the check if every group is known to fit in a single task.
    """
    rows = rows.withColumns({name: agg.value for name, agg in columns.items()})
    if not fits:
        rows = materialize(rows)
        if not find_oversized_groups(
            rows, keys, WINDOW_ROWS_PER_TASK.of(rows.sparkSession)
        ).isEmpty():
            return _aggregate_by_range_partition(rows, keys, order, columns)
    return rows.withColumns(
        {name: agg.over(name, keys, order) for name, agg in columns.items()}
    )


def with_row_number(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    name: str = "position",
    fits: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(
        rows, keys, order, fits, **{name: sum_before(lit(1))}
    ).withColumn(name, col(name) + 1)


def _aggregate_by_range_partition(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both consumers below see the same partition assignment.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    totals = partitioned.groupBy(*range_keys).agg(
        *(agg.total(name, order).alias(name) for name, agg in columns.items())
    )
    # Only groups that span a range boundary need a carry-over, which leaves at most two rows per partition.
    carryovers = totals.select(
        *range_keys,
        *(
            agg.over(name, keys, ["_range"]).alias(f"_carried_{name}")
            for name, agg in columns.items()
        ),
        count("*").over(Window.partitionBy(*keys)).alias("_n_ranges"),
    ).filter(col("_n_ranges") > 1)
    result_cols = {
        name: agg.combine(agg.over(name, range_keys, order), col(f"_carried_{name}"))
        for name, agg in columns.items()
    }
    return (
        partitioned.join(broadcast(carryovers), range_keys, "left")
        .withColumns(result_cols)
        .select(*rows.columns)
    )
