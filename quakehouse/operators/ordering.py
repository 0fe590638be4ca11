"""Skew-tolerant window functions.

``Window.partitionBy(key)`` sorts a whole group in one task, and one pinned event or one large feed
can be a third of the table. Skewed groups are therefore range-partitioned on the key and ordering
columns into evenly sized slices. Windows are evaluated per slice, and one aggregate row per slice
propagates the result across slice boundaries. All other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import materialize
from quakehouse.operators.sizing import repartition_by_row_count
from quakehouse.operators.skew import find_skewed_keys

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three parts so that it can be evaluated per slice.

    ``over`` applies the function over a window. ``condense`` aggregates one slice of a group to a
    single value. ``combine`` merges a row's result within its slice, the window result over the
    group's slice aggregates, and the aggregate of the row's own slice.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    condense: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column, Column], Column]


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null in a group's first row. ``value`` must be non-null."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.lag(column).over(window),
        condense=F.max_by,
        combine=lambda in_slice, cross_slice, _: F.coalesce(in_slice, cross_slice),
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null in a group's last row. ``value`` must be non-null."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.lead(column).over(window),
        condense=F.min_by,
        combine=lambda in_slice, cross_slice, _: F.coalesce(in_slice, cross_slice),
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum over the group's preceding rows, or null if they have no value."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.max(column).over(_rows_up_to(window, -1)),
        condense=lambda column, _: F.max(column),
        combine=lambda in_slice, cross_slice, _: F.greatest(in_slice, cross_slice),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the group's cumulative sum of an integer column, including the current row."""
    return _sum_up_to(value, Window.currentRow)


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> SlicedWindowFunction:
    """Return the number of rows in the group."""
    return _sum_up_to(F.lit(1), Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``.

    ``whole`` holds the groups that fit in one task, and ``sliced`` holds the skewed groups, if any.
    """

    whole: DataFrame
    sliced: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Slice skewed groups. Boundaries are nondeterministic, so the slices are materialized."""
        input_df = materialize(df.withColumn(_SLICE_COLUMN, F.lit(0)))
        group_cols = [_SLICE_COLUMN, *keys]
        row_count = input_df.count()
        skewed_keys_df = find_skewed_keys(input_df, group_cols)
        if skewed_keys_df is None:
            return cls(
                repartition_by_row_count(input_df, group_cols, row_count),
                None,
                tuple(keys),
                tuple(order),
            )
        join_cond = [
            input_df[name].eqNullSafe(skewed_keys_df[name]) for name in group_cols
        ]
        sliced_df = materialize(
            input_df.join(skewed_keys_df, join_cond, "left_semi")
            .repartitionByRange(*keys, *order)
            .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        whole_df = repartition_by_row_count(
            input_df.join(skewed_keys_df, join_cond, "left_anti"), group_cols, row_count
        )
        return cls(whole_df, sliced_df, tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """All rows, including the window columns added so far."""
        df = self.whole if self.sliced is None else self.whole.unionByName(self.sliced)
        return df.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for subsequent window functions. The slices stay valid for any subset."""
        sliced_df = (
            None if self.sliced is None else materialize(self.sliced.where(condition))
        )
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def measure(self, **measures: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function in ``measures``."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        in_slice_cols = {
            name: func.over(func.value, slice_window) for name, func in measures.items()
        }
        result = replace(self, whole=self.whole.withColumns(in_slice_cols))
        if self.sliced is None:
            return result
        combined_cols = {
            name: func.combine(F.col(name), F.col("_across")[name], F.col("_own")[name])
            for name, func in measures.items()
        }
        cross_slice_df = F.broadcast(self._carried_across_cuts(measures))
        sliced_df = (
            self.sliced.withColumns(in_slice_cols)
            .join(
                cross_slice_df,
                F.struct(_SLICE_COLUMN, *self.keys) == F.col("_piece"),
                "left",
            )
            .withColumns(combined_cols)
            .drop("_piece", "_across", "_own")
        )
        return replace(result, sliced=sliced_df)

    def _carried_across_cuts(
        self, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return the aggregates and cross-slice results for each slice of each skewed group.

        The result has fewer rows than the number of skewed keys plus the number of slices.
        """
        sort_key = F.struct(*self.order)
        slice_aggs = [
            func.condense(func.value, sort_key).alias(name)
            for name, func in measures.items()
        ]
        slice_aggs_df = self.sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            F.struct(*slice_aggs).alias("_own")
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        cross_slice_cols = [
            func.over(F.col("_own")[name], group_window).alias(name)
            for name, func in measures.items()
        ]
        return slice_aggs_df.select(
            F.struct(_SLICE_COLUMN, *self.keys).alias("_piece"),
            F.struct(*cross_slice_cols).alias("_across"),
            "_own",
        )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number over a total order without moving all rows to one partition."""
    numbered_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = (
        numbered_df.groupBy(_SLICE_COLUMN)
        .agg(F.min(output_col), F.count("*"))
        .collect()
    )
    offsets, next_row_number = [], 1
    for slice_id, min_id, row_count in sorted(slice_stats):
        offsets.append((slice_id, next_row_number - min_id))
        next_row_number += row_count
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{_SLICE_COLUMN} INT, _shift BIGINT"
    )
    return numbered_df.join(F.broadcast(offsets_df), _SLICE_COLUMN).select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def nearest_rank(size: Column, percent: int) -> Column:
    """Return a percentile's rank, ``ceil(size * percent / 100)``, in exact integer arithmetic."""
    return F.call_function("div", size * percent + 99, F.lit(100))


def _sum_up_to(value: Column, frame_end: int) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(_rows_up_to(window, frame_end)),
        condense=lambda column, _: F.sum(column),
        combine=lambda in_slice, cross_slice, slice_sum: in_slice
        + F.coalesce(cross_slice - slice_sum, F.lit(0)),
    )


def _rows_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
