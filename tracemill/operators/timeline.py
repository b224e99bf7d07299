"""Ordered window functions that stay exact and parallel on skewed data.

A Spark window sorts all rows of a key in one task. ``Timeline`` uses a plain window when no key is hot.
Hot keys are range partitioned into slices, which are windowed in separate tasks. Each slice is also
aggregated to one summary row, and a small window over the summaries gives each slice its carry-over
from the others: the adjacent row, the running sum or the last non-null value.

    timeline = Timeline(events, ["machine_id"], ["event_time", "seq"])
    timeline.annotate(events, until=Lead("event_time"), capacity=LastNonNull("capacity_cpu"))
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from copy import copy
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
)

from tracemill.functions.columns import as_column, named
from tracemill.operators.keyed import null_safe_join
from tracemill.operators.skew import SkewSample, estimate_key_sizes, sample_if_skewed
from tracemill.scratch import materialize, ensure_materialized
from tracemill.session import TASK_ROWS, estimate_num_partitions

_SLICE_BOUNDARIES_COL = "_cuts"
_POSITION_COL = "_position"


class BoundaryAggregates:
    """Aggregates that return the first or last value of a slice, respecting the sort direction."""

    def __init__(self, backwards: bool):
        self._earliest, self._latest = (
            (max_by, min_by) if backwards else (min_by, max_by)
        )

    def first(self, value: Column) -> Column:
        return self._earliest(value, _POSITION_COL)

    def last(self, value: Column) -> Column:
        return self._latest(value, _POSITION_COL)

    def last_known(self, value: Column) -> Column:
        return self._latest(value, when(value.isNotNull(), col(_POSITION_COL)))


def _running_frame(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WindowFunction(ABC):
    """Base class for window functions that can be computed per slice and merged across a key."""

    def __init__(self, value: Column | str):
        self.value = as_column(value)

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function within a single window partition."""

    def contribution(self, window: WindowSpec) -> Column:
        """Return the per-row input to the slice summary."""
        return self.value

    @abstractmethod
    def summary(
        self, contribution: Column, boundary_aggs: BoundaryAggregates
    ) -> Column:
        """Aggregate a slice to a single summary value."""

    @abstractmethod
    def beyond(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the slice summaries of its key."""

    @abstractmethod
    def stitched(self, window: WindowSpec, carry: Column) -> Column:
        """Merge the slice-local result with ``carry``, which is null for keys that are not split."""


class Lag(WindowFunction):
    """The previous row's value, or null on the first row."""

    _shift = staticmethod(lag)

    def within(self, window):
        return self._shift(self.value).over(window)

    def summary(self, contribution, boundary_aggs):
        return boundary_aggs.last(contribution)

    def beyond(self, summary, summary_window):
        return self._shift(summary).over(summary_window)

    def stitched(self, window, carry):
        has_adjacent_row = self._shift(lit(True)).over(window)
        return when(has_adjacent_row, self.within(window)).otherwise(carry)


class Lead(Lag):
    """The next row's value, or null on the last row."""

    _shift = staticmethod(lead)

    def summary(self, contribution, boundary_aggs):
        return boundary_aggs.first(contribution)


class _RunningAggregate(WindowFunction):
    """A cumulative aggregate that includes the current row if ``inclusive`` is true."""

    def __init__(self, value: Column | str, inclusive: bool = True):
        super().__init__(value)
        self.inclusive = inclusive

    @abstractmethod
    def aggregate(self, value: Column) -> Column:
        """Return the aggregate expression. It must give the same result over slice summaries as over their rows."""

    def within(self, window):
        return self.aggregate(self.value).over(_running_frame(window, self.inclusive))

    def summary(self, contribution, boundary_aggs):
        return self.aggregate(contribution)

    def beyond(self, summary, summary_window):
        return self.aggregate(summary).over(
            _running_frame(summary_window, inclusive=False)
        )


class RunningSum(_RunningAggregate):
    """The cumulative sum, which is null until the first non-null value."""

    def aggregate(self, value):
        return F.sum(value)

    def stitched(self, window, carry):
        local_sum = self.within(window)
        return coalesce(local_sum + carry, local_sum, carry)


class RowNumber(RunningSum):
    """The 1-based row number within the key, as a bigint."""

    def __init__(self):
        super().__init__(lit(1))


class RunningMax(_RunningAggregate):
    """The cumulative maximum."""

    def aggregate(self, value):
        return F.max(value)

    def stitched(self, window, carry):
        return greatest(self.within(window), carry)


class LastNonNull(_RunningAggregate):
    """The most recent non-null value (forward fill)."""

    def aggregate(self, value):
        return F.last(value, ignorenulls=True)

    def summary(self, contribution, boundary_aggs):
        return boundary_aggs.last_known(contribution)

    def stitched(self, window, carry):
        return coalesce(self.within(window), carry)


class KeyAggregate(WindowFunction):
    """An aggregate over all rows of the key: ``F.sum`` (the default), ``F.min`` or ``F.max``."""

    def __init__(
        self, value: Column | str, aggregate_fn: Callable[[Column], Column] = F.sum
    ):
        super().__init__(value)
        self.aggregate = aggregate_fn

    def within(self, window):
        return self.aggregate(self.value).over(_unbounded_frame(window))

    def summary(self, contribution, boundary_aggs):
        return self.aggregate(contribution)

    def beyond(self, summary, summary_window):
        return self.aggregate(summary).over(_unbounded_frame(summary_window))

    def stitched(self, window, carry):
        return coalesce(carry, self.within(window))


class CollectSet(KeyAggregate):
    """An array of the key's distinct non-null values. Intended for low-cardinality columns such as codes, not IDs."""

    def __init__(self, value: Column | str):
        super().__init__(value, collect_set)

    def beyond(self, summary, summary_window):
        return array_distinct(flatten(super().beyond(summary, summary_window)))


class TrailingValues(WindowFunction):
    """The previous ``length`` values of a non-null column, most recent first, as a null-padded array."""

    def __init__(self, value: Column | str, length: int):
        super().__init__(value)
        self.length = length

    def within(self, window):
        return array(
            *[
                lag(self.value, offset).over(window)
                for offset in range(1, self.length + 1)
            ]
        )

    def contribution(self, window):
        return array_compact(array_prepend(self.within(window), self.value))

    def summary(self, contribution, boundary_aggs):
        return boundary_aggs.last(contribution)

    def beyond(self, summary, summary_window):
        return flatten(
            reverse(
                collect_list(summary).over(summary_window.rowsBetween(-self.length, -1))
            )
        )

    def stitched(self, window, carry):
        local_values = self.within(window)
        padded = concat(
            array_compact(local_values), carry, array_repeat(lit(None), self.length)
        )
        return when(carry.isNull(), local_values).otherwise(
            F.slice(padded, 1, self.length)
        )


class Timeline:
    """A skew-aware window specification: partition keys, sort order and slice boundaries for hot keys.

    Boundaries are sampled from ``source``, which should be deterministic and cheap to scan. They can
    be reused for any DataFrame with the same key and order columns. Nulls sort first, and null keys
    are treated like any other key. The order of rows that tie on ``order`` is nondeterministic.
    """

    _serial_numbers = count()

    def __init__(self, source: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._columns_cut_by = len(self.order)
        self._source = source
        self._source_moment = [*self.keys, *self.order[:1]]
        self._backwards = False
        self._slice = f"_slice_{next(self._serial_numbers)}"
        self._sizes = estimate_key_sizes(source, self.keys)
        self._sample = sample_if_skewed(
            source, self.keys, self._sizes, TASK_ROWS.of(source.sparkSession)
        )
        self._cuts = self._choose_cuts(self._sample) if self._sample else None

    @property
    def is_cut(self) -> bool:
        """Whether any key is hot."""
        return self._cuts is not None

    def annotate(self, df: DataFrame, /, **steps: WindowFunction) -> DataFrame:
        """Add or replace one column for each window function in ``steps``."""
        if not self.is_cut:
            window = self._window(self.keys, self.order)
            return df.withColumns(
                {name: step.within(window) for name, step in steps.items()}
            )

        sliced_df = self.pin(df)
        slice_key = [*self.keys, self._slice]
        # Safe to broadcast: one row per slice of a hot key, bounded by the number of tasks.
        carry_df = self._look_beyond_slices(
            sliced_df, {f"_beyond_{name}": step for name, step in steps.items()}
        )
        joined_df = null_safe_join(
            self._deal(sliced_df, slice_key), broadcast(carry_df), slice_key, "left"
        )
        window = self._window(slice_key, self.order)
        merged_cols = {
            name: step.stitched(window, col(f"_beyond_{name}"))
            for name, step in steps.items()
        }
        return joined_df.withColumns(merged_cols).select(
            *dict.fromkeys([*df.columns, *steps])
        )

    def pin(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices so chained ``annotate`` calls share one shuffle even when hot keys are split.

        The slice ID is kept in a helper column, so select the columns you need at the end of the chain.
        """
        if not self.is_cut or self._slice in df.columns:
            return df
        if df is not self._source:
            df = materialize(df)
        if self.keys:
            df = null_safe_join(df, broadcast(self._cuts), self.keys, "left")
        else:
            df = df.withColumn(_SLICE_BOUNDARIES_COL, self._cuts.scalar())

        # Binary search the key's slice boundaries, one bit at a time. Keys without boundaries get a null slice ID.
        first_slice = when(col(_SLICE_BOUNDARIES_COL).isNotNull(), 0)
        df = df.withColumns(
            {
                _POSITION_COL: self._position(self._columns_cut_by),
                self._slice: first_slice,
            }
        )
        for bit in reversed(range(self._sample.slice_count.bit_length())):
            candidate_slice = f"{self._slice} + {2**bit}"
            boundary_reached = f"try_element_at({_SLICE_BOUNDARIES_COL}, {candidate_slice}) <= {_POSITION_COL}"
            df = df.withColumn(
                self._slice,
                expr(f"IF({boundary_reached}, {candidate_slice}, {self._slice})"),
            )
        # The explode stops Spark from inlining the search into later filters, where it would triple in size per step.
        return df.drop(_SLICE_BOUNDARIES_COL, _POSITION_COL).withColumn(
            self._slice, explode(array(self._slice))
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition so that a grouping on a superset of the keys shares its shuffle with the following window.

        Each task then holds its rows in several hash tables and a sort, using many times the compressed size
        that Spark uses to coalesce partitions. The partition count is therefore based on the source row count.

        With a hot key, the grouping gets its own shuffle on the keys and the first order column. If that
        combination is also skewed, repartitioning is skipped so partial aggregation runs before any shuffle.
        """
        if self._fits_one_task:
            return df if self.is_cut else df.repartition(*self.keys)
        if not self.is_cut:
            return self._deal(df, self.keys)
        if sample_if_skewed(self._source, self._source_moment):
            return df
        return self._deal(df, [*self.keys, *self.order[:1]])

    def backwards(self) -> "Timeline":
        """Return a copy with the sort order reversed, so ``LastNonNull`` finds the next non-null value."""
        timeline = copy(self)
        timeline._backwards = not self._backwards
        return timeline

    def ordered_by(self, *order: str) -> "Timeline":
        """Return a copy whose order columns are renamed or extended with tie-breakers."""
        timeline = copy(self)
        timeline.order = list(order)
        return timeline

    @property
    def _fits_one_task(self) -> bool:
        return self._sizes.total <= TASK_ROWS.of(self._source.sparkSession)

    def _deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys``, sized by the source row count. Spark skips the shuffle if it is redundant."""
        if self._fits_one_task:
            return df
        return df.repartition(
            estimate_num_partitions(df.sparkSession, round(self._sizes.total)), *keys
        )

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *(map(desc, order) if self._backwards else order)
        )

    def _position(self, column_count: int | None = None) -> Column:
        return struct(
            *named(
                {
                    f"_{index}": name
                    for index, name in enumerate(self.order[:column_count])
                }
            )
        )

    def _choose_cuts(self, sample: SkewSample) -> DataFrame:
        """Return the sorted slice boundaries for each hot key. Each boundary starts a new slice."""
        window = self._window(self.keys, [_POSITION_COL])
        boundaries = (
            sample.rows.select(*self.keys, self._position().alias(_POSITION_COL))
            .withColumns(
                {
                    "_place": row_number().over(window),
                    "_size": F.count("*").over(_unbounded_frame(window)),
                }
            )
            .filter(
                (col("_size") > sample.hot_above)
                & (col("_place") % sample.rows_per_slice == 0)
            )
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(_POSITION_COL)).alias(_SLICE_BOUNDARIES_COL))
        )
        return materialize(boundaries)

    def _look_beyond_slices(
        self, sliced_df: DataFrame, steps: dict[str, WindowFunction]
    ) -> DataFrame:
        slice_key = [*self.keys, self._slice]
        slice_window = self._window(slice_key, self.order)
        summary_window = self._window(self.keys, [self._slice])
        boundary_aggs = BoundaryAggregates(self._backwards)
        contributions = {
            name: step.contribution(slice_window) for name, step in steps.items()
        }
        summaries = (
            sliced_df.filter(col(self._slice).isNotNull())
            .withColumns({_POSITION_COL: self._position(), **contributions})
            .groupBy(*slice_key)
            .agg(
                *named(
                    {
                        name: step.summary(col(name), boundary_aggs)
                        for name, step in steps.items()
                    }
                )
            )
        )
        carry_cols = {
            name: step.beyond(col(name), summary_window) for name, step in steps.items()
        }
        return materialize(summaries.withColumns(carry_cols))


def annotate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **steps: WindowFunction
) -> DataFrame:
    """Materialize ``df`` and apply ``Timeline.annotate``. Use for DataFrames that are expensive to recompute."""
    df = ensure_materialized(df)
    return Timeline(df, keys, order).annotate(df, **steps)
