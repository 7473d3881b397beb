"""Time-ordered window operations per key that spread hot keys across multiple tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_micros
from tillhouse.functions.keys import bucket_index
from tillhouse.operators.skew import build_hot_key_condition, get_shuffle_partitions

# Hot keys are split into several time slices per shuffle partition so that hash partitioning spreads them evenly.
SLICES_PER_PARTITION = 16
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 10


def get_latest_rows(rows: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Return the latest row for each key by `ts_col`.

    Spark also applies the `row_number` limit before the shuffle, so each task emits one row per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(ts_col)))
    return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


@dataclass(frozen=True)
class KeyWindow:
    """A standard window partitioned by `key` and sorted by `order`, one or more non-null time columns."""

    key: Sequence[str]
    order: Sequence[str]

    def without_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplication hook for callers that ignore duplicates. A no-op here: only hot keys justify the shuffle."""
        return rows

    def with_previous(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add the previous row's values of the given columns under new names, or null for a key's first row."""
        return self._with_neighbour(rows, columns, F.lag)

    def with_next(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add the next row's values of the given columns under new names, or null for a key's last row."""
        return self._with_neighbour(rows, columns, F.lead)

    def with_position(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a one-based row number per key. Keys and timestamps must not be null."""
        return rows.withColumn(name, F.row_number().over(self._window()))

    def with_running(
        self, rows: DataFrame, name: str, agg_fn: Callable, backward: bool = False
    ) -> DataFrame:
        """Replace a column with its running sum, min or max, in reverse order if `backward`. Keys must not be null."""
        frame = (Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn(
            name, agg_fn(name).over(self._window(backward=backward).rowsBetween(*frame))
        )

    def _with_neighbour(
        self, rows: DataFrame, columns: dict[str, str], shift_fn: Callable
    ) -> DataFrame:
        window = self._window()
        return rows.withColumns(
            {name: shift_fn(column).over(window) for name, column in columns.items()}
        )

    def _window(self, *slice_cols: str, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.key, *slice_cols).orderBy(
            *map(F.desc if backward else F.asc, self.order)
        )


class SlicedKeyWindow(KeyWindow):
    """A `KeyWindow` for hot keys that runs per key and time `_slice`, then combines results across slice boundaries."""

    def without_copies(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def with_position(self, rows: DataFrame, name: str) -> DataFrame:
        running_count = F.sum("count").over(
            Window.partitionBy(*self.key).orderBy("_slice")
        )
        slice_counts = rows.groupBy(*self.key, "_slice").count()
        offsets = slice_counts.select(
            *self.key, "_slice", (running_count - F.col("count")).alias("_offset")
        )
        position = F.row_number().over(self._window("_slice")) + F.col("_offset")
        return (
            rows.join(offsets, [*self.key, "_slice"])
            .withColumn(name, position.cast("int"))
            .drop("_offset")
        )

    def with_running(
        self, rows: DataFrame, name: str, agg_fn: Callable, backward: bool = False
    ) -> DataFrame:
        # Seed each slice with an extra row holding the aggregate of all preceding slices.
        direction = F.desc if backward else F.asc
        preceding = (
            Window.partitionBy(*self.key)
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_aggs = rows.groupBy(*self.key, "_slice").agg(agg_fn(name).alias(name))
        seed_rows = slice_aggs.withColumns(
            {name: agg_fn(name).over(preceding), "_carried": F.lit(True)}
        )
        slice_window = Window.partitionBy(*self.key, "_slice").orderBy(
            F.desc("_carried"), *map(direction, self.order)
        )
        running_agg = agg_fn(name).over(
            slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        combined = rows.unionByName(seed_rows, allowMissingColumns=True).withColumn(
            name, running_agg
        )
        return combined.filter(F.col("_carried").isNull()).drop("_carried")

    def _with_neighbour(
        self, rows: DataFrame, columns: dict[str, str], shift_fn: Callable
    ) -> DataFrame:
        slice_window = self._window("_slice")
        # The struct distinguishes an adjacent row with null values from a missing row.
        value_struct = F.struct(*columns.values())
        rows = rows.withColumns(
            {
                "_near": shift_fn(value_struct).over(slice_window),
                "_position": F.row_number().over(slice_window),
                "_last": F.lead(F.lit(False), default=True).over(slice_window),
            }
        )
        # Interior rows are already resolved and stay in their slice. A key's boundary rows share one window partition.
        interior_slice = F.when(
            (F.col("_position") > 1) & ~F.col("_last"), F.col("_slice")
        )
        boundary_window = Window.partitionBy(*self.key, interior_slice).orderBy(
            "_slice", "_position"
        )
        neighbour = F.coalesce("_near", shift_fn(value_struct).over(boundary_window))
        values = {name: F.col("_near")[column] for name, column in columns.items()}
        return (
            rows.withColumn("_near", neighbour)
            .withColumns(values)
            .drop("_near", "_position", "_last")
        )


def apply_skew_aware_window(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, KeyWindow], DataFrame],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` with a `KeyWindow` for non-skewed keys and a `SlicedKeyWindow` for hot keys.

    If `key` is empty, all rows form one global window, which is always sliced.
    """

    def apply_sliced(hot_rows: DataFrame) -> DataFrame:
        return transform(
            add_time_slices(hot_rows, *order), SlicedKeyWindow(key, order)
        ).drop("_slice")

    if not key:
        return apply_sliced(rows)
    is_hot = build_hot_key_condition(rows, key, skewed_like)
    if is_hot is None:
        return transform(rows, KeyWindow(key, order))
    return transform(rows.filter(~is_hot), KeyWindow(key, order)).unionByName(
        apply_sliced(rows.filter(is_hot))
    )


def add_time_slices(rows: DataFrame, *ts_cols: str) -> DataFrame:
    """Add a `_slice` index that increases with `ts_cols`.

    Slice boundaries are sampled from the data, so bursts are split too, as are rows tied on the first time column.
    """
    num_slices = min(SLICES_PER_PARTITION * get_shuffle_partitions(rows), MAX_SLICES)
    df = rows.withColumn("_times", F.array(*map(epoch_micros, ts_cols)))
    samples = (
        df.select("_times", F.rand(seed=0).alias("draw"))
        .orderBy("draw")
        .take(SAMPLES_PER_SLICE * num_slices)
    )
    boundaries = sorted(sample[0] for sample in samples)[
        SAMPLES_PER_SLICE::SAMPLES_PER_SLICE
    ]
    # Wrap the timestamps in an array so they are evaluated once rather than at every step of the search.
    slice_index = F.transform(
        F.array("_times"), lambda ts: bucket_index(ts, boundaries, "array<bigint>")
    )[0]
    return df.select(*rows.columns, slice_index.alias("_slice"))
