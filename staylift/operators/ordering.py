"""Exact ranks and running sums within groups of any size.

A window partitioned by group would sort each group in one task. Instead, rows are range-partitioned
into *cells*: contiguous key ranges small enough for one task. Cell assignment depends only on row
values and checkpointed cell bounds, so it is deterministic across task retries. One map-side
aggregation computes per-cell totals, a window over those computes each cell's offsets, and rows are
only sorted within a cell. Cells that contain no requested rank are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staylift.frames import broadcast_if_small, checkpointed, null_safe_join
from staylift.functions.numeric import safe_ratio
from staylift.functions.sql import any_of, array_of, exprs, partition_by, quote

CELL_ROWS = 250_000

# Number of initial cells between 0 and 1. Use the coarse grid when all rows are sorted anyway, and
# the fine grid when narrow cells allow most rows to be pruned.
COARSE_GRID = 16
FINE_GRID = 1024

# Splitting an oversized cell narrows a key's range at least 16-fold, so 64-bit keys are exhausted
# well before this depth. The limit only stops the loop for infinite keys and never affects results.
_MAX_DEPTH = 64


class Ordering:
    """A distributed sort of each group's rows in ascending order of `keys`.

    Args:
        df: the input rows. They are scanned more than once, so an expensive or non-deterministic
            DataFrame should be materialized first.
        by: the grouping columns; empty for a global ordering.
        keys: non-null integer or double sort keys; negate one for descending order. Rows tied on
            all keys are ordered arbitrarily and stay in one cell, so the last key should be unique.
        sums: expressions to compute running sums of, keyed by output column name.
        grid: see `COARSE_GRID` and `FINE_GRID`.
        cell_rows: the number of rows above which a cell is split.

    Rows are returned with their 1-based `rank`, `group_rows` and the running `sums`, which
    include the current row.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        keys: Sequence[str],
        sums: Mapping[str, str] | None = None,
        grid: int = COARSE_GRID,
        cell_rows: int = CELL_ROWS,
    ) -> None:
        self._columns = [quote(name) for name in df.columns]
        self._by = list(by)
        self._keys = [f"_key{index}" for index in range(len(keys))]
        self._sums = dict(sums or {})
        self._cell = ["_cell0"]
        self._rows = df.selectExpr(
            "*", *(f"{key} AS {name}" for key, name in zip(keys, self._keys))
        ).selectExpr("*", f"{_grid_cell('_key0', grid)} AS _cell0")

        splittable = any_of(f"{key}_min < {key}_max" for key in self._keys)
        is_oversized = f"cell_rows > {cell_rows} AND {splittable}"
        while True:
            totals = self._cell_totals()
            self._cell_count, self._group_count, n_oversized = self._census(
                totals, is_oversized
            )
            if n_oversized == 0 or len(self._cell) == _MAX_DEPTH:
                break
            self._split(
                broadcast_if_small(totals.filter(is_oversized), n_oversized), cell_rows
            )
        self.cells = self._place(totals)

    def ranked(self) -> DataFrame:
        """Return all rows with their ranks and running sums."""
        return self._whole_cells(self.cells, self._cell_count)

    def head(self, n: int) -> DataFrame:
        """Return the first `n` rows of each group."""
        leading_cells = self.cells.filter(f"rows_before < {n}")
        max_cells = min(self._cell_count, self._group_count * n)
        return self._whole_cells(leading_cells, max_cells).filter(f"rank <= {n}")

    def slices(self, count: int) -> DataFrame:
        """Split each group into `count` equal slices, with row count `n` and `sums` per `slice`.

        Slices are 0-based and empty ones are omitted. Only cells spanning a boundary are sorted.
        """

        def slice_at(position: str) -> str:
            return f"int((rows_before + {position} - 1) * {count} DIV group_rows)"

        by = list(map(quote, self._by))
        spans_slices = f"{slice_at('1')} != {slice_at('cell_rows')}"
        inner = self.cells.filter(f"NOT ({spans_slices})").selectExpr(
            *by,
            f"{slice_at('1')} AS slice",
            "cell_rows",
            *(f"{n}_within" for n in self._sums),
        )
        boundary = broadcast_if_small(
            self.cells.filter(spans_slices), self._group_count * count
        )
        rows = self._sorted_within(boundary).selectExpr(
            *by, slice_at("_place"), "1L", *self._sums.values()
        )
        totals = (f"sum({name}_within) AS {name}" for name in self._sums)
        return (
            inner.union(rows)
            .groupBy(*by, "slice")
            .agg(*exprs("sum(cell_rows) AS n", *totals))
        )

    def locate(self, steps: int, *ranks: str) -> DataFrame:
        """Find the target `rank` and its cell for each group and `point` from 0 to `steps`.

        `ranks` are expressions in `point` and `group_rows`, each within one row of the fraction
        `point / steps` of the group. No input rows are scanned. Each cell has its size `cell_rows`,
        its offset `rows_before` and, for each sum, the totals `<name>_before` and `<name>_within`.
        """
        first = f"greatest(0, int((rows_before - 1) / group_rows * {steps}))"
        last = (
            f"least({steps}, int((rows_before + cell_rows + 2) / group_rows * {steps}))"
        )
        return (
            self.cells.selectExpr("*", f"explode(sequence({first}, {last})) AS point")
            .selectExpr(
                "*", f"explode({array_of(f'bigint({rank})' for rank in ranks)}) AS rank"
            )
            .filter("rank > rows_before AND rank <= rows_before + cell_rows")
        )

    def resolve(self, locations: DataFrame) -> DataFrame:
        """Fetch the rows for some or all of the output of `locate`, each with its `point`."""
        targets = checkpointed(locations)
        count = targets.count()
        if count == 0:
            # limit(0) lets the optimizer prune the plan below, including the input scan.
            targets = targets.limit(0)
        cells = targets.selectExpr(
            *map(quote, self._by), *self._cell, "_cell_id"
        ).distinct()
        positions = targets.drop(*self._cell).selectExpr(
            "*", "rank - rows_before AS _place"
        )
        # Keep per-cell constants out of the shuffle and join them back afterwards.
        return (
            self._sorted_within(broadcast_if_small(cells, count))
            .drop(*self._by)
            .join(broadcast_if_small(positions, count), ["_cell_id", "_place"])
            .selectExpr(*self._results(), "point")
        )

    def _key_summaries(self) -> dict[str, str]:
        aggregates = ("min", "max", "first")
        return {
            f"{key}_{name}": f"{name}({key})"
            for key in self._keys
            for name in aggregates
        }

    def _cell_totals(self) -> DataFrame:
        totals = self._rows.groupBy(*map(quote, self._by), *self._cell).agg(
            *exprs(
                "count(*) AS cell_rows",
                *(f"{sql} AS {name}" for name, sql in self._key_summaries().items()),
                *(
                    f"sum({value}) AS {name}_within"
                    for name, value in self._sums.items()
                ),
            )
        )
        return checkpointed(
            totals.selectExpr("*", "monotonically_increasing_id() AS _cell_id")
        )

    def _census(self, totals: DataFrame, condition: str) -> tuple[int, int, int]:
        """Count the cells, the groups and the cells matching `condition`."""
        group = f"struct({', '.join(['0', *map(quote, self._by)])})"
        counts = totals.selectExpr(
            "count(*)", f"count(DISTINCT {group})", f"count_if({condition})"
        )
        return tuple(counts.collect()[0])

    def _split(self, oversized_cells: DataFrame, cell_rows: int) -> None:
        """Split each oversized cell into equal-width ranges of its first non-constant key.

        Skew often comes from a single hot value, which an arbitrary row is then likely to have.
        Rows sharing that row's value get their own ranges, based on the next key.
        """
        split_bounds = oversized_cells.selectExpr(
            *map(quote, self._by),
            *self._cell,
            *self._key_summaries(),
            f"greatest(16, ceil(4 * cell_rows / {cell_rows})) AS _parts",
        )
        dtypes = dict(self._rows.dtypes)
        buckets = [_range_bucket(key, dtypes[key]) for key in self._keys]
        branches = " ".join(
            f"WHEN {key}_min < {key}_max THEN {bucket} + CASE WHEN {key} < {key}_first THEN 0 "
            f"WHEN {key} = {key}_first THEN 1 + {next_bucket} ELSE _parts + 2 END"
            for key, bucket, next_bucket in zip(
                self._keys, buckets, [*buckets[1:], "0"]
            )
        )
        cell_column = f"_cell{len(self._cell)}"
        self._rows = (
            null_safe_join(self._rows, split_bounds, [*self._by, *self._cell], "left")
            .selectExpr("*", f"CASE {branches} ELSE 0L END AS {cell_column}")
            .drop("_parts", *self._key_summaries())
        )
        self._cell.append(cell_column)

    def _place(self, totals: DataFrame) -> DataFrame:
        """Return each cell with the cumulative totals of preceding cells and its group size."""
        order = f"{partition_by(self._by)} ORDER BY {', '.join(self._cell)}"
        window_prefix = f"{order} ROWS BETWEEN UNBOUNDED PRECEDING AND"

        def sum_preceding(column: str) -> str:
            return f"coalesce(sum({column}) OVER ({window_prefix} 1 PRECEDING), 0)"

        return totals.selectExpr(
            *map(quote, self._by),
            *self._cell,
            "_cell_id",
            "cell_rows",
            f"{sum_preceding('cell_rows')} AS rows_before",
            f"sum(cell_rows) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS group_rows",
            *(f"{name}_within" for name in self._sums),
            *(
                f"{sum_preceding(f'{name}_within')} AS {name}_before"
                for name in self._sums
            ),
        )

    def _whole_cells(self, cells: DataFrame, max_cells: int) -> DataFrame:
        rows = self._sorted_within(broadcast_if_small(cells, max_cells))
        return rows.selectExpr(*self._results())

    def _sorted_within(self, cells: DataFrame) -> DataFrame:
        """Return the rows of the given cells with per-cell row numbers and running sums."""
        window = (
            f"OVER (PARTITION BY _cell_id ORDER BY {', '.join(self._keys)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        )
        return null_safe_join(self._rows, cells, [*self._by, *self._cell]).selectExpr(
            "*",
            f"bigint(row_number() {window}) AS _place",
            *(
                f"sum({value}) {window} AS _{name}"
                for name, value in self._sums.items()
            ),
        )

    def _results(self) -> list[str]:
        sums = (f"{name}_before + _{name} AS {name}" for name in self._sums)
        return [*self._columns, "rows_before + _place AS rank", "group_rows", *sums]


def _grid_cell(key: str, grid: int) -> str:
    """Build a monotonic bucketing expression with the finest cells near 0, where scores cluster."""
    return f"floor(signum({key}) * sqrt(least(abs(double({key})), 16D)) * {grid})"


def _range_bucket(key: str, dtype: str) -> str:
    """Bucket a key into `_parts` equal-width ranges between its cell's minimum and maximum.

    Bigint keys are subtracted as decimals to avoid losing precision.
    """
    wide_type = "decimal(20, 0)" if dtype == "bigint" else "double"
    offset, span = (
        f"double(cast({end} AS {wide_type}) - cast({key}_min AS {wide_type}))"
        for end in (key, f"{key}_max")
    )
    return f"floor({safe_ratio(offset, span)} * _parts)"
