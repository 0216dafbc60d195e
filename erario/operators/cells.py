"""Histograms of a numeric column, refined iteratively to give exact quantiles and ranks.

A *cell* is a histogram bin holding `size` values from `low` to `high`. The first pass counts all
values in logarithmic buckets to find the few cells that determine the result. Later passes split
only those cells, until each holds one distinct value. Counts use map-side aggregation, so skewed
groups and values shuffle no more data than any others.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from erario.functions.columns import quoted

# Buckets are 0.8% wide: amounts from a cent to a trillion span about 3,500 buckets.
_BUCKET_EXPR = "floor(128 * signum(value) * log1p(abs(value)))"

_CELL_AGGREGATES = {"low": "min(value)", "high": "max(value)", "size": "count(*)"}


def count_cells(values_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Bin each group's double `value` into cells: group keys, `bucket`, `low`, `high`, `size`."""
    return _aggregate_cells(
        values_df.withColumn("bucket", expr(_BUCKET_EXPR)), [*group_keys, "bucket"]
    )


def split_cells(
    values_df: DataFrame,
    cells_df: DataFrame,
    group_keys: Sequence[str],
    num_splits: int,
) -> DataFrame:
    """Split each cell into about `num_splits` narrower cells that inherit its other columns.

    A cell with at most `num_splits` values is split into one cell per distinct value. Larger cells
    always have their minimum and maximum separated, so repeated splitting terminates.
    """
    group_conditions = [f"v.{quoted(key)} <=> c.{quoted(key)}" for key in group_keys]
    join_conditions = [
        *group_conditions,
        f"{_BUCKET_EXPR} = bucket",
        "value >= low",
        "value <= high",
    ]
    split_expr = f"if(size <= {num_splits}, value, floor(try_divide(value - low, high - low) * {num_splits}))"
    joined_df = (
        values_df.alias("v")
        .join(cells_df.alias("c"), expr(" AND ".join(join_conditions)))
        .selectExpr("c.*", "value", "low AS _parent", f"{split_expr} AS _part")
    )
    inherited_columns = [
        name for name in cells_df.columns if name not in _CELL_AGGREGATES
    ]
    return _aggregate_cells(joined_df, [*inherited_columns, "_parent", "_part"]).drop(
        "_parent", "_part"
    )


def _aggregate_cells(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in _CELL_AGGREGATES.items()
    )
    return values_df.groupBy(*map(quoted, keys)).agg(*agg_exprs)


class CellIndex:
    """An in-memory index of one group's cells, for rank and quantile queries.

    Results that fall inside a cell are estimated. `doubtful` then selects the cells to split
    before querying again; once it selects none, all results returned were exact.
    """

    def __init__(self, cells: pd.DataFrame) -> None:
        self.cells = cells.sort_values("low")
        self._low, self._high, self._size = (
            self.cells[name].to_numpy() for name in _CELL_AGGREGATES
        )
        self._before = np.cumsum(self._size) - self._size
        self.count = int(self._size.sum())
        self._consulted: set[int] = set()
        self._estimated = False

    def value_at(self, rank: int) -> float:
        """Return the value at the zero-based `rank`."""
        cell = self._find(self._before, rank)
        low = float(self._low[cell])
        high = float(self._high[cell])
        offset = int(rank - self._before[cell])
        last_offset = int(self._size[cell]) - 1
        if offset == last_offset or low == high:
            return high
        self._estimated |= offset > 0
        return low + (high - low) * offset / last_offset

    def quantile(
        self, probability: float, n_smallest: int | None = None
    ) -> float | None:
        """Return the interpolated quantile of all values or the `n_smallest`; None if empty."""
        count = self.count if n_smallest is None else n_smallest
        if count == 0:
            return None
        position = (count - 1) * probability
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        return lower + (position - math.floor(position)) * (upper - lower)

    def count_up_to(self, limit: float) -> int:
        """Count the values less than or equal to `limit`, which must be at least the minimum."""
        cell = self._find(self._low, limit)
        low = self._low[cell]
        high = self._high[cell]
        size = self._size[cell]
        if high <= limit:
            return int(self._before[cell] + size)
        self._estimated = True
        return int(self._before[cell] + 1 + (size - 2) * (limit - low) / (high - low))

    def doubtful(self, margin: int = 0) -> np.ndarray:
        """Return a mask of the `cells` to split, including `margin` neighbours on each side."""
        mask = np.zeros(len(self.cells), dtype=bool)
        if self._estimated:
            for cell in self._consulted:
                mask[max(cell - margin, 0) : cell + margin + 1] = True
        return mask & (self._low < self._high)

    def _find(self, starts: np.ndarray, target: float) -> int:
        cell = int(np.searchsorted(starts, target, side="right")) - 1
        self._consulted.add(cell)
        return cell
