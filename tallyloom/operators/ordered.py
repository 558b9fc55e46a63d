"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which is a bottleneck for hot keys or a global
ordering. Here the window runs within each slice of a group and is combined with a small broadcast
table of partial aggregates from the other slices. Running totals, as-of joins, lag and lead can all
be expressed as such folds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName
from tallyloom.functions.numbers import zero_if_null
from tallyloom.operators.skew import IS_SLICED_COLUMN, SLICE_COLUMN, slice_groups


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` with a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


Folds = Mapping[str, Fold] | None


def total(value: ColumnOrName) -> Fold:
    """Return a sum fold, which yields 0 for an empty frame."""
    return Fold(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def max_fold(value: ColumnOrName) -> Fold:
    """Return a max fold, which picks the last non-null struct if the order columns come first."""
    return Fold(value, F.max, F.greatest)


def lowest(value: ColumnOrName) -> Fold:
    """Return a min fold, which picks the first non-null struct if the order columns come first."""
    return Fold(value, F.min, F.least)


def fold_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Folds = None,
    after: Folds = None,
    overall: Folds = None,
) -> DataFrame:
    """Add aggregates of the group's rows strictly ``before`` or ``after`` each row, or ``overall``.

    The ``order`` columns sort ascending and must uniquely identify each row within its group. Null
    is a valid key, and with no keys the whole table is one group. The input is read three times, so
    it must be deterministic; materialize it first if it is expensive to compute.
    """
    sliced = slice_groups(df, keys, order)
    return fold_slices(sliced, keys, order, before, after, overall).drop(
        SLICE_COLUMN, IS_SLICED_COLUMN
    )


def fold_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Folds = None,
    after: Folds = None,
    overall: Folds = None,
) -> DataFrame:
    """Like ``fold_ordered``, but take ``slice_groups`` output so that calls share one shuffle."""
    within_slice = _WindowFrames([*keys, SLICE_COLUMN], order)
    across_slices = _WindowFrames(keys, [SLICE_COLUMN])
    local_aggs = {}
    slice_aggs = []
    cross_slice_aggs = {}
    combined_aggs = {}
    for scope, folds in (("before", before), ("after", after), ("overall", overall)):
        for name, fold in (folds or {}).items():
            local_aggs[name] = fold.aggregate(fold.value).over(
                within_slice.frame(scope)
            )
            slice_aggs.append(fold.aggregate(fold.value).alias(name))
            cross_slice_aggs[f"_other_{name}"] = across_slices.over_others(
                fold, name, scope
            )
            combined_aggs[name] = fold.combine(name, f"_other_{name}")

    # A struct key makes the join null-safe. There are at most two slices per sampled row.
    slice_id = F.struct(*keys, SLICE_COLUMN)
    other_slices = (
        sliced.filter(IS_SLICED_COLUMN)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*slice_aggs)
        .withColumns({"_slice_id": slice_id, **cross_slice_aggs})
        .select("_slice_id", *cross_slice_aggs)
    )
    return (
        sliced.withColumns({"_slice_id": slice_id, **local_aggs})
        .join(F.broadcast(other_slices), "_slice_id", "left")
        .withColumns(combined_aggs)
        .select(*sliced.columns, *combined_aggs)
    )


@dataclass(frozen=True)
class _WindowFrames:
    keys: Sequence[str]
    order: Sequence[str]

    def frame(self, scope: str) -> WindowSpec:
        # Spark recomputes an unbounded following frame for every row, so "after" is
        # implemented as "before" in reverse order.
        order = map(F.desc, self.order) if scope == "after" else self.order
        end = Window.unboundedFollowing if scope == "overall" else -1
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return window.rowsBetween(Window.unboundedPreceding, end)

    def over_others(self, fold: Fold, column: str, scope: str) -> Column:
        """Apply the fold over ``scope``, excluding the current row even for ``overall``."""
        if scope == "overall":
            return fold.combine(
                *(self.over_others(fold, column, s) for s in ("before", "after"))
            )
        return fold.aggregate(column).over(self.frame(scope))
