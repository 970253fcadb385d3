"""Window functions that can be computed slice by slice, for use with ``Slices.scan``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from gaugelake.functions import moments

AggregateFunction = Callable[[Column | str], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True)
class GroupOrdering:
    """Rows in groups, each ordered by a numeric column."""

    group: Sequence[str]
    position: str

    def window(self, backwards: bool = False) -> WindowSpec:
        """The order as a window without a frame."""
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self.group).orderBy(direction(self.position))

    def running(self, is_ahead: bool, includes_own: bool) -> WindowSpec:
        """The rows on one side of a row's position."""
        # A frame that shrinks is computed anew for each row, so looking ahead sorts backwards.
        end = Window.currentRow if includes_own else -1
        return self.window(is_ahead).rangeBetween(Window.unboundedPreceding, end)


class Scan(Protocol):
    """A window function in four steps, none of which sees more than a slice of a group."""

    def within(self, rows: GroupOrdering) -> Column:
        """A row's result if its slice were the whole group."""

    def summary(self, rows: GroupOrdering) -> Column:
        """An aggregate of all that other slices need to know about a slice."""

    def across(self, summary: str, slices: GroupOrdering) -> Column:
        """What a slice takes over from the summaries of the others."""

    def combined(self, inside: Column, carried: Column) -> Column:
        """A row's result for the whole group. ``carried`` is null where there is nothing."""


def lag(column: Column | str) -> Scan:
    """A non-null column's value at the position before, where positions are unique."""
    return _OffsetScan(column, is_ahead=False)


def lead(column: Column | str) -> Scan:
    """A non-null column's value at the position after, where positions are unique."""
    return _OffsetScan(column, is_ahead=True)


def up_to(fold: AggregateFunction, column: Column | str) -> Scan:
    """``F.sum``, ``F.min`` or ``F.max`` of a column over the same and all lower positions."""
    return _RunningScan(fold, column, is_ahead=False, includes_own=True)


def agg_before(fold: AggregateFunction, column: Column | str) -> Scan:
    """The fold over the rows at lower positions, which must be whole numbers."""
    return _RunningScan(fold, column, is_ahead=False, includes_own=False)


def agg_after(fold: AggregateFunction, column: Column | str) -> Scan:
    """The fold over the rows at higher positions, which must be whole numbers."""
    return _RunningScan(fold, column, is_ahead=True, includes_own=False)


def agg_over_group(fold: AggregateFunction, column: Column | str) -> Scan:
    """The fold over the row's whole group."""
    return _GroupScan(fold, column)


def moments_before(value: Column) -> Scan:
    """The ``moments`` of the values at lower positions, which must be whole numbers."""
    return _MomentsScan(value, is_ahead=False)


def moments_after(value: Column) -> Scan:
    """The ``moments`` of the values at higher positions, which must be whole numbers."""
    return _MomentsScan(value, is_ahead=True)


@dataclass(frozen=True)
class _OffsetScan:
    column: Column | str
    is_ahead: bool

    def within(self, rows: GroupOrdering) -> Column:
        return (F.lead if self.is_ahead else F.lag)(self.column).over(rows.window())

    def summary(self, rows: GroupOrdering) -> Column:
        return (F.min_by if self.is_ahead else F.max_by)(self.column, rows.position)

    def across(self, summary: str, slices: GroupOrdering) -> Column:
        return replace(self, column=summary).within(slices)

    def combined(self, inside: Column, carried: Column) -> Column:
        return F.coalesce(inside, carried)


@dataclass(frozen=True)
class _RunningScan:
    fold: AggregateFunction
    column: Column | str
    is_ahead: bool
    includes_own: bool

    def within(self, rows: GroupOrdering) -> Column:
        return self.fold(self.column).over(
            rows.running(self.is_ahead, self.includes_own)
        )

    def summary(self, rows: GroupOrdering) -> Column:
        return self.fold(self.column)

    def across(self, summary: str, slices: GroupOrdering) -> Column:
        return replace(self, column=summary, includes_own=False).within(slices)

    def combined(self, inside: Column, carried: Column) -> Column:
        return _MERGE_FUNCTIONS[self.fold](inside, carried)


@dataclass(frozen=True)
class _GroupScan:
    fold: AggregateFunction
    column: Column | str

    def within(self, rows: GroupOrdering) -> Column:
        whole = rows.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self.fold(self.column).over(whole)

    def summary(self, rows: GroupOrdering) -> Column:
        return self.fold(self.column)

    def across(self, summary: str, slices: GroupOrdering) -> Column:
        return replace(self, column=summary).within(slices)

    def combined(self, inside: Column, carried: Column) -> Column:
        return F.coalesce(carried, inside)


@dataclass(frozen=True)
class _MomentsScan:
    value: Column
    is_ahead: bool

    def within(self, rows: GroupOrdering) -> Column:
        return moments.moments_over_window(
            self.value, rows.running(self.is_ahead, includes_own=False)
        )

    def summary(self, rows: GroupOrdering) -> Column:
        return moments.aggregate_moments(self.value)

    def across(self, summary: str, slices: GroupOrdering) -> Column:
        others = slices.running(self.is_ahead, includes_own=False)
        return moments.merge_moments_over_window(F.col(summary), others)

    def combined(self, inside: Column, carried: Column) -> Column:
        return moments.merge_moments(inside, carried)
