"""Rates, rounding and aggregates where the naive Spark expression gives a different result."""

from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be stored and merged later.

    Its string form is the single-pass aggregate over all rows.

    Attributes:
        partial: The aggregate expression applied to a subset of rows.
        merge: The SQL function that combines partial results.
        field: The field accessor applied to the merged result, if it is a struct.
    """

    partial: str
    merge: str
    field: str = ""

    @classmethod
    def of(
        cls, function: str, value: str, among: str = "true", field: str = ""
    ) -> Self:
        """Build a ``count``, ``sum``, ``min``, ``max`` or ``bool_or`` aggregate over rows matching ``among``."""
        return cls(
            f"{function}(IF({among}, {value}, NULL))",
            "sum" if function == "count" else function,
            field,
        )

    def __str__(self) -> str:
        return f"{self.partial}{self.field}"

    def merged(self, column: str) -> str:
        """Return the aggregate that merges a column of partial results."""
        return f"{self.merge}({column}){self.field}"


def ratio(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Divide two expressions, optionally rounding half away from zero; null if the denominator is zero.

    Scale before dividing so that an exact tie such as 829 / 200 = 4.145 is not rounded down
    due to floating-point error.
    """
    if digits is None:
        return f"try_divide(CAST({numerator} AS DOUBLE), {denominator})"
    scale = 10**digits
    return f"(round(try_divide(CAST({numerator} AS DOUBLE) * {scale}, {denominator})) / {scale})"


def percent(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is zero."""
    return ratio(f"100 * ({numerator})", denominator, digits)


def percent_true(condition: str, among: str = "true", digits: int | None = None) -> str:
    """Build an aggregate for the percentage of rows matching ``among`` that also match ``condition``."""
    return percent(
        f"count_if(({among}) AND ({condition}))", f"count_if({among})", digits
    )


def mean(value: str, digits: int | None = None) -> str:
    """Build an aggregate for the mean of integers, using an exact sum so it is independent of row order."""
    return ratio(f"sum({value})", f"count({value})", digits)


def _at_event(function: str, value: str, among: str) -> MergeableAggregate:
    condition = f"({among}) AND {value} IS NOT NULL AND created_at IS NOT NULL"
    return MergeableAggregate.of(
        function, f"struct(created_at, part_id, {value} AS value)", condition, ".value"
    )


def at_first_event(value: str, among: str) -> MergeableAggregate:
    """Build an aggregate for the earliest non-null value in staged events, breaking ties by lowest id."""
    return _at_event("min", value, among)


def at_last_event(value: str, among: str) -> MergeableAggregate:
    """Build an aggregate for the latest non-null value in staged events, breaking ties by highest id."""
    return _at_event("max", value, among)


def correlation(x: str, y: str, digits: int | None = None) -> str:
    """Build an aggregate for the Pearson correlation over rows where both inputs are non-null.

    The result is null if either input is constant, whereas ``corr`` raises in ANSI mode.
    """
    x, y = f"IF({y} IS NOT NULL, {x}, NULL)", f"IF({x} IS NOT NULL, {y}, NULL)"
    pearson = ratio(
        f"covar_pop({x}, {y})", f"stddev_pop({x}) * stddev_pop({y})", digits
    )
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {pearson} END"


def distinct_tags(tags: str = "tag_names") -> str:
    """Deduplicate a conversation's tags and drop null elements; a null array becomes an empty array."""
    return f"array_except(coalesce({tags}, array()), array(CAST(NULL AS STRING)))"
