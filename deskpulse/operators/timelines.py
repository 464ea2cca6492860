"""Skew-tolerant window functions per key: previous value, next value and running total.

A plain window sorts all rows of a key in one task, and a single conversation can hold a third of
the table. Here each hot key is split into contiguous slices that are processed in parallel. Each slice is
also aggregated to one row, and a window over those summaries carries values across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from deskpulse.functions.sql import aliased, exprs
from deskpulse.operators.skew import materialize_and_find_hot_keys
from deskpulse.sources.tables import collect_as_literal_table

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """A window computation, defined as SQL templates over ``{value}``, ``{window}`` and ``{position}``.

    Attributes:
        value: The input expression.
        within: The window expression evaluated within a single slice.
        summary: The aggregate that summarizes a slice.
        across: The window expression over the summaries that gives the value inherited from other slices.
        combined: The final result, computed from ``{within}`` and ``{inherited}``.
    """

    value: str
    within: str
    summary: str
    across: str
    combined: str


def _nearest_non_null(value: str, offset_func: str, agg_func: str) -> Scan:
    nearest = offset_func + "({value}) IGNORE NULLS OVER ({window})"
    summary = agg_func + "({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return Scan(value, nearest, summary, nearest, "coalesce({within}, {inherited})")


def previous(value: str) -> Scan:
    """Return a scan for the nearest non-null value before the current row."""
    return _nearest_non_null(value, "lag", "max_by")


def following(value: str) -> Scan:
    """Return a scan for the nearest non-null value after the current row."""
    return _nearest_non_null(value, "lead", "min_by")


def running_total(value: str) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        value,
        within="sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        summary="sum({value})",
        across="sum({value}) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        combined="{within} + coalesce({inherited}, 0)",
    )


def running_count(condition: str = "true") -> Scan:
    """Return a scan for the cumulative count of rows matching ``condition``, including the current row."""
    return running_total(f"IF({condition}, 1L, 0L)")


@dataclass(frozen=True)
class Timelines:
    """Rows in a total order within each key. Create instances with ``Timelines.of``."""

    rows: DataFrame
    key: str
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Self:
        """Materialize ``df`` and slice its hot keys. Keys must be non-null and ``order`` unique within a key."""
        df, hot_keys = materialize_and_find_hot_keys(df, key, _sort_key_sql(order))
        if hot_keys is None:
            return cls(df, key, order, is_sliced=False)
        return cls(_with_slices(df, hot_keys, key, order), key, order, is_sliced=True)

    def scan(self, **scans: Scan) -> Self:
        """Add one column per named scan."""
        if self.is_sliced:
            return replace(self, rows=self._scan_slices(scans))
        columns = [
            f"{self._within(scan, self.key)} AS {name}" for name, scan in scans.items()
        ]
        return replace(self, rows=self.rows.selectExpr("*", *columns))

    def where(self, condition: str) -> Self:
        """Filter the rows. Later scans see only the matching rows and need no additional shuffle."""
        return replace(self, rows=self.rows.where(condition))

    def _within(self, scan: Scan, partition_by: str) -> str:
        window = f"PARTITION BY {partition_by} ORDER BY {', '.join(self.order)}"
        return scan.within.format(value=scan.value, window=window)

    def _scan_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        sort_key = _sort_key_sql(self.order)
        slice_window = f"PARTITION BY {self.key} ORDER BY _slice"
        summary_exprs = {}
        inherited_exprs = {}
        result_exprs = {}
        for name, scan in scans.items():
            summary_exprs[name] = scan.summary.format(
                value=f"({scan.value})", position=sort_key
            )
            inherited_exprs[name] = scan.across.format(value=name, window=slice_window)
            within_expr = self._within(scan, f"{self.key}, _slice")
            result_exprs[name] = scan.combined.format(
                within=within_expr, inherited=f"_inherited.{name}"
            )

        # One row per hot key slice, so the size is bounded by the number of probes.
        inherited_df = (
            self.rows.where("_is_hot")
            .groupBy(self.key, "_slice")
            .agg(*exprs(*aliased(summary_exprs)))
            .selectExpr(
                self.key,
                "_slice",
                f"struct({', '.join(aliased(inherited_exprs))}) AS _inherited",
            )
        )
        joined = self.rows.join(
            broadcast(collect_as_literal_table(inherited_df)),
            [self.key, "_slice"],
            "left",
        )
        return joined.selectExpr("* EXCEPT (_inherited)", *aliased(result_exprs))


def _sort_key_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"


def _with_slices(
    df: DataFrame, hot_keys: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``_is_hot`` and ``_slice``, the number of the key's slice boundaries (``cuts``) at or before the row.

    The count uses a binary search with one projection per step, which keeps it in generated code,
    where the boundary array is never copied. Do not filter on ``_slice``: Spark would push the predicate
    down through those projections, doubling the expression size at each one.
    """
    max_boundaries = max(
        size for (size,) in hot_keys.selectExpr("size(cuts)").collect()
    )
    sliced = df.join(broadcast(hot_keys), key, "left").selectExpr(
        "*", "cuts IS NOT NULL AS _is_hot", "0 AS _slice"
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        boundary_reached = f"get(cuts, _slice + {step - 1}) <= {_sort_key_sql(order)}"
        sliced = sliced.selectExpr(
            "* EXCEPT (_slice)", f"_slice + IF({boundary_reached}, {step}, 0) AS _slice"
        )
    return sliced.drop("cuts")
