"""Data quality checks. Each returns a failure count (0 passes), and all checks on a table share one scan."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from deskpulse.functions.sql import Scalar, is_one_of, literal
from deskpulse.models.marts import IS_ON_SCALE
from deskpulse.settings import Settings
from deskpulse.sources.tables import union_all

RATING_OFF_SCALE = f"NOT ({IS_ON_SCALE})"
SUPPORT_WITHOUT_ASSIGNEE = "is_handled_by_support AND first_support_assignee_id IS NULL"
CLOSED_BEFORE_CREATION = "closed_at < conversation_created_at"


@dataclass(frozen=True)
class Check:
    """A named SQL aggregate expression that counts failures in one table."""

    name: str
    table: str
    failures: str


class QualityError(Exception):
    """Raised when quality checks fail. ``failed`` maps each failed check to its failure count."""

    def __init__(self, failed: Mapping[str, int]):
        super().__init__(
            "failed checks: "
            + ", ".join(f"{name} ({count})" for name, count in failed.items())
        )
        self.failed = dict(failed)


def expect_unique(name: str, table: str, key: str) -> Check:
    """Build a check that counts rows with a null or duplicate key."""
    return Check(name, table, f"count(*) - count(DISTINCT {key})")


def expect_no_rows_where(name: str, table: str, condition: str) -> Check:
    """Build a check that counts rows matching ``condition``; rows where it evaluates to null pass."""
    return Check(name, table, f"count_if({condition})")


def accepted(name: str, table: str, column: str, values: Iterable[Scalar]) -> Check:
    """Build a check that counts non-null values not in ``values``."""
    return expect_no_rows_where(name, table, f"NOT {is_one_of(column, values)}")


def expect_min_rows(name: str, table: str, min_rows: int) -> Check:
    """Build a check that reports one failure if the table has fewer than ``min_rows`` rows."""
    return Check(name, table, f"IF(count(*) < {min_rows:d}, 1L, 0L)")


def expect_keys_present(
    name: str, table: str, key: str, expected_keys: Sequence[Scalar]
) -> Check:
    """Build a check that counts missing keys. Duplicates can make the count negative, which also fails."""
    return Check(
        name, table, f"{len(expected_keys)} - count_if({is_one_of(key, expected_keys)})"
    )


def standard_checks(settings: Settings) -> list[Check]:
    """Return the eleven checks run on every build: keys, business rules, join consistency and completeness."""
    fact_table = "fct_conversations"
    return [
        expect_unique("check_fact_key", fact_table, "conversation_id"),
        expect_unique("check_conversation_key", "stg_conversations", "conversation_id"),
        expect_unique("check_part_key", "stg_parts", "part_id"),
        expect_no_rows_where("check_rating_range", fact_table, RATING_OFF_SCALE),
        expect_no_rows_where("check_frt_sign", fact_table, "frt_seconds < 0"),
        expect_no_rows_where(
            "check_resolution_sign", fact_table, "resolution_minutes < 0"
        ),
        expect_no_rows_where("check_close_order", fact_table, CLOSED_BEFORE_CREATION),
        expect_unique("check_response_key", "first_response", "conversation_id"),
        expect_no_rows_where(
            "check_support_assignee", fact_table, SUPPORT_WITHOUT_ASSIGNEE
        ),
        expect_min_rows("check_min_volume", fact_table, settings.min_conversations),
        expect_keys_present(
            "check_roster_complete", "dim_agents", "admin_id", settings.core_agents
        ),
    ]


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Return ``test_name`` and ``failures`` for each check, most failures first. Failed checks do not raise."""
    pairs_by_table = defaultdict(list)
    for check in checks:
        pairs_by_table[check.table].append(f"{literal(check.name)}, {check.failures}")
    report = union_all(
        tables[table].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (test_name, failures)"
        )
        for table, pairs in pairs_by_table.items()
    )
    return report.coalesce(1).orderBy(desc("failures"), "test_name")


def failed_checks(report: DataFrame) -> dict[str, int]:
    """Return the report's non-zero failure counts, keyed by check name."""
    return {name: failures for name, failures in report.collect() if failures != 0}


def assert_quality(report: DataFrame) -> None:
    """Raise ``QualityError`` if any check has a non-zero failure count."""
    if failed := failed_checks(report):
        raise QualityError(failed)
