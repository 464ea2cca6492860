"""Entry points for running the checks and audits on a directory of helpdesk tables.

Each check can also run individually, computing only the model and columns it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.helpdesk import Helpdesk
from deskpulse.quality import audits
from deskpulse.quality.checks import run_checks, standard_checks
from deskpulse.settings import STUDY_SETTINGS


def quality_suite(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> DataFrame:
    """Return failure counts for all eleven checks, or for the single check named by ``only``."""
    helpdesk = Helpdesk(spark, data_dir)
    checks = [
        check for check in standard_checks(STUDY_SETTINGS) if only in (None, check.name)
    ]
    if not checks:
        raise ValueError(f"no check is named {only!r}")
    return run_checks(
        {check.table: helpdesk.model(check.table) for check in checks}, checks
    )


def check_fact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate or null conversation ids in the conversation fact table."""
    return quality_suite(spark, data_dir, only="check_fact_key")


def check_conversation_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate or null ids in the staged conversations."""
    return quality_suite(spark, data_dir, only="check_conversation_key")


def check_part_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate or null ids in the staged events."""
    return quality_suite(spark, data_dir, only="check_part_key")


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings outside the range 1 to 5."""
    return quality_suite(spark, data_dir, only="check_rating_range")


def check_frt_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative first-response times."""
    return quality_suite(spark, data_dir, only="check_frt_sign")


def check_resolution_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative resolution times."""
    return quality_suite(spark, data_dir, only="check_resolution_sign")


def check_close_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations whose last close time precedes their creation time."""
    return quality_suite(spark, data_dir, only="check_close_order")


def check_response_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate conversations caused by fan-out in the join to their replies."""
    return quality_suite(spark, data_dir, only="check_response_key")


def check_support_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support conversations that have no first support assignee."""
    return quality_suite(spark, data_dir, only="check_support_assignee")


def check_min_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the minimum conversation count to detect an incomplete export."""
    return quality_suite(spark, data_dir, only="check_min_volume")


def check_roster_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count core agents missing from the roster."""
    return quality_suite(spark, data_dir, only="check_roster_complete")


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, accepted-value and referential integrity tests on the staging tables."""
    helpdesk = Helpdesk(spark, data_dir)
    return audits.schema_tests(helpdesk.conversations, helpdesk.parts)


def payload_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shapes and keys of the JSON and dict-literal payloads in the raw rows."""
    helpdesk = Helpdesk(spark, data_dir)
    return audits.payload_shape_audit(helpdesk.raw_conversations, helpdesk.raw_events)


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load volume, duplicate counts and ingestion lag."""
    return audits.load_freshness(Helpdesk(spark, data_dir).raw_tables)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roster members with no activity and active admins missing from the roster."""
    helpdesk = Helpdesk(spark, data_dir)
    return audits.roster_reconciliation(helpdesk.parts, helpdesk.roster)
