"""Entry points for running the models on a directory of helpdesk tables.

Staging tables and marts are written to the warehouse at ``output`` (a temporary one by default),
overwriting any existing table, and the persisted table is returned.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.times import day_of
from deskpulse.helpdesk import Helpdesk
from deskpulse.models import intermediate, marts, staging
from deskpulse.operators.spines import build_date_spine_from_rows
from deskpulse.settings import STUDY_SETTINGS
from deskpulse.sources.tables import literal_table
from deskpulse.sources.warehouse import Warehouse


def stg_conversations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated, parsed conversations. Fails if a record's latest version is malformed."""
    raw_df = Helpdesk(spark, data_dir).raw_conversations
    return Warehouse(spark, output).write(
        "stg_conversations", staging.stg_conversations(raw_df)
    )


def stg_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated, parsed events. Fails if a record's latest version is malformed."""
    raw_df = Helpdesk(spark, data_dir).raw_events
    return Warehouse(spark, output).write("stg_parts", staging.stg_parts(raw_df))


def first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's time to the first human reply."""
    return Helpdesk(spark, data_dir).responses


def assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation's assignments, including whether it was ever assigned to support."""
    helpdesk = Helpdesk(spark, data_dir)
    return intermediate.assignment_history(helpdesk.parts, helpdesk.roster)


def admin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from human agents, with calendar fields."""
    return Helpdesk(spark, data_dir).messages


def dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the date dimension, extending the configured range to the full years in which conversations began."""
    year_start = f"trunc({day_of('created_at')}, 'year')"
    year_end = f"last_day(add_months({year_start}, 11))"
    year_ranges_df = Helpdesk(spark, data_dir).conversations.selectExpr(
        f"{year_start} AS first", f"{year_end} AS last"
    )
    configured_range_df = literal_table(
        spark,
        [(STUDY_SETTINGS.calendar_start, STUDY_SETTINGS.calendar_end)],
        {"first": "date", "last": "date"},
    )
    spine_df = build_date_spine_from_rows(
        year_ranges_df.union(configured_range_df), "first", "last"
    )
    return Warehouse(spark, output).write(
        "dim_date", marts.with_calendar_fields(spine_df)
    )


def dim_agents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the agent dimension from the team roster."""
    return Warehouse(spark, output).write(
        "dim_agents", marts.dim_agents(spark, Helpdesk(spark, data_dir).roster)
    )


def fct_conversations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the conversation fact table, with one row of measures per conversation."""
    return Warehouse(spark, output).write(
        "fct_conversations", Helpdesk(spark, data_dir).fact
    )


def fct_agent_daily(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = STUDY_SETTINGS.as_of,
) -> DataFrame:
    """Write message, first-response and rating measures per active agent and day."""
    helpdesk = Helpdesk(spark, data_dir)
    daily_df = marts.fct_agent_daily(
        helpdesk.roster,
        helpdesk.messages,
        helpdesk.fact,
        STUDY_SETTINGS.first_day,
        as_of,
    )
    return Warehouse(spark, output).write("fct_agent_daily", daily_df)
