"""Casts, dates, arithmetic and arrays on typed columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions import times
from deskpulse.functions.measures import mean, percent_true, ratio
from deskpulse.functions.sql import exprs, literal
from deskpulse.helpdesk import Helpdesk
from deskpulse.settings import STUDY_SETTINGS


def _volume_by(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return (
        Helpdesk(spark, data_dir)
        .conversations.groupBy(*exprs(*keys))
        .agg(*exprs("count(*) AS volume"))
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast conversation columns for spreadsheet export, where long numeric ids would lose precision."""
    return Helpdesk(spark, data_dir).conversations.selectExpr(
        "CAST(conversation_id AS STRING) AS ticket",
        "CAST(created_at AS DATE) AS created_on",
        "CAST(is_priority AS BIGINT) AS priority_level",
    )


def elapsed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the second and minute boundaries crossed between each conversation's creation and last update."""
    return Helpdesk(spark, data_dir).conversations.selectExpr(
        "conversation_id",
        f"{times.seconds_between('created_at', 'updated_at')} AS active_seconds",
        f"{times.minutes_between('created_at', 'updated_at')} AS active_minutes",
    )


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new conversations per month and week; a week that spans two months appears in both."""
    month = times.month_start("created_at")
    week = times.week_start("created_at")
    return _volume_by(
        spark, data_dir, f"{month} AS month_start_date", f"{week} AS week_start_date"
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new conversations per year, month, day and hour."""
    units = ("year", "month", "day", "hour")
    return _volume_by(
        spark,
        data_dir,
        *(f"CAST({unit}(created_at) AS BIGINT) AS {unit}_num" for unit in units),
    )


def iso_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new conversations per ISO year, week and weekday; early January can fall in the previous ISO year."""
    return _volume_by(
        spark,
        data_dir,
        f"{times.iso_year('created_at')} AS year_iso",
        f"{times.iso_week('created_at')} AS week_iso",
        f"{times.iso_weekday('created_at')} AS day_iso",
    )


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new conversations by full weekday name."""
    return _volume_by(spark, data_dir, f"{times.day_name('created_at')} AS day_name")


def date_arithmetic(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_SETTINGS.as_of
) -> DataFrame:
    """Return the reminder time, escalation date and overdue flag for each open conversation."""
    escalation_date = f"date_add({times.day_of('created_at')}, 14)"
    open_conversations = Helpdesk(spark, data_dir).conversations.where("is_open")
    return open_conversations.selectExpr(
        "conversation_id",
        "updated_at + INTERVAL 2 DAYS AS remind_at",
        f"{escalation_date} AS escalate_on",
        f"{escalation_date} <= {literal(as_of)} AS is_overdue",
    )


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each conversation's messages by author type. Division by zero returns null instead of raising."""
    return Helpdesk(spark, data_dir).fact.selectExpr(
        "conversation_id",
        "nb_messages_total - nb_admin_messages - nb_customer_messages AS nb_other_messages",
        f"{ratio('100 * nb_admin_messages', 'nb_messages_total')} AS pct_by_agents",
    )


def rounded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly metrics rounded for display, with zero to three decimal places."""
    metrics = exprs(
        f"{mean('resolution_minutes', 0)} AS avg_resolution_min",
        f"{percent_true('is_one_touch', digits=1)} AS pct_one_touch",
        f"{mean('csat_rating', 2)} AS avg_csat",
        f"{mean('nb_assignments', 3)} AS avg_assignments",
    )
    return (
        Helpdesk(spark, data_dir)
        .fact.groupBy("conversation_created_week")
        .agg(*metrics)
    )


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each conversation's tags into one row per tag, dropping untagged conversations."""
    return Helpdesk(spark, data_dir).conversations.selectExpr(
        "conversation_id", "explode(tag_names) AS tag_name"
    )
