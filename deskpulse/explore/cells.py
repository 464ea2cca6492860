"""Examples of parsing raw string columns. These read all raw rows, including superseded versions."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions import payloads, times
from deskpulse.functions.sql import exprs
from deskpulse.helpdesk import Helpdesk
from deskpulse.models.staging import stg_conversations


def _read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = Helpdesk(spark, data_dir).raw_conversations.where(
        "conversation_rating IS NOT NULL"
    )
    return rated.selectExpr(
        "id",
        "conversation_rating",
        f"{payloads.parse_rating('conversation_rating')} AS feedback",
    )


def strip_zone_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the time zone suffix from ``updated_at`` strings, for tools that cannot parse it."""
    raw = Helpdesk(spark, data_dir).raw_conversations
    return raw.selectExpr(
        "id", "_sdc_sequence", "replace(updated_at, ' Z', '') AS updated_at"
    )


def dict_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events by the target type and ID extracted from the ``assigned_to`` dict string."""
    target_fields = (
        f"{payloads.extract_dict_text_field('assigned_to', key)} AS target_{key}"
        for key in ("type", "id")
    )
    return (
        Helpdesk(spark, data_dir)
        .raw_events.groupBy(*exprs(*target_fields))
        .agg(*exprs("count(*) AS n_rows"))
    )


def timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``updated_at`` for each conversation's latest version. Malformed values raise; nulls are allowed."""
    staged = stg_conversations(Helpdesk(spark, data_dir).raw_conversations, strict=True)
    return staged.select("conversation_id", "updated_at")


def timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``waiting_since`` with its parsed timestamp, which is null for malformed input."""
    waiting = Helpdesk(spark, data_dir).raw_conversations.where(
        "waiting_since IS NOT NULL"
    )
    return waiting.selectExpr(
        "id",
        "waiting_since AS delivered",
        f"{times.parse_export_time('waiting_since')} AS parsed",
    )


def timestamp_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's raw local timestamp with its UTC equivalent."""
    return _read_raw_ratings(spark, data_dir).selectExpr(
        "id",
        "feedback.created_at AS delivered",
        f"{times.parse_offset_time('feedback.created_at')} AS parsed",
    )


def try_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ratings by nearest integer, grouping missing or unparseable values under null."""
    stars = exprs(f"{payloads.nearest_int('feedback.rating')} AS stars")
    return (
        _read_raw_ratings(spark, data_dir)
        .groupBy(*stars)
        .agg(*exprs("count(*) AS n_rows"))
    )


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a top-level and a nested JSON field from each raw rating."""
    teammate_id = payloads.extract_teammate_id("conversation_rating", "feedback")
    return _read_raw_ratings(spark, data_dir).selectExpr(
        "id", "feedback.remark", f"{teammate_id} AS teammate_id"
    )


def json_array_pluck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tag names from every raw conversation version to show how its tags changed."""
    raw = Helpdesk(spark, data_dir).raw_conversations
    return raw.selectExpr(
        "id", "_sdc_sequence", f"{payloads.tag_names('tags')} AS tag_names"
    )
