"""Examples of filtering rows and deriving columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskpulse.functions.sql import bucketize, exprs, is_one_of, map_codes
from deskpulse.functions.times import day_of, week_start
from deskpulse.helpdesk import Helpdesk
from deskpulse.models.marts import IS_NEGATIVE, IS_POSITIVE


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename conversation columns to match a ticketing tool's schema."""
    return Helpdesk(spark, data_dir).conversations.selectExpr(
        "conversation_id AS ticket_id",
        "created_at AS opened_at",
        "state AS status",
        "NOT is_read AS is_unread",
    )


def boolean_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, unread conversations. Rows where either flag is null are dropped."""
    unread = Helpdesk(spark, data_dir).conversations.where("is_open AND NOT is_read")
    return unread.select("conversation_id", "waiting_since")


def null_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ratings missing the teammate ID or timestamp needed to attribute them to an agent and day."""
    rated = Helpdesk(spark, data_dir).conversations.where("csat_rating IS NOT NULL")
    return rated.selectExpr(
        "conversation_id",
        "csat_rated_teammate_id IS NULL AS lacks_teammate",
        "csat_created_at IS NULL AS lacks_time",
    )


def comparison_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive boolean flags from state and rating. Null inputs produce null, not false."""
    return Helpdesk(spark, data_dir).conversations.selectExpr(
        "conversation_id",
        "state = 'closed' AS is_closed",
        f"{IS_POSITIVE} AS is_happy",
        f"{IS_NEGATIVE} AS is_unhappy",
    )


def in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that change a conversation's state."""
    changes = Helpdesk(spark, data_dir).parts.where(
        is_one_of("part_group", ["Open", "Snooze", "Close"])
    )
    return changes.select("part_id", "conversation_id", "part_group", "created_at")


def between_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations created between 08:00 and 17:59 UTC with a rating below 2 or above 4."""
    conversations = Helpdesk(spark, data_dir).conversations
    extreme_ratings = conversations.where(
        "hour(created_at) BETWEEN 8 AND 17 AND csat_rating NOT BETWEEN 2 AND 4"
    )
    return extreme_ratings.select("conversation_id", "created_at", "csat_rating")


def threshold_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations by resolution time bucket; the bucket is null for those never closed."""
    bucket = bucketize(
        "resolution_minutes",
        {"within_hour": 60, "within_day": 1_440, "within_week": 10_080},
        "later",
    )
    return (
        Helpdesk(spark, data_dir)
        .fact.groupBy(*exprs(f"{bucket} AS resolved"))
        .agg(*exprs("count(*) AS volume"))
    )


def value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations by rating label; missing and out-of-range ratings map to null."""
    rating_label = map_codes(
        "csat_rating", {1: "terrible", 2: "bad", 3: "fair", 4: "good", 5: "great"}
    )
    by_label = Helpdesk(spark, data_dir).conversations.groupBy(
        *exprs(f"{rating_label} AS verdict")
    )
    return by_label.agg(*exprs("count(*) AS volume"))


def coalesce_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal notes per conversation, defaulting to 0 when the left join has no match."""
    helpdesk = Helpdesk(spark, data_dir)
    note_counts = (
        helpdesk.parts.where("part_group = 'Note'").groupBy("conversation_id").count()
    )
    joined = helpdesk.conversations.join(note_counts, "conversation_id", "left")
    return joined.selectExpr("conversation_id", "coalesce(count, 0) AS nb_notes")


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversations and remarks per rating, treating empty remarks as null."""
    by_rating = Helpdesk(spark, data_dir).conversations.groupBy("csat_rating")
    return by_rating.agg(
        *exprs("count(*) AS volume", "count(nullif(csat_remark, '')) AS nb_explained")
    )


def scalar_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations from the latest week in the data, regardless of the current date."""
    conversations = Helpdesk(spark, data_dir).conversations.select(
        "conversation_id", "created_at"
    )
    latest_week = conversations.selectExpr(week_start("max(created_at)")).scalar()
    return conversations.where(expr(week_start("created_at")) == latest_week)


def shared_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of new conversations with those a week earlier using a self-join."""
    by_day = Helpdesk(spark, data_dir).conversations.groupBy(
        *exprs(f"{day_of('created_at')} AS date_day")
    )
    daily_counts = by_day.agg(*exprs("count(*) AS volume"))
    prior_week_counts = daily_counts.selectExpr(
        "date_add(date_day, 7) AS date_day", "volume AS volume_week_before"
    )
    return daily_counts.join(prior_week_counts, "date_day", "left")
