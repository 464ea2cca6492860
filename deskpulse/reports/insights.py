"""Support workload reports by hour, weekday, agent and tag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from deskpulse.functions import times
from deskpulse.functions.measures import percent, percent_true
from deskpulse.functions.sql import exprs, literal, map_codes
from deskpulse.models.marts import IS_INBOUND_SUPPORT, IS_SUPPORT

# Display names of the weekdays, Monday first.
WEEKDAY_LABELS = (
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
    "Dimanche",
)

HOUR_COLUMNS = [f"h{hour:02d}" for hour in range(24)]

_WEEKDAY = f"{times.iso_weekday('conversation_created_at')} AS dow"


def heatmap_matrix(fact: DataFrame) -> DataFrame:
    """Pivot all-time support volume into seven weekday rows by 24 hour columns, filling gaps with zero."""
    hour_expr = "format_string('h%02d', hour(conversation_created_at)) AS hour"
    pivoted = (
        fact.where(IS_SUPPORT)
        .selectExpr(_WEEKDAY, hour_expr)
        .groupBy("dow")
        .pivot("hour", HOUR_COLUMNS)
        .count()
    )
    weekdays = fact.sparkSession.range(1, 8, numPartitions=1).toDF("dow")
    return weekdays.join(pivoted, "dow", "left").fillna(0).orderBy("dow")


def agent_workload(messages: DataFrame, roster: DataFrame) -> DataFrame:
    """Count conversations and messages per roster member, busiest first; inactive members get zeros."""
    workload = messages.groupBy("admin_id").agg(
        *exprs(
            "count(DISTINCT conversation_id) AS conversations", "count(*) AS messages"
        )
    )
    return (
        roster.join(workload, "admin_id", "left")
        .selectExpr(
            "admin_id",
            "first_name AS agent",
            "zeroifnull(conversations) AS nb_conv",
            "zeroifnull(messages) AS nb_messages",
        )
        .orderBy(desc("nb_conv"), "admin_id")
    )


def tag_share(fact: DataFrame, tag: str) -> DataFrame:
    """Return occurrences of ``tag``, including duplicates, as a percentage of all support conversations."""
    tag_count_expr = (
        f"zeroifnull(sum(array_size(filter(tag_names, name -> name = {literal(tag)}))))"
    )
    totals = fact.where(IS_SUPPORT).selectExpr(
        f"{literal(tag)} AS sujet",
        f"{tag_count_expr} AS n_conv_taggees",
        "count(*) AS total_support",
    )
    return totals.selectExpr(
        "*", f"{percent('n_conv_taggees', 'total_support', 1)} AS pct_du_total"
    )


def weekday_performance(fact: DataFrame) -> DataFrame:
    """Return inbound support volume, response speed and CSAT per weekday. Rates include unrated conversations."""
    weekday_stats = (
        fact.where(IS_INBOUND_SUPPORT)
        .groupBy(*exprs(_WEEKDAY))
        .agg(
            *exprs(
                "count(*) AS volume",
                f"{percent_true('is_replied_under_5min', digits=1)} AS pct_under_5min",
                f"{percent_true('is_csat_positive', digits=1)} AS pct_csat_positive",
            )
        )
    )
    label_expr = map_codes("dow", dict(enumerate(WEEKDAY_LABELS, 1)))
    return weekday_stats.selectExpr(
        "dow", f"{label_expr} AS jour", "* EXCEPT (dow)"
    ).orderBy(asc_nulls_last("dow"))
