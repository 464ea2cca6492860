"""Backlog size over time and survival analysis of resolution times."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from deskpulse.functions.measures import ratio
from deskpulse.functions.sql import exprs, literal
from deskpulse.functions.times import exact_seconds_between
from deskpulse.models.marts import IS_SUPPORT
from deskpulse.sources.tables import union_all

_HAS_VALID_LIFETIME = "conversation_created_at IS NOT NULL AND (closed_at >= conversation_created_at) IS NOT FALSE"


def backlog_hourly(fact: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return hourly snapshots of open and unanswered support conversation counts and mean backlog age.

    A conversation changes the backlog at most three times: when it is opened, answered and closed. These
    deltas are pre-aggregated by hour, so the running totals process only one row per hour.
    """
    start_ts = literal(datetime.combine(first_day, time()))
    n_hours = 24 * ((last_day - first_day).days + 1)

    def ceil_to_snapshot_index(timestamp_col: str) -> str:
        hour_offset = f"CAST(ceil({exact_seconds_between(start_ts, timestamp_col)} / 3600) AS BIGINT)"
        return f"least(greatest(coalesce({hour_offset}, {n_hours}), 0), {n_hours})"

    lifecycles = fact.where(f"{IS_SUPPORT} AND {_HAS_VALID_LIFETIME}").selectExpr(
        f"{exact_seconds_between(start_ts, 'conversation_created_at')} AS born",
        f"{ceil_to_snapshot_index('conversation_created_at')} AS opened",
        f"{ceil_to_snapshot_index('first_admin_reply_at')} AS answered",
        f"{ceil_to_snapshot_index('closed_at')} AS closed",
    )
    deltas = lifecycles.selectExpr(
        "born",
        """stack(3,
            opened, 1, 1,
            greatest(opened, least(answered, closed)), 0, -1,
            closed, -1, 0
        ) AS (hour_no, open, unanswered)""",
    )
    hour_spine = fact.sparkSession.range(n_hours, numPartitions=1).toDF("hour_no")
    hourly_deltas = (
        union_all([deltas, hour_spine])
        .where(f"hour_no < {n_hours}")
        .groupBy("hour_no")
        .agg(
            *exprs(
                "sum(open) AS open",
                "sum(unanswered) AS unanswered",
                "sum(open * born) AS born",
            )
        )
    )
    running_totals = hourly_deltas.selectExpr(
        "hour_no",
        *(
            f"zeroifnull(sum({name}) OVER (ORDER BY hour_no)) AS {name}"
            for name in ("open", "unanswered", "born")
        ),
    )
    return running_totals.selectExpr(
        f"{start_ts} + hour_no * INTERVAL 1 HOUR AS snapshot_at",
        "open AS nb_open",
        "unanswered AS nb_unanswered",
        f"{ratio('3600 * hour_no * open - born', '3600 * open')} AS avg_age_hours",
    )


def resolution_survival(fact: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the share of support conversations still open after each whole hour, by priority (Kaplan-Meier).

    Conversations still open at ``cutoff`` are right-censored at their observed duration; excluding them
    would bias resolution times downward.
    """
    cutoff_ts = literal(cutoff)
    observed_seconds = exact_seconds_between(
        "conversation_created_at", f"least(closed_at, {cutoff_ts})"
    )
    duration_counts = (
        fact.where(
            f"{IS_SUPPORT} AND {_HAS_VALID_LIFETIME} AND conversation_created_at < {cutoff_ts}"
        )
        .groupBy(
            *exprs(
                "is_priority IS TRUE AS is_priority",
                f"{observed_seconds} div 3600 AS duration_hours",
            )
        )
        .agg(
            *exprs(
                "count(*) AS n_leaving",
                f"count_if(closed_at < {cutoff_ts}) AS n_resolved",
            )
        )
    )
    at_risk = duration_counts.selectExpr(
        "is_priority",
        "duration_hours",
        "sum(n_leaving) OVER (PARTITION BY is_priority ORDER BY duration_hours DESC) AS n_at_risk",
        "n_resolved",
        "n_leaving - n_resolved AS n_censored",
    )
    window_spec = Window.partitionBy("is_priority").orderBy("duration_hours")
    return at_risk.withColumn(
        "still_open_share",
        product(expr("1 - n_resolved / n_at_risk")).over(window_spec),
    )
