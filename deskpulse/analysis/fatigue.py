"""Analysis of whether response speed and CSAT decline with an agent's cumulative weekly workload."""

from pyspark.sql import DataFrame

from deskpulse.functions.measures import mean, percent_true
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import iso_weekday, week_start
from deskpulse.models.marts import IS_POSITIVE, IS_SUPPORT
from deskpulse.operators.lookup import flag_members, lookup
from deskpulse.operators.timelines import (
    Timelines,
    previous,
    running_count,
    running_total,
)
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import union_all


def workload_fatigue(
    fact: DataFrame, messages: DataFrame, roster: DataFrame
) -> DataFrame:
    """Aggregate roster members' first responses to support conversations by weekday and load quartile.

    A response's load is the number of messages its author sent earlier that week. Quartiles are
    computed per agent, so high-volume agents are not compared with low-volume ones.
    """
    responses_with_load = _with_load(_get_roster_responses(fact, roster), messages)
    measures = exprs(
        "count(*) AS volume",
        f"{mean('load')} AS avg_load",
        f"{percent_true('is_replied_under_5min')} AS pct_under_5min",
        "count(csat_rating) AS n_csat",
        f"{mean('csat_rating')} AS avg_csat",
        f"{percent_true(IS_POSITIVE, 'csat_rating IS NOT NULL')} AS pct_csat_positive",
    )
    keys = exprs(
        f"{iso_weekday('moment')} AS day_iso",
        "1 + 4 * n_lighter div n_responses AS load_quartile",
    )
    return _with_load_rank(responses_with_load).groupBy(*keys).agg(*measures)


def _get_roster_responses(fact: DataFrame, roster: DataFrame) -> DataFrame:
    responses = fact.where(f"{IS_SUPPORT} AND frt_seconds IS NOT NULL").selectExpr(
        "first_responder_admin_id AS admin_id",
        "first_admin_reply_at AS moment",
        "conversation_id",
        "is_replied_under_5min",
        "csat_rating",
    )
    flagged = flag_members(
        responses,
        "admin_id",
        roster.select("admin_id"),
        "is_member",
        ["conversation_id"],
    )
    return flagged.where("is_member").drop("is_member")


def _with_load(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the ``load`` column. Responses sort first on timestamp ties, so only strictly earlier messages count."""
    sent_counts = (
        messages.groupBy(*exprs("admin_id", "sent_at AS moment"))
        .agg(*exprs("count(*) AS n_sent"))
        .dropna()
    )
    combined = union_all([responses.selectExpr("*", "0L AS n_sent"), sent_counts])
    keyed_events = combined.selectExpr(
        "*", f"concat({week_start('moment')}, admin_id) AS agent_week"
    )
    timelines = Timelines.of(
        keyed_events, "agent_week", ["moment", "n_sent", "conversation_id"]
    )
    return (
        timelines.scan(load=running_total("n_sent"))
        .rows.where("n_sent = 0")
        .select(*responses.columns, "load")
    )


def _with_load_rank(responses: DataFrame) -> DataFrame:
    """Add the agent's response count (``n_responses``) and the number with a strictly lower load (``n_lighter``)."""
    timelines = Timelines.of(responses, "admin_id", ["load", "conversation_id"])
    response_counts = materialize(
        timelines.rows.groupBy("admin_id").agg(*exprs("count(*) AS n_responses"))
    )
    rank_at_change = "IF(load <=> load_before, NULL, position - 1)"
    numbered = timelines.scan(
        position=running_count(), load_before=previous("load")
    ).scan(last_step=previous(rank_at_change))
    ranked = numbered.rows.selectExpr(
        *responses.columns, f"coalesce({rank_at_change}, last_step) AS n_lighter"
    )
    return lookup(ranked, response_counts, "admin_id", ["conversation_id"])
