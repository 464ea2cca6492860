"""Alerts for senior agents about ongoing conversations at risk of a bad rating."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from deskpulse.functions.measures import MergeableAggregate
from deskpulse.functions.sql import exprs, literal
from deskpulse.functions.times import parse_export_time, seconds_between
from deskpulse.learning.ratings import RiskModel
from deskpulse.models import intermediate
from deskpulse.models.intermediate import IS_CUSTOMER_MESSAGE, RESPONSE_BUCKETS
from deskpulse.models.marts import (
    IS_INBOUND_SUPPORT,
    IS_POSITIVE,
    LAST_CLOSE_AGGREGATES,
)
from deskpulse.models.requesters import REQUESTER_AGGREGATES, with_accounts
from deskpulse.plans.incremental import ConversationTable, EventSummaries
from deskpulse.sources.keyed_table import KeyedTable, ChangeScope
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import literal_table
from deskpulse.streaming.feeds import Feeds, StreamingJob, split_feeds

_PROGRESS_AGGREGATES = {
    **REQUESTER_AGGREGATES,
    **LAST_CLOSE_AGGREGATES,
    **intermediate.FIRST_REPLY_AGGREGATES,
    **intermediate.ASSIGNMENT_AGGREGATES,
    "last_asked_at": MergeableAggregate.of(
        "max", "created_at", among=IS_CUSTOMER_MESSAGE
    ),
}
# A close can arrive on either feed first. Only a later customer message reopens the conversation.
_IS_ONGOING = """(closed_at IS NULL OR last_asked_at > closed_at)
    AND (state IS DISTINCT FROM 'closed' OR last_asked_at > updated_at)"""
_LAST_WAIT_STEP = f"INTERVAL {max(RESPONSE_BUCKETS.values())} SECONDS"
_ARRIVAL_TIME = f"""coalesce(
    conversation._sdc_batched_at, event._sdc_batched_at,
    {parse_export_time("coalesce(conversation.updated_at, event.updated_at)")})"""


@dataclass(frozen=True)
class AlertPolicy:
    """Alert recipients and risk threshold.

    Attributes:
        seniors: Admin ids across which alerts are distributed.
        min_risk: The minimum risk score that triggers an alert.
    """

    seniors: Sequence[str]
    min_risk: float = 0.25


def get_senior_agents(roster: DataFrame, seniority: DataFrame) -> list[str]:
    """Return the sorted ids of active roster members marked as senior."""
    seniors = roster.where("is_active").join(
        seniority.where("is_senior"), "admin_id", "left_semi"
    )
    return sorted(agent.admin_id for agent in seniors.collect())


def get_top_rated_agents(
    conversations: DataFrame, roster: DataFrame, k: int = 5
) -> list[str]:
    """Return the ``k`` active agents with the most positive ratings, as a fallback when no seniors are listed."""
    positive_counts = conversations.groupBy(
        *exprs("csat_rated_teammate_id AS admin_id")
    ).agg(*exprs(f"count_if({IS_POSITIVE}) AS praised"))
    ranked = (
        roster.where("is_active")
        .join(positive_counts, "admin_id", "left")
        .orderBy(desc("praised"), "admin_id")
    )
    return [agent.admin_id for agent in ranked.take(k)]


class RiskAlerts(StreamingJob):
    """Monitors all ongoing inbound support conversations, regardless of age, and alerts once per high-risk one.

    A conversation is scored when it changes. Risk also rises with each response time bucket while a customer
    waits for a first reply, so those not yet in the last bucket are rescored in every batch. Alerts are written
    to the ``outbox`` table and routed to a senior agent other than the assignee. They are timestamped with the
    job's clock (the latest load time seen so far) and are never raised for conversations known to be closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: RiskModel,
        roster: DataFrame,
        users: DataFrame,
        policy: AlertPolicy,
    ):
        super().__init__(spark, root)
        self.model = model
        self.users = users
        self.policy = policy
        summaries = EventSummaries(spark, root, _PROGRESS_AGGREGATES, roster)
        self.watchlist = ConversationTable(root, "watchlist", self._running, summaries)
        self.outbox = KeyedTable(spark, f"{root}/outbox", ["conversation_id"])
        self.clock = KeyedTable(spark, f"{root}/clock", ["name"])
        self.tables = [*self.watchlist.tables, self.outbox, self.clock]

    def source(self, feeds: Feeds) -> DataFrame:
        return feeds.both()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_time = self._now()
        now = batch_df.selectExpr(
            f"greatest(max({_ARRIVAL_TIME}), {literal(previous_time)})"
        ).first()[0]
        commit = self.watchlist.apply(*split_feeds(batch_df))

        watchlist = self.watchlist.table
        candidates = watchlist.read(
            ChangeScope(
                watchlist.changes(after=self.outbox.last_commit), "conversation_id"
            )
        )
        if previous_time:
            needs_rescoring = f"frt_seconds IS NULL AND created_at >= {literal(previous_time)} - {_LAST_WAIT_STEP}"
            candidates = candidates.union(
                watchlist.read(where=needs_rescoring)
            ).distinct()
        high_risk = self._scored(candidates, now).where(
            f"risk >= {literal(self.policy.min_risk)}"
        )
        alerts = materialize(self._addressed(high_risk, now))
        self.outbox.insert_new(alerts, commit, ChangeScope(alerts, "conversation_id"))
        clock_update = literal_table(
            self.spark, [("loader", now)], {"name": "string", "now": "timestamp_ntz"}
        )
        self.clock.commit(clock_update.selectExpr("*", "1 AS _sign"), commit)

    def result(self) -> DataFrame:
        """Return all ongoing conversations with their current ``risk``, plus any that triggered an alert."""
        ongoing = self._scored(self.watchlist.table.read(), self._now())
        joined = ongoing.selectExpr(
            "conversation_id", "risk", "true AS is_running"
        ).join(
            self.outbox.read().selectExpr("*", "true AS is_alert"),
            "conversation_id",
            "full",
        )
        return joined.fillna(False, ["is_running", "is_alert"])

    def _running(self, conversations: DataFrame, summary: DataFrame) -> DataFrame:
        with_measures = intermediate.with_response_measures(
            conversations.join(summary, "conversation_id")
        )
        input_cols = (
            "conversation_id",
            "created_at",
            "frt_seconds",
            "tag_names",
            "last_support_assignee_id",
        )
        ongoing = with_measures.where(f"{IS_INBOUND_SUPPORT} AND {_IS_ONGOING}").select(
            "user_id", *input_cols
        )
        return with_accounts(ongoing, self.users).select(*input_cols, "segment")

    def _now(self) -> datetime | None:
        return self.clock.read().first().now if self.clock.last_commit else None

    def _scored(self, conversations: DataFrame, now: datetime | None) -> DataFrame:
        """Add ``risk``, using the elapsed wait as the response time for unanswered conversations."""
        elapsed = seconds_between("created_at", f"greatest(created_at, {literal(now)})")
        return self.model.score(
            conversations.withColumn(
                "frt_seconds", expr(f"coalesce(frt_seconds, {elapsed}, 0)")
            )
        )

    def _addressed(self, high_risk: DataFrame, now: datetime | None) -> DataFrame:
        seniors = f"CAST(array({', '.join(map(literal, self.policy.seniors))}) AS ARRAY<STRING>)"
        return high_risk.selectExpr(
            "*", f"array_except({seniors}, array(last_support_assignee_id)) AS others"
        ).selectExpr(
            "conversation_id",
            f"CAST({literal(now)} AS TIMESTAMP_NTZ) AS alerted_at",
            "risk AS risk_at_alert",
            "get(others, pmod(hash(conversation_id), greatest(size(others), 1))) AS senior_admin_id",
        )
