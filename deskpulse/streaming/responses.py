"""Streaming response times and response target alerts, built from the conversation and event feeds."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.measures import percent
from deskpulse.functions.sql import literal
from deskpulse.functions.times import week_start
from deskpulse.models.intermediate import (
    FIRST_REPLY_AGGREGATES,
    IS_ADMIN_MESSAGE,
    first_response_from_summary,
)
from deskpulse.models.marts import (
    EVENT_SUMMARY_AGGREGATES,
    IS_INBOUND_SUPPORT,
    fact_from_summary,
)
from deskpulse.plans.incremental import ConversationTable, EventSummaries
from deskpulse.sources.keyed_table import KeyedTable
from deskpulse.streaming.feeds import Feeds, StreamingJob, split_feeds


class StreamingFirstResponse(StreamingJob):
    """Tracks each conversation's first response, even if the reply arrives before the conversation or is corrected."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        reply_summaries = EventSummaries(
            spark, root, FIRST_REPLY_AGGREGATES, events=IS_ADMIN_MESSAGE
        )
        self.responses = ConversationTable(
            root, "first_response", first_response_from_summary, reply_summaries
        )
        self.tables = self.responses.tables

    def source(self, feeds: Feeds) -> DataFrame:
        return feeds.both()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.responses.apply(*split_feeds(batch_df))

    def result(self) -> DataFrame:
        return self.responses.table.read().drop("frt_minutes")


class ResponseTargetAlerts(StreamingJob):
    """Tracks the week-to-date percentage of inbound support conversations answered within five minutes.

    A day is inserted into the ``outbox`` only the first time its percentage is below ``target_percent``.
    Late-arriving rows continue to update the result, but existing alerts are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roster: DataFrame,
        target_percent: float = 70,
    ):
        super().__init__(spark, root)
        self.target_percent = target_percent
        summaries = EventSummaries(
            spark,
            root,
            EVENT_SUMMARY_AGGREGATES,
            roster,
            events=f"is_assignment OR ({IS_ADMIN_MESSAGE})",
        )
        self.counted = ConversationTable(
            root, "counted_conversations", self._counted, summaries
        )
        self.days = KeyedTable(spark, f"{root}/daily_totals", ["date_day"])
        self.outbox = KeyedTable(spark, f"{root}/outbox", ["date_day"])
        self.tables = [*self.counted.tables, self.days, self.outbox]

    @staticmethod
    def _counted(conversations: DataFrame, summary: DataFrame) -> DataFrame:
        return (
            fact_from_summary(conversations, summary)
            .where(f"{IS_INBOUND_SUPPORT} AND conversation_created_at IS NOT NULL")
            .selectExpr(
                "conversation_id",
                "conversation_created_date AS date_day",
                "is_replied_under_5min",
            )
        )

    def source(self, feeds: Feeds) -> DataFrame:
        return feeds.both()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit = self.counted.apply(*split_feeds(batch_df))
        deltas = self.counted.table.changes(after=self.days.last_commit).selectExpr(
            "date_day", "_sign AS volume", "IF(is_replied_under_5min, _sign, 0) AS fast"
        )
        self.days.accumulate(deltas, count="volume", number=commit)
        self.outbox.insert_new(self.result().where("is_alert").drop("is_alert"), commit)

    def result(self) -> DataFrame:
        week_window = f"OVER (PARTITION BY {week_start('date_day')} ORDER BY date_day)"
        running_totals = self.days.read().selectExpr(
            "date_day",
            f"{week_start('date_day')} AS week_start_date",
            f"sum(volume) {week_window} AS volume_to_date",
            f"sum(fast) {week_window} AS nb_under_5min",
        )
        pct_expr = percent("nb_under_5min", "volume_to_date")
        return running_totals.selectExpr(
            "*",
            f"{pct_expr} AS pct_under_5min",
            f"{pct_expr} < {literal(self.target_percent)} AS is_alert",
        )
