"""Streaming tables built from the event feed only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskpulse.functions.measures import MergeableAggregate
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import hour_start, whole_seconds
from deskpulse.models.intermediate import IS_ADMIN_MESSAGE, IS_CUSTOMER_MESSAGE
from deskpulse.models.staging import EVENTS
from deskpulse.plans.incremental import EventSummaries, StagedTable
from deskpulse.sources.keyed_table import IDS_PER_RANGE, KeyedTable, ChangeScope
from deskpulse.sources.scratch import materialize
from deskpulse.streaming.feeds import Feeds, StreamingJob

SESSION_GAP_SECONDS = 30 * 60

_IS_ANSWER = f"is_close OR ({IS_ADMIN_MESSAGE})"
_TURN_AGGREGATES = {
    "answered_at": MergeableAggregate.of("max", "created_at", among=_IS_ANSWER),
    "first_asked_at": MergeableAggregate.of(
        "min", "created_at", among=IS_CUSTOMER_MESSAGE
    ),
    "last_asked_at": MergeableAggregate.of(
        "max", "created_at", among=IS_CUSTOMER_MESSAGE
    ),
    "n_asked": MergeableAggregate.of("count", "1", among=IS_CUSTOMER_MESSAGE),
    "part_id": MergeableAggregate.of("min", "part_id"),
}


class StreamingParts(StreamingJob):
    """Upserts each batch into the staged events table. Only higher-ranked versions replace stored ones."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.parts = StagedTable(spark, root, EVENTS)
        self.tables = [self.parts.table]

    def source(self, feeds: Feeds) -> DataFrame:
        return feeds.events()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.parts.merge(batch_df, load=batch_id)

    def result(self) -> DataFrame:
        return self.parts.read()


class WaitingQueue(StreamingJob):
    """Tracks conversations with customer messages after the latest human reply or close.

    A correction can retract a reply, so queue entries for changed conversations are recomputed from
    their summaries. Events are reread only for id ranges with messages both before and after the
    latest answer.
    """

    def __init__(
        self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(spark, root)
        event_filter = (
            f"created_at IS NOT NULL AND (({IS_CUSTOMER_MESSAGE}) OR {_IS_ANSWER})"
        )
        self.turns = EventSummaries(
            spark,
            root,
            _TURN_AGGREGATES,
            events=event_filter,
            ids_per_range=ids_per_range,
        )
        self.queue = KeyedTable(
            spark, f"{root}/waiting_queue", ["conversation_id"], ids_per_range
        )
        self.tables = [self.turns.parts.table, self.turns.table, self.queue]

    def source(self, feeds: Feeds) -> DataFrame:
        return feeds.events()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit = self.turns.merge(batch_df)
        scope = ChangeScope(
            self.turns.changed_events(after=self.queue.last_commit), "conversation_id"
        )
        ranges = self.turns.table.read(scope).selectExpr(
            "* EXCEPT (answered_at)",
            "max(answered_at) OVER (PARTITION BY conversation_id) AS answered_at",
        )
        unanswered = materialize(
            ranges.where("n_asked > 0 AND (last_asked_at > answered_at) IS NOT FALSE")
        )
        fully_pending_ranges = unanswered.where(
            "(first_asked_at > answered_at) IS NOT FALSE"
        )
        pending_messages = self._asked_after_answer(
            unanswered.where("first_asked_at <= answered_at")
        )
        pending = pending_messages.unionByName(
            fully_pending_ranges.select(pending_messages.columns)
        )
        agg_exprs = exprs(
            "min(first_asked_at) AS waiting_since",
            "max(last_asked_at) AS last_message_at",
            "sum(n_asked) AS nb_pending",
        )
        self.queue.replace(
            scope, pending.groupBy("conversation_id").agg(*agg_exprs), commit
        )

    def _asked_after_answer(self, ranges: DataFrame) -> DataFrame:
        """Return one row per pending message in these ranges. The range width bounds the rows per join key."""
        customer_messages = self.turns.events_around(ranges).where(IS_CUSTOMER_MESSAGE)
        answers = ranges.selectExpr(
            "conversation_id AS answered_in",
            "id_range AS answered_range",
            "answered_at",
        )
        is_pending = "conversation_id = answered_in AND id_range <=> answered_range AND created_at > answered_at"
        return customer_messages.join(
            answers, expr(is_pending), "left_semi"
        ).selectExpr(
            "conversation_id",
            "created_at AS first_asked_at",
            "created_at AS last_asked_at",
            "1L AS n_asked",
        )

    def result(self) -> DataFrame:
        return self.queue.read()


class HourlyVolume(StreamingJob):
    """Counts distinct events per hour and part group, using Spark's state store to deduplicate and aggregate."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = KeyedTable(
            spark, f"{root}/hourly_volume", ["window_start", "part_group"]
        )
        self.tables = [self.counts]

    def source(self, feeds: Feeds) -> DataFrame:
        return (
            EVENTS.parse(feeds.events())
            .where("part_id IS NOT NULL AND created_at IS NOT NULL")
            .selectExpr(
                f"{hour_start('created_at')} AS window_start", "part_group", "part_id"
            )
            .dropDuplicates()
            .groupBy("window_start", "part_group")
            .agg(*exprs("count(*) AS nb_events"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.counts.last_commit:
            self.counts.commit(batch_df.selectExpr("*", "1 AS _sign"), batch_id + 1)

    def result(self) -> DataFrame:
        return self.counts.read()


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each agent's intervals that overlap or are separated by at most the session gap."""
    window_spec = "PARTITION BY admin_id ORDER BY session_start, session_end"
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            "*",
            f"session_start > {prev_max_end} + INTERVAL {SESSION_GAP_SECONDS} SECONDS AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS session_no")
        .groupBy("admin_id", "session_no")
        .agg(
            *exprs(
                "min(session_start) AS session_start",
                "max(session_end) AS session_end",
                "sum(nb_moments) AS nb_moments",
            )
        )
        .drop("session_no")
    )


class AgentSessions(StreamingJob):
    """Sessionizes agent messages, starting a new session after a gap of more than 30 minutes.

    Timestamps in the same half-hour bucket always share a session, so they are pre-aggregated into one
    interval. Each agent then has at most 48 new and 48 stored intervals per day, regardless of volume.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sessions = KeyedTable(
            spark, f"{root}/agent_sessions", ["admin_id", "session_start"]
        )
        self.tables = [self.sessions]

    def source(self, feeds: Feeds) -> DataFrame:
        messages = EVENTS.parse(feeds.events()).where(IS_ADMIN_MESSAGE)
        return (
            messages.selectExpr("author_id AS admin_id", "created_at AS moment")
            .dropna()
            .dropDuplicates()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_commit = self.sessions.last_commit
        if batch_id < last_commit:
            return
        intervals = (
            batch_df.groupBy(
                *exprs(
                    "admin_id",
                    f"{whole_seconds('moment')} div {SESSION_GAP_SECONDS} AS half_hour",
                )
            )
            .agg(
                *exprs(
                    "min(moment) AS session_start",
                    "max(moment) AS session_end",
                    "count(*) AS nb_moments",
                )
            )
            .drop("half_hour")
        )
        scope = ChangeScope(batch_df, "admin_id")
        if last_commit:
            intervals = intervals.unionByName(self.sessions.read(scope))
        self.sessions.replace(scope, merge_sessions(intervals), batch_id + 1)

    def result(self) -> DataFrame:
        return self.sessions.read()
