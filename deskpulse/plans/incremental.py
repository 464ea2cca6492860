"""Incremental maintenance of stored tables, as an alternative to a full rebuild.

Merging raw versions is idempotent, since only a higher-precedence version changes anything. Each
derived table uses its upstream table's commit number as a high-water mark to find unprocessed
changes. If a run is interrupted, the next one processes the remaining changes.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.measures import MergeableAggregate
from deskpulse.functions.sql import exprs
from deskpulse.models import intermediate, marts
from deskpulse.models.staging import CONVERSATIONS, EVENTS, Export
from deskpulse.operators.spines import build_date_spine
from deskpulse.plans.concurrency import run_concurrently
from deskpulse.sources.keyed_table import IDS_PER_RANGE, KeyedTable, ChangeScope
from deskpulse.sources.tables import union_all

# Merges a stored row with the top-ranked incoming version. The stored row wins ties, so replays are no-ops.
_MERGED_STRUCT = """struct(
    greatest(before.version, arrived.version) AS version,
    least(before.first_load, arrived.first_load) AS first_load,
    IF(before.version >= arrived.version, before.current_load, arrived.current_load) AS current_load
)"""
_SELDOM_SUMMARIZED = (
    "updated_at",
    "notified_at",
    "conversation_created_at",
    "part_group",
    "author_type",
    "assigned_to_type",
)


class StagedTable:
    """A staging model that accepts out-of-order raw rows. Malformed values become null and do not fail the load.

    In addition to the model's columns, it stores the raw ``version`` to rank incoming rows against, the
    ``first_load`` that contained the id and the ``current_load`` that delivered that version.

    The ``deferred`` columns are not stored separately: they are parsed from the raw version on read,
    when needed. The set must not change for the life of the table, and ``where`` filters must not reference them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export: Export,
        ids_per_range: int = IDS_PER_RANGE,
        deferred: Collection[str] = (),
    ):
        self.export = export
        self.deferred = deferred
        self.table = KeyedTable(
            spark, f"{root}/{export.model}", [export.key], ids_per_range
        )

    def merge(self, raw_df: DataFrame, load: int, commit: int | None = None) -> int:
        """Upsert one load, reading only the stored rows for its ids, and return the commit number."""
        export = self.export
        key = export.key
        last_commit = self.table.last_commit
        version_expr = f"struct({', '.join(export.precedence)})"
        image_expr = f"struct({version_expr} AS version, {load:d}L AS first_load, {load:d}L AS current_load)"
        incoming = export.identified(raw_df).selectExpr(
            f"id AS {key}", f"{image_expr} AS image"
        )
        candidates = incoming.selectExpr("*", "CAST(NULL AS BIGINT) AS _commit")
        change_scope = ChangeScope(incoming, key)
        if last_commit:
            existing = self.table.additions(change_scope)
            existing = existing.selectExpr(
                key, "struct(version, first_load, current_load) AS image", "_commit"
            )
            candidates = candidates.unionByName(existing)
        image_aggs = (
            "max(image) FILTER (WHERE _commit IS NULL) AS arrived",
            "max_by(image, _commit) AS before",
        )
        commit = commit or last_commit + 1
        self.table.commit_groups(
            change_scope, candidates, image_aggs, self._changes, commit
        )
        return commit

    def _changes(self, image_pairs: DataFrame) -> DataFrame:
        """Derive signed change rows from each id's top incoming (``arrived``) and stored (``before``) row images."""
        key = self.export.key
        merged = image_pairs.selectExpr(key, "before", f"{_MERGED_STRUCT} AS after")
        changes = (
            merged.where("after IS DISTINCT FROM before")
            .selectExpr(
                f"{key} AS id", "explode(map(1, after, -1, before)) AS (_sign, image)"
            )
            .where("image IS NOT NULL")
            .selectExpr("id", "image.version.*", "image.*", "_sign")
        )
        return self.export.parse(
            changes, "first_load", "current_load", "version", "_sign"
        ).drop(*self.deferred)

    def _completed(self, stored_df: DataFrame) -> DataFrame:
        """Parse the deferred columns and add them to the stored rows, in the model's column order."""
        if not self.deferred:
            return stored_df
        export = self.export
        parsed = export.parse(
            stored_df.selectExpr(
                f"{export.key} AS id", "version.*", "struct(*) AS stored"
            ),
            "stored",
        )
        columns = dict.fromkeys([export.key, *export.columns, *stored_df.columns])
        return parsed.selectExpr(
            *(
                name if name in self.deferred else f"stored.{name} AS {name}"
                for name in columns
            )
        )

    def changes(self, after: int) -> DataFrame:
        """Return the staged rows added or retracted by commits later than ``after``, with their ``_sign``."""
        return self._completed(self.table.changes(after))

    def read(
        self,
        scope: ChangeScope | None = None,
        where: str = "true",
        whole_ranges: bool = False,
    ) -> DataFrame:
        """Read the staging model, optionally filtered. The rows match a full build over all merged loads."""
        df = self._completed(self.table.read(scope, where, whole_ranges))
        return df.drop("version", "first_load", "current_load")

    def read_with_loads(self) -> DataFrame:
        """Read the staging model, including ``first_load`` and ``current_load``."""
        return self._completed(self.table.read()).drop("version")


class EventSummaries:
    """The staged events and their partial aggregates per conversation and event id range.

    A new or corrected event triggers reaggregation of only its own id range. A conversation's measures
    are then merged from one row per range, so even a very large conversation's full history is never rescanned.

    Args:
        spark: The Spark session.
        root: The root directory for both tables.
        measures: The aggregates over staged events, by name.
        roster: The support team roster, required if the measures use ``to_support``.
        events: A SQL predicate selecting the events the measures depend on. Other events trigger no recomputation.
        ids_per_range: The size of an id range, for both event and conversation ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        measures: Mapping[str, MergeableAggregate],
        roster: DataFrame | None = None,
        events: str = "true",
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.spark = spark
        self.measures = measures
        self.roster = roster
        self.events = f"conversation_id IS NOT NULL AND ({events})"
        self.ids_per_range = ids_per_range
        deferred = [name for name in _SELDOM_SUMMARIZED if name not in events.lower()]
        self.parts = StagedTable(spark, root, EVENTS, ids_per_range, deferred)
        self.table = KeyedTable(
            spark,
            f"{root}/event_summaries",
            ["conversation_id", "id_range"],
            ids_per_range,
        )

    def merge(self, raw_events: DataFrame, commit: int | None = None) -> int:
        """Upsert raw events, refresh the affected summaries, and return the commit number."""
        commit = commit or self.parts.table.last_commit + 1
        self.parts.merge(raw_events, commit, commit)
        last_commit = self.table.last_commit
        changes = self.changed_events(after=last_commit)
        events = self.events_around(changes if last_commit else None)
        if self.roster is not None:
            events = intermediate.flag_support_assignments(events, self.roster)
        partial_aggs = (
            f"{measure.partial} AS {name}" for name, measure in self.measures.items()
        )
        # Aggregate before filtering to the scope, so a skewed conversation is combined map-side before any shuffle.
        summaries = events.groupBy(*self.table.keys).agg(*exprs(*partial_aggs))
        change_scope = ChangeScope(changes, *self.table.keys)
        self.table.replace(
            change_scope,
            self.table.narrow(summaries, change_scope) if last_commit else summaries,
            commit,
        )
        return commit

    def changed_events(self, after: int) -> DataFrame:
        """Return events added or retracted since commit ``after``. A moved event appears under both conversations."""
        return self._with_range(self.parts.changes(after).where(self.events))

    def events_around(self, df: DataFrame | None) -> DataFrame:
        """Return at least the current events in the ``id_range`` of each ``part_id`` in ``df``, or all if it is None."""
        scope = None if df is None else ChangeScope(df, "part_id")
        return self._with_range(self.parts.read(scope, self.events, whole_ranges=True))

    def read(self, scope: ChangeScope | None = None) -> DataFrame:
        """Return the merged measures for each conversation in ``scope``."""
        final_aggs = (
            f"{measure.merged(name)} AS {name}"
            for name, measure in self.measures.items()
        )
        return (
            self.table.read(scope).groupBy("conversation_id").agg(*exprs(*final_aggs))
        )

    def _with_range(self, events: DataFrame) -> DataFrame:
        return events.selectExpr("*", f"{self.parts.table.id_range} AS id_range")


class ConversationTable:
    """A model with one row per conversation, recomputed only for conversations that changed.

    Args:
        root: The root directory for the model and its staged conversations.
        name: The model's name.
        model: Builds the model from staged conversations and their event measures.
        summaries: Maintains the event measures.
    """

    def __init__(
        self,
        root: str,
        name: str,
        model: Callable[[DataFrame, DataFrame], DataFrame],
        summaries: EventSummaries,
    ):
        self.spark = summaries.spark
        self.model = model
        self.summaries = summaries
        # Each version is read about once, so parsing on read costs no more and skips columns the model does not use.
        deferred = list(CONVERSATIONS.columns)
        self.conversations = StagedTable(
            self.spark, root, CONVERSATIONS, summaries.ids_per_range, deferred
        )
        self.table = KeyedTable(
            self.spark, f"{root}/{name}", ["conversation_id"], summaries.ids_per_range
        )
        self.tables = [
            self.conversations.table,
            summaries.parts.table,
            summaries.table,
            self.table,
        ]

    def apply(self, raw_conversations: DataFrame, raw_events: DataFrame) -> int:
        """Merge new, late-arriving and corrected raw rows, and return the resulting commit number."""
        commit = (
            max(
                self.conversations.table.last_commit,
                self.summaries.parts.table.last_commit,
            )
            + 1
        )
        merge_jobs = {
            "conversations": partial(
                self.conversations.merge, raw_conversations, commit, commit
            ),
            "events": partial(self.summaries.merge, raw_events, commit),
        }
        run_concurrently(self.spark, merge_jobs)

        last_commit = self.table.last_commit
        upstream_changes = [
            self.conversations.table.changes(last_commit),
            self.summaries.changed_events(last_commit),
        ]
        change_scope = ChangeScope(
            union_all(df.select("conversation_id") for df in upstream_changes),
            "conversation_id",
        )
        read_scope = change_scope if last_commit else None
        self.table.replace(
            change_scope,
            self.model(
                self.conversations.read(read_scope), self.summaries.read(read_scope)
            ),
            commit,
        )
        return commit

    def compact(self) -> None:
        """Compact the small files left by incremental loads. Run periodically, between or during loads."""
        for table in self.tables:
            table.compact()


def incremental_fact(
    spark: SparkSession,
    root: str,
    roster: DataFrame,
    ids_per_range: int = IDS_PER_RANGE,
) -> ConversationTable:
    """Return the incrementally maintained conversation fact table. A new roster requires a new ``root``."""
    summaries = EventSummaries(
        spark, root, marts.EVENT_SUMMARY_AGGREGATES, roster, ids_per_range=ids_per_range
    )
    return ConversationTable(
        root, "fct_conversations", marts.fact_from_summary, summaries
    )


def refresh_fact(
    fact: ConversationTable, raw_conversations: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Apply one incremental load to the fact table, and return the inserted or updated conversations."""
    commit = fact.apply(raw_conversations, raw_events)
    changes = fact.table.changes(after=commit - 1)
    diff_columns = ("frt_bucket", "nb_messages_total", "csat_rating")
    before = changes.where("_sign < 0").selectExpr(
        "conversation_id", f"struct({', '.join(diff_columns)}) AS before"
    )
    return (
        changes.where("_sign > 0")
        .join(before, "conversation_id", "left")
        .selectExpr(
            "conversation_id",
            "IF(before IS NULL, 'insert', 'update') AS change_type",
            *(
                column
                for name in diff_columns
                for column in (f"before.{name} AS old_{name}", name)
            ),
            "state",
            "closed_at",
            "is_handled_by_support",
        )
    )


class AgentDailyTable:
    """The daily agent fact table, stored so that any date range can be backfilled independently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{root}/fct_agent_daily", ["date_day", "admin_id"]
        )

    def backfill(
        self,
        roster: DataFrame,
        messages: DataFrame,
        fact: DataFrame,
        start_date: date,
        end_date: date,
    ) -> None:
        """Replace or insert the days from ``start_date`` through ``end_date`` in one commit; other days are unchanged."""
        date_scope = ChangeScope(
            build_date_spine(self.spark, start_date, end_date), "date_day"
        )
        self.table.replace(
            date_scope,
            marts.fct_agent_daily(roster, messages, fact, start_date, end_date),
        )

    def read(self) -> DataFrame:
        """Read the stored fact table."""
        return self.table.read()
