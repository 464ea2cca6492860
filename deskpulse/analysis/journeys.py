"""Customer activity preceding a support contact: prior conversations and product usage.

These are logically range joins, but joining each conversation to every row in its range would be
quadratic for a very active customer. Instead, each customer's events are unioned into one timeline,
with a boundary row at the start of each lookback window. The count within a window is then the
difference between two running counts.

``requests`` are the staged conversations with their ``user_id``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from deskpulse.functions.measures import distinct_tags, percent
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import seconds_between
from deskpulse.operators.timelines import Timelines, following, previous, running_count
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import union_all

# Tie-break order for events with the same timestamp. It makes both window bounds inclusive.
_PERIOD_START, _USE, _CONTACT = 0, 1, 2

_HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND created_at IS NOT NULL"


def _interval_literal(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def _build_lookback_boundaries(
    requests: DataFrame, lookback: timedelta, *columns: str
) -> DataFrame:
    """Return two rows per conversation: the start of its lookback window and the contact itself."""
    stack_expr = f"stack(2, created_at - {_interval_literal(lookback)}, {_PERIOD_START}, created_at, {_CONTACT})"
    return requests.where(_HAS_USER_AND_TIMESTAMP).selectExpr(
        "user_id", "conversation_id AS id", f"{stack_expr} AS (instant, kind)", *columns
    )


def _build_usage_events(usage: DataFrame) -> DataFrame:
    """Return one event per usage row with a ``user_id``, deduplicating retried rows."""
    deduplicated = usage.where("user_id IS NOT NULL").distinct()
    return deduplicated.selectExpr(
        "user_id",
        "usage_id AS id",
        "occurred_at AS instant",
        f"{_USE} AS kind",
        "feature",
        "outcome",
    )


def _build_user_timelines(*event_dfs: DataFrame) -> Timelines:
    return Timelines.of(union_all(event_dfs), "user_id", ["instant", "kind", "id"])


def _lookback_delta(count_col: str) -> str:
    """Return a SQL aggregate for the increase in a running count between a conversation's two boundary rows."""
    return f"sum(IF(kind = {_CONTACT}, {count_col}, -{count_col}))"


def _value_at_contact(value_expr: str) -> str:
    """Return a SQL aggregate over a conversation's two boundary rows that selects the contact row's value."""
    return f"max({value_expr}) FILTER (WHERE kind = {_CONTACT})"


def repeat_contacts(requests: DataFrame) -> DataFrame:
    """Return each conversation with the customer's previous one and their contact count in the prior 7 days."""
    boundaries = _build_lookback_boundaries(
        requests, timedelta(days=7), f"{distinct_tags()} AS tags"
    )
    scanned = _build_user_timelines(boundaries).scan(
        contacts=running_count(f"kind = {_CONTACT}"),
        earlier=previous(f"IF(kind = {_CONTACT}, struct(id, instant, tags), NULL)"),
    )
    return scanned.rows.groupBy(*exprs("id AS conversation_id", "user_id")).agg(
        *exprs(
            f"{_value_at_contact('earlier.id')} AS previous_conversation_id",
            f"{_value_at_contact(seconds_between('earlier.instant', 'instant'))} AS gap_seconds",
            f"{_value_at_contact('arrays_overlap(tags, earlier.tags)')} AS shares_tag",
            f"{_lookback_delta('contacts')} - 1 AS nb_prior_7d",
        )
    )


def last_feature_before_contact(
    requests: DataFrame, usage: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the requester's last usage event and usage and error counts within ``lookback``, per conversation."""
    requests = materialize(requests.select("conversation_id", "user_id", "created_at"))
    usage_struct = "struct(id AS usage_id, feature, outcome, instant AS occurred_at)"
    scanned = _build_user_timelines(
        _build_lookback_boundaries(requests, lookback), _build_usage_events(usage)
    ).scan(
        uses=running_count(f"kind = {_USE}"),
        errors=running_count("outcome = 'error'"),
        last_use=previous(f"IF(kind = {_USE}, {usage_struct}, NULL)"),
    )
    last_use_in_window = f"IF(last_use.occurred_at >= instant - {_interval_literal(lookback)}, last_use, NULL)"
    recent_usage = (
        scanned.rows.where(f"kind <> {_USE}")
        .groupBy(*exprs("id AS conversation_id"))
        .agg(
            *exprs(
                f"{_value_at_contact(last_use_in_window)} AS last_use",
                f"{_lookback_delta('uses')} AS uses",
                f"{_lookback_delta('errors')} AS errors",
            )
        )
    )
    return requests.join(recent_usage, "conversation_id", "left").selectExpr(
        "conversation_id",
        "user_id",
        "last_use.*",
        "zeroifnull(uses) AS nb_recent_uses",
        "zeroifnull(errors) AS nb_recent_errors",
    )


def feature_contact_rate(
    requests: DataFrame, usage: DataFrame, lookahead: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute how often usage is followed by a conversation within ``lookahead``, per feature and outcome."""
    contacts = requests.where(_HAS_USER_AND_TIMESTAMP).selectExpr(
        "user_id",
        "conversation_id AS id",
        "created_at AS instant",
        f"{_CONTACT} AS kind",
    )
    scanned = _build_user_timelines(contacts, _build_usage_events(usage)).scan(
        next_contact=following(f"IF(kind = {_CONTACT}, instant, NULL)")
    )
    totals = (
        scanned.rows.where(f"kind = {_USE}")
        .groupBy("feature", "outcome")
        .agg(
            *exprs(
                "count(*) AS nb_uses",
                "count(DISTINCT user_id) AS nb_users",
                f"count_if(next_contact <= instant + {_interval_literal(lookahead)}) AS nb_followed",
            )
        )
    )
    return totals.selectExpr(
        "*", f"{percent('nb_followed', 'nb_uses')} AS pct_followed"
    )
