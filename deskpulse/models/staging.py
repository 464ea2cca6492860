"""Staging models: one deduplicated, typed row per conversation and per event.

The exports contain every version of a record. Deduplication runs on the raw text before parsing,
so a malformed version that was later corrected has no effect.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deskpulse.functions import payloads
from deskpulse.functions.sql import aliased, literal
from deskpulse.functions.times import parse_export_time, parse_offset_time
from deskpulse.operators.ranking import get_latest_records
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS, TABLE_SCHEMAS

_VERSION_KEYS = ("updated_at", "_sdc_sequence")


@dataclass(frozen=True)
class ValidatedField:
    """A raw field that may be null but must not be malformed.

    Attributes:
        column: Name of the raw column.
        value: SQL expression for the parsed value; null if the input is missing or malformed.
        is_garbled: SQL predicate for whether a null parsed value was caused by malformed input.
        defect: Error code reported for malformed input.
    """

    column: str
    value: str
    is_garbled: str
    defect: str

    def read(self, strict: bool) -> str:
        """Return the parsing expression. Malformed input raises in strict mode and yields null otherwise."""
        if not strict:
            return self.value
        message = f"concat({literal(self.defect)}, ' in id ', coalesce(CAST(id AS STRING), 'null'))"
        return f"coalesce({self.value}, CASE WHEN {self.is_garbled} THEN raise_error({message}) END)"


def _timestamp_field(column: str) -> ValidatedField:
    return ValidatedField(
        column,
        parse_export_time(column),
        f"{column} IS NOT NULL",
        f"unreadable_{column}",
    )


def _json_field(column: str, value_expr: str) -> ValidatedField:
    return ValidatedField(
        column, value_expr, payloads.is_malformed_json(column), f"malformed_{column}"
    )


@dataclass(frozen=True)
class Export:
    """Specification for transforming a raw table into its staging model.

    Attributes:
        table: Name of the raw table.
        model: Name of the staging model.
        key: Name of the raw ``id`` column in the staging model.
        keeps_null_id: Whether rows with a null id are deduplicated to one row rather than dropped.
        required: Validated fields, each parsed once into a column named ``parsed_<column>``.
        columns: The model's other columns, as SQL expressions over the raw and parsed columns.
    """

    table: str
    model: str
    key: str
    keeps_null_id: bool
    required: tuple[ValidatedField, ...]
    columns: Mapping[str, str]

    @property
    def precedence(self) -> list[str]:
        """Sort columns for deduplication. Includes every non-id column to break ties deterministically."""
        tiebreakers = [
            name
            for name in TABLE_SCHEMAS[self.table]
            if name not in ("id", *_VERSION_KEYS)
        ]
        return [*_VERSION_KEYS, *tiebreakers]

    @property
    def defect(self) -> str:
        """SQL expression for a raw row's first strict validation error, or null if the row is valid."""
        branches = (
            f"WHEN ({field.value}) IS NULL AND {field.is_garbled} THEN {literal(field.defect)}"
            for field in self.required
        )
        return f"CASE {' '.join(branches)} END"

    def identified(self, raw_df: DataFrame) -> DataFrame:
        """Drop rows with a null id unless ``keeps_null_id`` is set."""
        return raw_df if self.keeps_null_id else raw_df.where("id IS NOT NULL")

    def current_versions(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest raw record for each id, without its load timestamp."""
        # The load timestamp is the last tiebreaker and no model uses it, so avoid reading or shuffling it.
        precedence = [name for name in self.precedence if name != "_sdc_batched_at"]
        return get_latest_records(
            self.identified(raw_df).drop("_sdc_batched_at"), ["id"], precedence
        )

    def parse(
        self, raw_df: DataFrame, *extra_exprs: str, strict: bool = False
    ) -> DataFrame:
        """Parse raw rows into typed columns without deduplicating, appending any ``extra_exprs``."""
        field_exprs = (
            f"{field.read(strict)} AS parsed_{field.column}" for field in self.required
        )
        parsed_df = raw_df.selectExpr("*", *field_exprs)
        return parsed_df.selectExpr(
            f"id AS {self.key}", *aliased(self.columns), *extra_exprs
        )

    def stage(self, raw_df: DataFrame, strict: bool = True) -> DataFrame:
        """Build the staging model. Parsing is lazy, so write the result to ensure strict validation runs."""
        return self.parse(self.current_versions(raw_df), strict=strict)


CONVERSATIONS = Export(
    table=RAW_CONVERSATIONS,
    model="stg_conversations",
    key="conversation_id",
    keeps_null_id=False,
    required=(
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
        _json_field("assignee", payloads.person("assignee")),
        _json_field(
            "conversation_rating", payloads.parse_rating("conversation_rating")
        ),
        ValidatedField(
            "tags",
            payloads.tag_names("tags"),
            f"NOT {payloads.is_json_null('tags')}",
            "malformed_tags",
        ),
    ),
    columns={
        "created_at": "parsed_created_at",
        "updated_at": "parsed_updated_at",
        "waiting_since": parse_export_time("waiting_since"),
        "snoozed_until": parse_export_time("snoozed_until"),
        "state": "state",
        "is_open": "is_open",
        "is_read": "is_read",
        "is_priority": "priority = 'priority'",
        "final_assignee_id": "parsed_assignee.id",
        "final_assignee_type": "parsed_assignee.type",
        "csat_rating": payloads.nearest_int("parsed_conversation_rating.rating"),
        "csat_remark": "parsed_conversation_rating.remark",
        "csat_created_at": parse_offset_time("parsed_conversation_rating.created_at"),
        "csat_rated_teammate_id": payloads.extract_teammate_id(
            "conversation_rating", "parsed_conversation_rating"
        ),
        "tag_names": "parsed_tags",
    },
)

EVENTS = Export(
    table=RAW_EVENTS,
    model="stg_parts",
    key="part_id",
    keeps_null_id=True,
    required=(
        _timestamp_field("created_at"),
        _timestamp_field("updated_at"),
        _timestamp_field("conversation_created_at"),
        _json_field("author", payloads.person("author")),
    ),
    columns={
        "conversation_id": "conversation_id",
        "created_at": "parsed_created_at",
        "updated_at": "parsed_updated_at",
        "notified_at": parse_export_time("notified_at"),
        "conversation_created_at": "parsed_conversation_created_at",
        "part_group": "part_group",
        "author_id": "parsed_author.id",
        "author_type": "parsed_author.type",
        # The author type codes here and the event type codes below are defined by the helpdesk.
        "is_bot": "parsed_author.type = 'bot'",
        "is_admin": "parsed_author.type = 'admin'",
        "is_customer": "parsed_author.type = 'user'",
        "assigned_to_id": payloads.extract_dict_text_field("assigned_to", "id"),
        "assigned_to_type": payloads.extract_dict_text_field("assigned_to", "type"),
        "is_message": "part_group = 'Message'",
        "is_assignment": "part_group = 'Assignment'",
        "is_close": "part_group = 'Close'",
        "is_snooze": "part_group = 'Snooze'",
    },
)

EXPORTS = (CONVERSATIONS, EVENTS)


def stg_conversations(raw_conversations: DataFrame, strict: bool = True) -> DataFrame:
    """Return one row per conversation, with assignee, rating and tags parsed into columns."""
    return CONVERSATIONS.stage(raw_conversations, strict)


def stg_parts(raw_events: DataFrame, strict: bool = True) -> DataFrame:
    """Return one row per event (a conversation "part"), with author type and event type flags."""
    return EVENTS.stage(raw_events, strict)
