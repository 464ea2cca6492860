"""Explicit schemas for the input tables. Types are never inferred, so export timestamps remain strings."""

from collections.abc import Mapping

RAW_CONVERSATIONS = "raw_conversations"
RAW_EVENTS = "raw_conversation_events"

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    RAW_CONVERSATIONS: {
        "id": "bigint",
        "created_at": "string",
        "updated_at": "string",
        "waiting_since": "string",
        "snoozed_until": "string",
        "state": "string",
        "is_open": "boolean",
        "is_read": "boolean",
        "priority": "string",
        "assignee": "string",
        "conversation_rating": "string",
        "tags": "string",
        "_sdc_sequence": "bigint",
        "_sdc_batched_at": "timestamp_ntz",
    },
    RAW_EVENTS: {
        "id": "bigint",
        "conversation_id": "bigint",
        "created_at": "string",
        "updated_at": "string",
        "notified_at": "string",
        "conversation_created_at": "string",
        "part_group": "string",
        "author": "string",
        "assigned_to": "string",
        "_sdc_sequence": "bigint",
        "_sdc_batched_at": "timestamp_ntz",
    },
    "support_agents": {
        "admin_id": "string",
        "first_name": "string",
        "team": "string",
        "is_active": "boolean",
    },
    "agent_seniority": {
        "admin_id": "string",
        "is_senior": "boolean",
    },
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "crm_accounts": {
        "account_id": "bigint",
        "parent_account_id": "bigint",
        "account_name": "string",
        "segment": "string",
        "mrr_cents": "bigint",
        "signed_on": "date",
    },
    "crm_contacts": {
        "contact_id": "bigint",
        "user_id": "string",
        "account_id": "bigint",
        "email": "string",
        "phone": "string",
        "updated_at": "timestamp_ntz",
    },
    "product_usage": {
        "usage_id": "bigint",
        "user_id": "string",
        "occurred_at": "timestamp_ntz",
        "feature": "string",
        "outcome": "string",
    },
    "remark_labels": {
        "conversation_id": "bigint",
        "theme": "string",
        "labeled_at": "timestamp_ntz",
    },
}

# CSV headers that are not simply the column name in upper case.
_IRREGULAR_HEADERS = {"is_open": "OPEN", "is_read": "READ"}


def header_name(column: str) -> str:
    """Return the CSV export header for a raw column."""
    return _IRREGULAR_HEADERS.get(column, column.upper())


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
