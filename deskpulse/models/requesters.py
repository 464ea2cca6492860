"""Enrich conversations with their requester and the requester's CRM contact and account."""

from pyspark.sql import DataFrame

from deskpulse.functions.measures import at_first_event
from deskpulse.functions.sql import aliased, exprs
from deskpulse.models.intermediate import IS_CUSTOMER_MESSAGE
from deskpulse.models.marts import fct_conversations
from deskpulse.operators.lookup import lookup
from deskpulse.operators.ranking import get_latest_records

# A conversation's requester is the author of its first customer message.
REQUESTER_AGGREGATES = {
    "user_id": at_first_event("author_id", among=IS_CUSTOMER_MESSAGE)
}


def with_requester(conversations: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the requester's ``user_id`` to staged conversations; null if there is no customer message."""
    requesters_df = (
        parts.where("is_message")
        .groupBy("conversation_id")
        .agg(*exprs(*aliased(REQUESTER_AGGREGATES)))
    )
    return conversations.join(requesters_df, "conversation_id", "left")


def fact_with_requester(
    conversations: DataFrame, parts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Build the conversation fact with ``user_id`` computed in the same pass over the events."""
    return fct_conversations(conversations, parts, roster, extra=REQUESTER_AGGREGATES)


def user_accounts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the most recently updated contact for each ``user_id``, with its account if known."""
    user_contacts_df = contacts.where("user_id IS NOT NULL").select(
        "user_id", "contact_id", "account_id", "updated_at"
    )
    latest_df = get_latest_records(
        user_contacts_df, ["user_id"], ["updated_at", "contact_id"]
    ).drop("updated_at")
    account_details_df = accounts.selectExpr(
        "account_id", "struct(account_id, segment, mrr_cents, signed_on) AS account"
    )
    return lookup(latest_df, account_details_df, "account_id", ["user_id"]).select(
        "user_id", "contact_id", "account.*"
    )


def with_accounts(df: DataFrame, user_accounts_df: DataFrame) -> DataFrame:
    """Left join ``user_accounts`` onto a DataFrame with ``conversation_id`` and ``user_id`` columns."""
    return lookup(df, user_accounts_df, "user_id", ["conversation_id"])
