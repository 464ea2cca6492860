"""Access to a directory of helpdesk tables and the models derived from them."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import literal
from deskpulse.models import intermediate, marts, requesters, staging
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from deskpulse.sources.scratch import materialize
from deskpulse.sources.tables import read_table

_MODEL_ATTRIBUTES = {
    "stg_conversations": "conversations",
    "stg_parts": "parts",
    "first_response": "responses",
    "admin_messages": "messages",
    "dim_agents": "roster",
    "fct_conversations": "fact",
}


class Helpdesk:
    """Lazy models over ``<data_dir>/<table>.parquet``, for ad hoc queries without a warehouse build.

    Each model is a logical plan that Spark prunes to what the query needs. Malformed values become
    null here; only strict staging, as used in the full build, rejects them.

    Setting ``loaded_before`` gives a point-in-time view as of the start of that day. Raw rows
    without a load timestamp are always included.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, loaded_before: date | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_before = loaded_before

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def _loaded(self, name: str) -> DataFrame:
        raw = self.table(name)
        if self.loaded_before is None:
            return raw
        return raw.where(
            f"_sdc_batched_at < {literal(self.loaded_before)} OR _sdc_batched_at IS NULL"
        )

    def model(self, name: str) -> DataFrame:
        """Return a model by its warehouse table name."""
        return getattr(self, _MODEL_ATTRIBUTES[name])

    @cached_property
    def raw_conversations(self) -> DataFrame:
        """All ingested conversation versions, before deduplication."""
        return self._loaded(RAW_CONVERSATIONS)

    @cached_property
    def raw_events(self) -> DataFrame:
        """All ingested event versions, before deduplication."""
        return self._loaded(RAW_EVENTS)

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        """Both raw tables, keyed by name."""
        return {RAW_CONVERSATIONS: self.raw_conversations, RAW_EVENTS: self.raw_events}

    @cached_property
    def roster(self) -> DataFrame:
        """The support agent roster."""
        return self.table("support_agents")

    @cached_property
    def conversations(self) -> DataFrame:
        """The staged conversations."""
        return staging.stg_conversations(self.raw_conversations, strict=False)

    @cached_property
    def parts(self) -> DataFrame:
        """The staged events."""
        return staging.stg_parts(self.raw_events, strict=False)

    @cached_property
    def responses(self) -> DataFrame:
        """The first response of each conversation."""
        return intermediate.first_response(self.conversations, self.parts)

    @cached_property
    def messages(self) -> DataFrame:
        """The messages sent by human agents."""
        return intermediate.admin_messages(self.parts)

    @cached_property
    def fact(self) -> DataFrame:
        """The conversation fact table."""
        return marts.fct_conversations(self.conversations, self.parts, self.roster)

    @cached_property
    def requests(self) -> DataFrame:
        """The staged conversations with their requester's ``user_id``."""
        return requesters.with_requester(self.conversations, self.parts)

    @cached_property
    def requester_fact(self) -> DataFrame:
        """The conversation fact table with the requester's ``user_id``."""
        return requesters.fact_with_requester(
            self.conversations, self.parts, self.roster
        )

    @cached_property
    def users(self) -> DataFrame:
        """Each user's contact and account, materialized so that join planning has accurate size statistics."""
        return materialize(
            requesters.user_accounts(
                self.table("crm_contacts"), self.table("crm_accounts")
            )
        )
