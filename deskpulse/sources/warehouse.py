"""Warehouse storage: Parquet tables at ``<root>/<layer>/<table>`` that any tool can read."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources import files, scratch
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS

LAYER_BY_TABLE = {
    RAW_CONVERSATIONS: "raw",
    RAW_EVENTS: "raw",
    "stg_conversations": "staging",
    "stg_parts": "staging",
    "first_response": "intermediate",
    "assignment_history": "intermediate",
    "admin_messages": "intermediate",
    "dim_date": "marts",
    "dim_agents": "marts",
    "fct_conversations": "marts",
    "fct_agent_daily": "marts",
}
# Tables imported from external systems. Builds never write these.
_IMPORTED_LAYER_BY_TABLE = dict.fromkeys(
    ("crm_contacts", "product_usage", "remark_labels"), "imported"
)
# These tables are sorted by date within each file, so date-range queries can skip most Parquet pages.
_DATE_COLUMN_BY_TABLE = {
    "fct_conversations": "conversation_created_date",
    "admin_messages": "sent_date",
}

_STALE_MARKER = "_STALE"


class Warehouse:
    """Tables stored by name. Raw tables, imported tables and models have a default layer; others must specify one.

    Without a ``root``, the warehouse uses shared scratch space and is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else scratch.new_folder(spark, "warehouse")
        )

    def path(self, name: str, layer: str | None = None) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer or _IMPORTED_LAYER_BY_TABLE.get(name) or LAYER_BY_TABLE[name]}/{name}"

    def has(self, name: str, layer: str | None = None) -> bool:
        """Return whether the table is fully written and not marked stale."""
        path = self.path(name, layer)
        return files.exists(
            self.spark, f"{path}/{files.SUCCESS_MARKER}"
        ) and not files.exists(self.spark, f"{path}/{_STALE_MARKER}")

    def withdraw(self, layers: Iterable[str]) -> None:
        """Mark all tables in ``layers`` as stale, hiding them until they are rewritten."""
        for marker in files.glob_paths(
            self.spark, f"{self.root}/{{{','.join(layers)}}}/*/{files.SUCCESS_MARKER}"
        ):
            files.write_bytes(
                self.spark, f"{marker.rpartition('/')[0]}/{_STALE_MARKER}", b""
            )

    def write(self, name: str, df: DataFrame, layer: str | None = None) -> DataFrame:
        """Create or overwrite a table and return a DataFrame backed by the written files."""
        path = self.path(name, layer)
        if layer is None and _DATE_COLUMN_BY_TABLE.get(name) in df.columns:
            df = df.sortWithinPartitions(_DATE_COLUMN_BY_TABLE[name])
        df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, layer: str | None = None) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing, partially written or stale."""
        if not self.has(name, layer):
            raise FileNotFoundError(f"no complete table at {self.path(name, layer)}")
        return self.spark.read.parquet(self.path(name, layer))

    def register_views(self) -> list[str]:
        """Register every stored raw table and model as a temp view of the same name, and return the names."""
        stored_tables = [name for name in LAYER_BY_TABLE if self.has(name)]
        for name in LAYER_BY_TABLE:
            if name in stored_tables:
                self.read(name).createOrReplaceTempView(name)
            elif files.exists(self.spark, self.path(name)):
                self.spark.catalog.dropTempView(name)
        return stored_tables

    def sql(self, sql_text: str, **parameters) -> DataFrame:
        """Run a SQL query against the stored models from any session. Use ``:name`` for named parameters."""
        self.register_views()
        return self.spark.sql(sql_text, args=parameters)
