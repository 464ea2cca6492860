"""CSV ingestion for the two regular exports and for files dropped by another inbox."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import exprs, literal
from deskpulse.models.staging import CONVERSATIONS
from deskpulse.plans.concurrency import run_concurrently, write_concurrently
from deskpulse.sources import scratch
from deskpulse.sources.csv_exports import read_export, require_exports
from deskpulse.sources.dropped_files import read_records
from deskpulse.sources.keyed_table import KeyedTable, ChangeScope
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from deskpulse.sources.tables import literal_table, union_all
from deskpulse.sources.warehouse import Warehouse


def open_exports(
    spark: SparkSession, conversations_csv: str, events_csv: str
) -> dict[str, DataFrame]:
    """Validate that both exports exist and have the required columns, and return them by raw table name."""
    paths = {RAW_CONVERSATIONS: conversations_csv, RAW_EVENTS: events_csv}
    require_exports(spark, paths.values())
    return run_concurrently(
        spark,
        {
            table: partial(read_export, spark, path, table)
            for table, path in paths.items()
        },
    )


def load_exports(
    warehouse: Warehouse, conversations_csv: str, events_csv: str
) -> dict[str, DataFrame]:
    """Overwrite the two raw tables with the exports, and return the stored tables."""
    return write_concurrently(
        warehouse, open_exports(warehouse.spark, conversations_csv, events_csv)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, non-null values, distinct values and string bytes of every column, to audit a load."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    string_casts = ", ".join(f"CAST({column} AS STRING)" for column in df.columns)
    column_stats = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (column_no, value)")
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            *exprs(
                "sum(count) AS n_rows",
                "sum(count) FILTER (WHERE value IS NOT NULL) AS n_values",
                "count(value) AS n_distinct",
                "sum(count * octet_length(value)) AS n_bytes",
            )
        )
    )
    column_metadata = literal_table(
        df.sparkSession,
        [(index, *column) for index, column in enumerate(df.dtypes)],
        {"column_no": "int", "column_name": "string", "data_type": "string"},
    )
    profile = column_metadata.join(column_stats, "column_no", "left").fillna(0)
    return profile.selectExpr(
        f"{literal(name)} AS table_name",
        "column_name",
        "n_rows",
        "n_values",
        "n_distinct",
        "IF(data_type = 'string', n_bytes, NULL) AS n_bytes",
    )


class Inbox:
    """Stored results of loading dropped CSV files.

    Attributes:
        accepted: Valid records as staged conversations, with all versions retained.
        rejected: Invalid records, with their file, position, rejection reason and raw text.
        loaded: The files that have been fully processed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.accepted = KeyedTable(spark, f"{root}/accepted", ["file_id", "record_no"])
        self.rejected = KeyedTable(spark, f"{root}/rejected", ["file_id", "record_no"])
        self.loaded = KeyedTable(spark, f"{root}/loaded", ["file_id"])

    def load(self, dropped_files: DataFrame) -> None:
        """Load the unprocessed files. They are marked as loaded last, so an interrupted load can be retried."""
        if self.loaded.last_commit:
            dropped_files = dropped_files.join(
                self.loaded.read(), "file_id", "left_anti"
            )
        file_scope = ChangeScope(dropped_files, "file_id")
        with scratch.short_lived(self.spark):
            records = scratch.materialize(read_records(dropped_files))
            valid_df = CONVERSATIONS.parse(
                records.where("verdict = 'ok'"), "file_id", "record_no"
            )
            invalid_df = records.where("verdict <> 'ok'").select(
                "file_id", "record_no", "verdict", "record"
            )
            write_jobs = {
                "accepted": partial(
                    self.accepted.insert_new, valid_df, scope=file_scope
                ),
                "rejected": partial(
                    self.rejected.insert_new, invalid_df, scope=file_scope
                ),
            }
            run_concurrently(self.spark, write_jobs)
        self.loaded.commit(
            dropped_files.selectExpr(
                "file_id", "file_name", "delivered_at", "1 AS _sign"
            )
        )

    def verdicts(self) -> DataFrame:
        """Return every loaded record with its validation result and, if accepted, its main fields."""
        fields = (
            "conversation_id",
            "updated_at",
            "state",
            "csat_rating",
            "csat_remark",
            "tag_names",
        )
        accepted = self.accepted.read().select(
            *exprs("file_id", "record_no", "'ok' AS verdict", *fields)
        )
        return union_all([accepted, self.rejected.read().drop("record")])
