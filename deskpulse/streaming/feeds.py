"""Streaming sources for the raw tables, and the base class for jobs that consume them."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskpulse.sources import files, scratch
from deskpulse.sources.keyed_table import KeyedTable
from deskpulse.sources.schemas import (
    RAW_CONVERSATIONS,
    RAW_EVENTS,
    TABLE_SCHEMAS,
    to_ddl,
)
from deskpulse.sources.tables import union_all


@dataclass(frozen=True)
class Feeds:
    """Streaming sources over the ``<root>/<raw table>`` directories where the loader appends Parquet files."""

    spark: SparkSession
    root: str
    files_per_batch: int = 1000

    def _read(self, table: str) -> DataFrame:
        # By default Spark skips a file whose timestamp lags the newest one by more than a week.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            f"{self.root}/{table}"
        )

    def conversations(self) -> DataFrame:
        """Return the stream of raw conversation versions."""
        return self._read(RAW_CONVERSATIONS)

    def events(self) -> DataFrame:
        """Return the stream of raw event versions."""
        return self._read(RAW_EVENTS)

    def both(self) -> DataFrame:
        """Union both streams so that they share a checkpoint. Use ``split_feeds`` to separate them."""
        return union_all(
            [
                self.conversations().selectExpr("struct(*) AS conversation"),
                self.events().selectExpr("struct(*) AS event"),
            ]
        )


def split_feeds(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from ``Feeds.both`` into raw conversations and raw events."""
    return (
        batch_df.where("conversation IS NOT NULL").select("conversation.*"),
        batch_df.where("event IS NOT NULL").select("event.*"),
    )


class StreamingJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.tables: list[KeyedTable] = []

    @abstractmethod
    def source(self, feeds: Feeds) -> DataFrame:
        """Return the streaming input."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables. Must be idempotent, because Spark replays the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, feeds: Feeds, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.source(feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feeds: Feeds) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(feeds, availableNow=True).awaitTermination()
        self.compact()
        return self.result()

    def compact(self) -> None:
        """Compact the small files left by micro-batches. For a long-running stream, schedule this separately."""
        for table in self.tables:
            table.compact()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read several times. Materialize it to allow column pruning and avoid rerunning stateful steps.
        with scratch.short_lived(self.spark):
            self.apply(
                scratch.materialize(batch_df, self.spark, **files.FAST_PARQUET_OPTIONS),
                batch_id,
            )
