"""Streaming customer satisfaction (CSAT) per agent, built from the conversation feed."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.measures import percent, ratio
from deskpulse.functions.times import day_of
from deskpulse.models.marts import IS_POSITIVE
from deskpulse.models.staging import CONVERSATIONS
from deskpulse.plans.incremental import StagedTable
from deskpulse.sources.keyed_table import KeyedTable
from deskpulse.streaming.feeds import Feeds, StreamingJob

WINDOW_DAYS = 7


class SlidingSatisfaction(StreamingJob):
    """Aggregates each roster member's ratings over seven-day windows that slide by one day.

    Windows store additive totals. An updated or retracted rating is subtracted from its previous windows,
    so historical ratings never need to be reread.
    """

    def __init__(self, spark: SparkSession, root: str, roster: DataFrame):
        super().__init__(spark, root)
        self.roster = roster
        self.conversations = StagedTable(spark, root, CONVERSATIONS)
        self.windows = KeyedTable(
            spark, f"{root}/csat_windows", ["window_start", "admin_id"]
        )
        self.tables = [self.conversations.table, self.windows]

    def source(self, feeds: Feeds) -> DataFrame:
        return feeds.conversations()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit = self.conversations.merge(batch_df, load=batch_id)
        rating_date = day_of("csat_created_at")
        deltas = (
            self.conversations.table.changes(after=self.windows.last_commit)
            .dropna(subset=["csat_rating", "csat_created_at", "csat_rated_teammate_id"])
            .selectExpr(
                f"explode(sequence(date_sub({rating_date}, {WINDOW_DAYS - 1}), {rating_date})) AS window_start",
                "csat_rated_teammate_id AS admin_id",
                "_sign AS n_csat",
                "_sign * CAST(csat_rating AS BIGINT) AS stars",
                f"IF({IS_POSITIVE}, _sign, 0) AS positive",
            )
        )
        self.windows.accumulate(deltas, count="n_csat", number=commit)

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .join(self.roster, "admin_id", "left_semi")
            .selectExpr(
                "admin_id",
                "window_start",
                "n_csat",
                f"{ratio('stars', 'n_csat')} AS avg_csat",
                f"{percent('positive', 'n_csat')} AS pct_csat_positive",
            )
        )
