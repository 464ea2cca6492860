"""Table materialization, inline tables, date spines and row counts."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.measures import percent_true
from deskpulse.functions.sql import exprs
from deskpulse.functions.times import day_of
from deskpulse.helpdesk import Helpdesk
from deskpulse.operators.spines import build_date_spine_from_rows
from deskpulse.sources.tables import literal_table, row_counts
from deskpulse.sources.warehouse import Warehouse


def materialize_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create or replace the first-response model in its warehouse layer, and read it back by name."""
    warehouse = Warehouse(spark, output)
    warehouse.write("first_response", Helpdesk(spark, data_dir).responses)
    return warehouse.read("first_response")


def inline_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment of a first-response target: two minutes for priority conversations, five for others."""
    targets = literal_table(
        spark,
        [(True, 120), (False, 300)],
        {"is_priority": "boolean", "target_seconds": "bigint"},
    )
    by_target = (
        Helpdesk(spark, data_dir)
        .fact.join(targets, "is_priority")
        .groupBy(*targets.columns)
    )
    return by_target.agg(
        *exprs(
            "count(*) AS volume",
            f"{percent_true('frt_seconds < target_seconds')} AS pct_met",
        )
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new conversations per day over the observed date range, filling missing days with zero."""
    daily_counts = (
        Helpdesk(spark, data_dir)
        .conversations.groupBy(*exprs(f"{day_of('created_at')} AS date_day"))
        .count()
    )
    dense_counts = build_date_spine_from_rows(
        daily_counts, "date_day", "date_day"
    ).join(daily_counts, "date_day", "left")
    return dense_counts.selectExpr("date_day", "zeroifnull(count) AS nb_conversations")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw tables and the deduplicated staging tables."""
    helpdesk = Helpdesk(spark, data_dir)
    return row_counts(
        {
            **helpdesk.raw_tables,
            "stg_conversations": helpdesk.conversations,
            "stg_parts": helpdesk.parts,
        }
    )
