"""Weekly dashboard refresh from the stored marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from deskpulse.functions.sql import literal
from deskpulse.plans.concurrency import write_concurrently
from deskpulse.reports import dashboard
from deskpulse.sources.tables import union_all
from deskpulse.sources.warehouse import Warehouse

# The key columns of each panel.
_ROW_KEYS = {
    "kpi_banner": ["label"],
    "agent_scorecard": ["admin_id"],
    "recent_heatmap": ["day_iso", "hour"],
    "weekly_trend": ["conversation_created_week"],
    "frt_distribution": ["frt_bucket"],
    "top_tags": ["tag_name"],
}


def refresh_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the six tables of the ``dashboard`` layer, and return the stored tables."""
    fact = warehouse.read("fct_conversations")
    panels = {
        "kpi_banner": dashboard.kpi_banner(dashboard.filter_since_previous_week(fact)),
        "agent_scorecard": dashboard.agent_scorecard(
            fact, warehouse.read("dim_agents")
        ),
        "recent_heatmap": dashboard.recent_heatmap(fact),
        "weekly_trend": dashboard.weekly_trend(fact),
        "frt_distribution": dashboard.frt_distribution(fact),
        "top_tags": dashboard.top_tags(fact),
    }
    return write_concurrently(warehouse, panels, "dashboard")


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into one table for a reporting tool: ``panel``, ``row_key``, ``metric`` and ``value``."""
    return union_all(_unpivot_panel(name, panel) for name, panel in panels.items())


def _unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
    keys = _ROW_KEYS[name]
    metrics = [
        column
        for column, dtype in panel.dtypes
        if dtype in ("bigint", "double") and column not in keys
    ]
    row_key = " || ':' || ".join(f"CAST({key} AS STRING)" for key in keys)
    wide_df = panel.selectExpr(
        f"{literal(name)} AS panel",
        f"{row_key} AS row_key",
        *(f"CAST({metric} AS DOUBLE) AS {metric}" for metric in metrics),
    )
    return wide_df.unpivot(["panel", "row_key"], None, "metric", "value")
