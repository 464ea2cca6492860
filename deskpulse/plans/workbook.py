"""The analysis workbook: build the models once and run its reports on them."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from deskpulse.functions.sql import literal
from deskpulse.models.marts import Roster
from deskpulse.models.staging import EXPORTS
from deskpulse.plans.build import build_on_staging
from deskpulse.plans.concurrency import write_concurrently
from deskpulse.quality.checks import failed_checks, run_checks, standard_checks
from deskpulse.reports import dashboard, insights, satisfaction
from deskpulse.settings import Settings
from deskpulse.sources.tables import union_all
from deskpulse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Expression to sum for each result, so that results can be reconciled with each other.
_CONTROL_TOTALS = {
    "quality_suite": "failures",
    "kpi_banner_inbound": "volume",
    "kpi_bands": "nb_first_replied",
    "heatmap_matrix": " + ".join(insights.HOUR_COLUMNS),
    "frt_distribution": "nb_conversations",
    "top_tags": "nb_conversations",
    "weekly_trend_inbound": "volume",
    "agent_workload": "nb_messages",
    "tag_share": "n_conv_taggees",
    "weekday_performance": "volume",
    "csat_response_rate": "avec_csat",
    "csat_by_frt_bucket": "n_csat",
    "frt_csat_correlation": "n",
    "worst_rated": "nb_admin_messages",
}


def run_workbook(
    warehouse: Warehouse,
    raw_tables: Mapping[str, DataFrame],
    roster: Roster,
    settings: Settings,
    tag: str,
) -> dict[str, DataFrame]:
    """Write the nine models, write fourteen results to the ``workbook`` layer, and return the results.

    Analysts need to see the data even when it has quality issues, so malformed values are read as null
    and failed checks are logged and stored without failing the job. ``tag`` is passed to ``tag_share``.
    """
    staging = {
        export.model: export.stage(raw_tables[export.table], strict=False)
        for export in EXPORTS
    }
    models = build_on_staging(
        warehouse, write_concurrently(warehouse, staging), roster, settings
    )
    fact = models["fct_conversations"]
    agents = models["dim_agents"]
    results = {
        "quality_suite": run_checks(models, standard_checks(settings)),
        "kpi_banner_inbound": dashboard.kpi_banner_inbound(
            dashboard.filter_since_previous_week(fact)
        ),
        "kpi_bands": dashboard.with_bands(dashboard.agent_scorecard(fact, agents)),
        "heatmap_matrix": insights.heatmap_matrix(fact),
        "frt_distribution": dashboard.frt_distribution(fact),
        "top_tags": dashboard.top_tags(fact, k=10),
        "weekly_trend_inbound": dashboard.weekly_trend_inbound(fact),
        "agent_workload": insights.agent_workload(models["admin_messages"], agents),
        "tag_share": insights.tag_share(fact, tag),
        "weekday_performance": insights.weekday_performance(fact),
        "csat_response_rate": satisfaction.csat_response_rate(fact),
        "csat_by_frt_bucket": satisfaction.csat_by_frt_bucket(fact),
        "frt_csat_correlation": satisfaction.frt_csat_correlation(fact),
        "worst_rated": satisfaction.worst_rated(fact),
    }
    stored_results = write_concurrently(warehouse, results, "workbook")
    if failed := failed_checks(stored_results["quality_suite"]):
        logger.warning("the study rests on a build with failed checks: %s", failed)
    return stored_results


def control_totals(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per result with its row count and control total."""
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS result",
            "count(*) AS n_rows",
            f"zeroifnull(sum({_CONTROL_TOTALS[name]})) AS total",
        )
        for name, df in results.items()
    )
