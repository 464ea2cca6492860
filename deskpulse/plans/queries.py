"""Entry points for running the batch jobs on a directory of helpdesk tables.

Each job writes its tables to ``output``, or to shared scratch space, and returns a result DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.helpdesk import Helpdesk
from deskpulse.models import marts
from deskpulse.plans.concurrency import write_concurrently
from deskpulse.plans.erasure import (
    FACT_TABLE,
    PERSONAL_DATA_TABLES,
    erase_users,
    has_erasures,
)
from deskpulse.plans.ingest import Inbox
from deskpulse.plans.panels import unpivot_panels, refresh_dashboard
from deskpulse.plans.quarantine import build_with_quarantine
from deskpulse.plans.workbook import control_totals, run_workbook
from deskpulse.settings import STUDY_SETTINGS
from deskpulse.sources.releases import Releases
from deskpulse.sources.scratch import new_folder
from deskpulse.sources.warehouse import Warehouse

MONTHLY_AGENT_CASELOAD_SQL = """
SELECT
    calendar.month_start_date,
    agents.admin_id,
    agents.first_name AS agent,
    count(*) AS nb_conversations,
    count_if(fact.is_open) AS nb_open,
    count_if(fact.is_priority) AS nb_priority,
    count_if(fact.is_one_touch) AS nb_one_touch,
    count_if(calendar.is_weekend) AS nb_weekend
FROM fct_conversations fact
JOIN dim_date calendar ON calendar.date_day = fact.conversation_created_date
JOIN dim_agents agents ON agents.admin_id = fact.last_support_assignee_id
GROUP BY ALL
"""


def analysis_workbook(
    spark: SparkSession, data_dir: str, output: str | None = None, tag: str = "billing"
) -> DataFrame:
    """Build the models, write all fourteen workbook results, and return their control totals."""
    helpdesk = Helpdesk(spark, data_dir)
    return control_totals(
        run_workbook(
            Warehouse(spark, output),
            helpdesk.raw_tables,
            helpdesk.roster,
            STUDY_SETTINGS,
            tag,
        )
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's source marts, refresh its six panels, and return them unpivoted."""
    helpdesk = Helpdesk(spark, data_dir)
    warehouse = Warehouse(spark, output)
    write_concurrently(
        warehouse, {"fct_conversations": helpdesk.fact, "dim_agents": helpdesk.roster}
    )
    return unpivot_panels(refresh_dashboard(warehouse))


def mart_sql_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = MONTHLY_AGENT_CASELOAD_SQL,
) -> DataFrame:
    """Write the conversation fact table and both dimensions, then run ``sql`` against them."""
    helpdesk = Helpdesk(spark, data_dir)
    warehouse = Warehouse(spark, output)
    dim_date = marts.dim_date(
        spark, STUDY_SETTINGS.calendar_start, STUDY_SETTINGS.calendar_end
    )
    write_concurrently(
        warehouse,
        {
            "fct_conversations": helpdesk.fact,
            "dim_date": dim_date,
            "dim_agents": helpdesk.roster,
        },
    )
    return warehouse.sql(sql)


def quarantined_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, build from the valid ones, publish if the checks pass, and return a summary."""
    helpdesk = Helpdesk(spark, data_dir)
    releases = Releases(spark, output or new_folder(spark, "releases"))
    return build_with_quarantine(
        releases, helpdesk.raw_tables, helpdesk.roster, STUDY_SETTINGS
    ).summary()


def export_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new CSV export files and return the validation status of every stored record."""
    inbox = Inbox(spark, output or new_folder(spark, "inbox"))
    inbox.load(Helpdesk(spark, data_dir).table("export_files"))
    return inbox.verdicts()


def customer_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables with personal data, erase users with zero MRR, and return the erasure receipt."""
    helpdesk = Helpdesk(spark, data_dir)
    warehouse = Warehouse(spark, output)
    if not has_erasures(warehouse):
        write_concurrently(
            warehouse,
            {
                FACT_TABLE: helpdesk.fact,
                **{name: helpdesk.table(name) for name in PERSONAL_DATA_TABLES},
            },
        )
    return erase_users(
        warehouse, helpdesk.users.where("mrr_cents = 0"), helpdesk.roster
    )
