"""The full batch build: raw tables, nine models, eleven checks, a quality gate and three reports."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import literal
from deskpulse.models import intermediate, marts
from deskpulse.models.marts import Roster
from deskpulse.models.staging import EXPORTS
from deskpulse.plans.concurrency import run_concurrently, write_concurrently
from deskpulse.plans.ingest import open_exports
from deskpulse.quality.checks import run_checks, standard_checks
from deskpulse.reports import dashboard
from deskpulse.settings import Settings
from deskpulse.sources.tables import literal_table, union_all
from deskpulse.sources.warehouse import LAYER_BY_TABLE, Warehouse

REPORTS = ("agent_scorecard", "frt_distribution", "top_tags")

_MODEL_INPUTS = {
    "fct_conversations": ("stg_conversations", "stg_parts", "dim_agents"),
    "assignment_history": ("stg_parts", "dim_agents"),
    "admin_messages": ("stg_parts",),
    "first_response": ("fct_conversations",),
    "fct_agent_daily": ("dim_agents", "admin_messages", "fct_conversations"),
}


@dataclass(frozen=True)
class BuildResult:
    """The outcome of a build.

    Attributes:
        tables: The stored raw tables and models by name.
        failures: The failure count per check; 0 means the check passed.
        reports: The stored reports by name; empty if any check failed.
        quarantined: Quarantined raw rows, by raw table name.
    """

    tables: Mapping[str, DataFrame]
    failures: Mapping[str, int]
    reports: Mapping[str, DataFrame]
    quarantined: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def exit_status(self) -> int:
        """0 if every check passed, else 1."""
        return int(any(self.failures.values()))

    def summary(self) -> DataFrame:
        """Return row counts, check failure counts and the exit status as ``stage``, ``item`` and ``amount``."""
        outputs = [
            *((LAYER_BY_TABLE[name], name, df) for name, df in self.tables.items()),
            *(("report", name, df) for name, df in self.reports.items()),
            *(("quarantine", name, df) for name, df in self.quarantined.items()),
        ]
        counts = [
            df.selectExpr(
                f"{literal(stage)} AS stage",
                f"{literal(name)} AS item",
                "count(*) AS amount",
            )
            for stage, name, df in outputs
        ]
        check_rows = [
            *(("check", *check) for check in self.failures.items()),
            ("gate", "exit_status", self.exit_status),
        ]
        schema = {"stage": "string", "item": "string", "amount": "bigint"}
        return union_all(
            [*counts, literal_table(counts[0].sparkSession, check_rows, schema)]
        )


def build_warehouse(
    spark: SparkSession,
    conversations_csv: str,
    events_csv: str,
    roster: Roster,
    output: str,
    settings: Settings | None = None,
) -> BuildResult:
    """Rebuild the warehouse at ``output`` from the two CSV exports.

    A missing export aborts the job before anything is written, and a malformed current version fails
    it. A failed check does not raise: the tables remain for inspection, no reports are written, and
    ``exit_status`` is 1. All tables from the previous run are invalidated before the first new one is written,
    so readers never see a mix of two runs, and a rerun also recovers from an interrupted build.
    """
    settings = settings or Settings()
    exports = open_exports(spark, conversations_csv, events_csv)
    warehouse = Warehouse(spark, output)
    _invalidate_previous_run(warehouse)

    staging_jobs = {}
    for export in EXPORTS:
        staging_jobs[export.table] = partial(
            warehouse.write, export.table, exports[export.table]
        )
        staging_jobs[export.model] = partial(
            _write_model, warehouse, export.model, export.stage
        )
    return _build(
        warehouse,
        staging_jobs,
        {export.model: [export.table] for export in EXPORTS},
        roster,
        settings,
    )


def _invalidate_previous_run(warehouse: Warehouse) -> None:
    """Invalidate all outputs of earlier exports. Also truncate reports, since other tools read their files."""
    for name in REPORTS:
        if warehouse.has(name, "reports"):
            schema = dict(warehouse.read(name, "reports").dtypes)
            warehouse.write(name, literal_table(warehouse.spark, [], schema), "reports")
    warehouse.withdraw({*LAYER_BY_TABLE.values(), "reports", "dashboard", "workbook"})


def build_on_staging(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    roster: Roster,
    settings: Settings,
) -> dict[str, DataFrame]:
    """Write the intermediate models and marts, and return them along with the input staging tables."""
    return run_concurrently(
        warehouse.spark,
        {**_as_constant_jobs(staged), **_model_jobs(warehouse, roster, settings)},
        _MODEL_INPUTS,
    )


def finish_build(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    roster: Roster,
    settings: Settings,
) -> BuildResult:
    """Build the models from the stored staging tables, run the checks, and write the reports only if all pass."""
    return _build(warehouse, _as_constant_jobs(staged), {}, roster, settings)


def _as_constant_jobs(
    tables: Mapping[str, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    return {name: partial(tables.get, name) for name in tables}


def _write_model(
    warehouse: Warehouse, name: str, model: Callable[..., DataFrame], *inputs: DataFrame
) -> DataFrame:
    return warehouse.write(name, model(*inputs))


def _model_jobs(
    warehouse: Warehouse, roster: Roster, settings: Settings
) -> dict[str, Callable[..., DataFrame]]:
    spark = warehouse.spark
    models = {
        "dim_date": partial(
            marts.dim_date, spark, settings.calendar_start, settings.calendar_end
        ),
        "dim_agents": partial(marts.dim_agents, spark, roster),
        "fct_conversations": marts.fct_conversations,
        "assignment_history": intermediate.assignment_history,
        "admin_messages": intermediate.admin_messages,
        # Select these columns from the fact table to avoid another scan of the events.
        "first_response": lambda fact: fact.selectExpr(
            *intermediate.FIRST_RESPONSE_COLUMNS
        ),
        "fct_agent_daily": partial(
            marts.fct_agent_daily, first_day=settings.first_day, as_of=settings.as_of
        ),
    }
    return {
        name: partial(_write_model, warehouse, name, model)
        for name, model in models.items()
    }


def _build(
    warehouse: Warehouse,
    staging_jobs: Mapping[str, Callable[..., DataFrame]],
    staging_inputs: Mapping[str, Sequence[str]],
    roster: Roster,
    settings: Settings,
) -> BuildResult:
    """Write each table as soon as its inputs are ready, and run its checks as soon as it is written."""
    checks = standard_checks(settings)
    check_tables = {f"checks of {check.table}": check.table for check in checks}

    def count_failures(name: str, df: DataFrame) -> dict[str, int]:
        return dict(
            run_checks(
                {name: df}, (check for check in checks if check.table == name)
            ).collect()
        )

    def run_quality_gate(
        fact: DataFrame, agents: DataFrame, *failure_counts: dict[str, int]
    ) -> tuple[dict, dict]:
        failures = dict(ChainMap(*failure_counts))
        report_inputs = {"fct_conversations": fact, "dim_agents": agents}
        return failures, (
            {} if any(failures.values()) else store_reports(warehouse, report_inputs)
        )

    write_jobs = {**staging_jobs, **_model_jobs(warehouse, roster, settings)}
    jobs = {
        **write_jobs,
        **{job: partial(count_failures, name) for job, name in check_tables.items()},
        "gate": run_quality_gate,
    }
    inputs = {
        **staging_inputs,
        **_MODEL_INPUTS,
        **{job: [name] for job, name in check_tables.items()},
    }
    results = run_concurrently(
        warehouse.spark,
        jobs,
        {**inputs, "gate": ["fct_conversations", "dim_agents", *check_tables]},
    )
    return BuildResult({name: results[name] for name in write_jobs}, *results["gate"])


def store_reports(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the build's three reports and return them by name."""
    fact = tables["fct_conversations"]
    reports = {
        "agent_scorecard": dashboard.agent_scorecard(fact, tables["dim_agents"]),
        "frt_distribution": dashboard.frt_distribution(fact),
        "top_tags": dashboard.top_tags(fact, k=10),
    }
    return write_concurrently(warehouse, reports, "reports")
