"""Erasure of former customers' data from the stored tables, with an audit receipt.

An erasure first writes a copy of each table's retained rows, then its receipt. The receipt is the commit
point: after it, the tables are overwritten from the copies, which is safe to retry, and the copies are truncated.
An interruption at any point therefore loses no data, and no file contains an erased row on completion.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from deskpulse.functions import payloads
from deskpulse.functions.sql import exprs, literal
from deskpulse.models import marts, requesters
from deskpulse.models.staging import CONVERSATIONS, EVENTS
from deskpulse.operators.lookup import lookup
from deskpulse.plans.concurrency import write_concurrently
from deskpulse.sources import files
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from deskpulse.sources.scratch import materialize, short_lived
from deskpulse.sources.tables import literal_table, union_all
from deskpulse.sources.warehouse import Warehouse

FACT_TABLE = "fct_conversations"
PERSONAL_DATA_TABLES = (
    RAW_CONVERSATIONS,
    RAW_EVENTS,
    "crm_contacts",
    "product_usage",
    "remark_labels",
)

_PLANS, _DONE = "erasures", "_DONE"
_RECEIPT = ("receipt", "proof")


def erase_users(
    warehouse: Warehouse,
    users: DataFrame,
    roster: DataFrame,
    request_name: str = "erasure",
) -> DataFrame:
    """Delete the stored data for the ``user_id`` values in ``users``, and update the fact table.

    This deletes their contacts, their usage, and the conversations they opened with all events and labels.
    Events they authored in other conversations are deleted too, including every version, so that an older
    version cannot become current. Null ids match nothing.

    The call is idempotent for the same ``request_name`` and users, and returns the same receipt. Use a new
    name to erase rows that have been loaded since.

    Returns:
        The stored receipt, with ``n_rows`` per ``table_name``, ``record_id`` and ``action``. The action is
        ``deleted``, or ``updated`` for a retained fact row that changed.
    """
    spark = warehouse.spark
    root = f"{warehouse.root}/{_PLANS}"
    for existing_plan_path in files.glob_paths(spark, f"{root}/*"):
        _apply_erasure_plan(warehouse, Warehouse(spark, existing_plan_path))
    with short_lived(spark):
        users = materialize(users.select("user_id").dropna().distinct())
        digest = users.selectExpr(
            "hex(xxhash64(count(*), bit_xor(xxhash64(user_id))))"
        ).first()[0]
        plan = Warehouse(spark, f"{root}/{request_name}-{digest}")
        if not plan.has(*_RECEIPT):
            _write_erasure_plan(warehouse, plan, users, roster)
            _apply_erasure_plan(warehouse, plan)
    return plan.read(*_RECEIPT)


def has_erasures(warehouse: Warehouse) -> bool:
    """Return whether an erasure has started, in which case rewriting the original tables would undo it."""
    return files.exists(warehouse.spark, f"{warehouse.root}/{_PLANS}")


def _write_erasure_plan(
    warehouse: Warehouse, plan: Warehouse, users: DataFrame, roster: DataFrame
) -> None:
    """Write each table's retained rows to ``plan``, then write the receipt last."""
    flagged = _flag_rows_to_erase(
        {name: warehouse.read(name) for name in PERSONAL_DATA_TABLES}, users
    )
    retained = write_concurrently(
        plan,
        {name: df.where("NOT _erased").drop("_erased") for name, df in flagged.items()},
    )
    staged = (
        export.stage(retained[export.table], strict=False)
        for export in (CONVERSATIONS, EVENTS)
    )
    fact = plan.write(FACT_TABLE, marts.fct_conversations(*staged, roster))

    deletions = [
        df.where("_erased").selectExpr(
            f"{literal(name)} AS table_name",
            f"{df.columns[0]} AS record_id",
            "'deleted' AS action",
        )
        for name, df in flagged.items()
    ]
    before = warehouse.read(FACT_TABLE).selectExpr(
        "conversation_id AS record_id", "struct(*) AS before"
    )
    joined = before.join(
        fact.selectExpr("conversation_id AS record_id", "struct(*) AS after"),
        "record_id",
        "left",
    )
    fact_changes = joined.where("before IS DISTINCT FROM after").selectExpr(
        f"{literal(FACT_TABLE)} AS table_name",
        "record_id",
        "IF(after IS NULL, 'deleted', 'updated') AS action",
    )
    receipt = union_all([*deletions, fact_changes]).groupBy(
        "table_name", "record_id", "action"
    )
    plan.write(_RECEIPT[0], receipt.agg(*exprs("count(*) AS n_rows")), _RECEIPT[1])


def _flag_rows_to_erase(
    tables: Mapping[str, DataFrame], users: DataFrame
) -> dict[str, DataFrame]:
    """Add the ``_erased`` flag to each table that contains personal data."""
    staged = (
        export.stage(tables[export.table], strict=False)
        for export in (CONVERSATIONS, EVENTS)
    )
    requester_df = requesters.with_requester(*staged).select(
        "conversation_id", "user_id"
    )
    conversation_ids = materialize(
        _with_erased_flag(requester_df, ("user_id", users))
        .where("_erased")
        .select("conversation_id")
    )

    author_expr = f"({payloads.person('author')}).id AS author_id"
    events = tables[RAW_EVENTS].selectExpr(
        "id", "conversation_id", "_sdc_sequence", author_expr
    )
    flagged_events = _with_erased_flag(
        events, ("conversation_id", conversation_ids), ("author_id", users)
    )
    event_ids = materialize(
        flagged_events.where("_erased AND id IS NOT NULL").select("id").distinct()
    )
    # Events with an id are matched by id. Only null-id events need their conversation and author rechecked.
    with_id, without_id = (
        tables[RAW_EVENTS].where(f"id IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    without_id = _with_erased_flag(
        without_id.selectExpr("*", author_expr),
        ("conversation_id", conversation_ids),
        ("author_id", users),
    )
    return {
        RAW_CONVERSATIONS: _with_erased_flag(
            tables[RAW_CONVERSATIONS], ("id", conversation_ids)
        ),
        RAW_EVENTS: _with_erased_flag(with_id, ("id", event_ids)).union(
            without_id.drop("author_id")
        ),
        "crm_contacts": _with_erased_flag(tables["crm_contacts"], ("user_id", users)),
        "product_usage": _with_erased_flag(tables["product_usage"], ("user_id", users)),
        "remark_labels": _with_erased_flag(
            tables["remark_labels"], ("conversation_id", conversation_ids)
        ),
    }


def _with_erased_flag(df: DataFrame, *lookups: tuple[str, DataFrame]) -> DataFrame:
    """Add ``_erased``, true if any given column matches its single-column lookup table of distinct values."""
    flagged = df
    for column, values in lookups:
        flagged = lookup(
            flagged,
            values.toDF(column).selectExpr("*", f"true AS _by_{column}"),
            column,
            df.columns,
        )
    is_matched = (
        f"coalesce({', '.join(f'_by_{column}' for column, _ in lookups)}, false)"
    )
    return flagged.selectExpr(*df.columns, f"{is_matched} AS _erased")


def _apply_erasure_plan(warehouse: Warehouse, plan: Warehouse) -> None:
    """Apply the plan if it has a receipt, then truncate its copies, which may hold rows a later request must erase."""
    spark = warehouse.spark
    done_marker = f"{plan.root}/{_DONE}"
    table_names = (*PERSONAL_DATA_TABLES, FACT_TABLE)
    if plan.has(*_RECEIPT) and not files.exists(spark, done_marker):
        write_concurrently(warehouse, {name: plan.read(name) for name in table_names})
        files.touch(spark, done_marker)
    copies = [name for name in table_names if files.exists(spark, plan.path(name))]
    if to_truncate := [
        name
        for name in copies
        if not plan.has(name) or plan.read(name).columns != ["emptied"]
    ]:
        write_concurrently(
            plan,
            dict.fromkeys(
                to_truncate, literal_table(spark, [], {"emptied": "boolean"})
            ),
        )
