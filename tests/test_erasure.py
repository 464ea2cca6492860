"""Tests for erasing customer data from warehouse tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskpulse.helpdesk import Helpdesk
from deskpulse.plans import erasure
from deskpulse.plans.concurrency import write_concurrently
from deskpulse.plans.queries import customer_erasure
from deskpulse.sources.schemas import RAW_CONVERSATIONS, RAW_EVENTS
from deskpulse.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, collect_columns, conversation, event


def test_erasure_reports_affected_records_and_updates_fact_table(
    spark, tmp_path, messy
):
    audit_rows = customer_erasure(spark, messy, tmp_path).collect()
    warehouse = Warehouse(spark, tmp_path)
    table_overrides = {
        name: f"FROM '{warehouse.path(name)}/*.parquet'"
        for name in (RAW_CONVERSATIONS, RAW_EVENTS)
    }
    before = run_sql(messy, "FROM fct_conversations")
    after = run_sql(messy, "FROM fct_conversations", **table_overrides)
    assert_same_rows(warehouse.read(erasure.FACT_TABLE).collect(), after)

    expected_updates = [
        (erasure.FACT_TABLE, row[0], "updated", 1) for row in after if row not in before
    ]
    assert_same_rows(
        audit_rows, [*run_sql(messy, "FROM erased_records"), *expected_updates]
    )
    for name in erasure.PERSONAL_DATA_TABLES:
        n_deleted = sum(row.n_rows for row in audit_rows if row.table_name == name)
        assert (
            warehouse.read(name).count() + n_deleted
            == Helpdesk(spark, messy).table(name).count()
        )


def test_retrying_interrupted_erasure_is_idempotent_and_removes_all_user_data(
    spark, tmp_path, desk_of, monkeypatch
):
    erased_user = ("user", "leaver")
    retained_user = ("user", "stayer")
    helpdesk = desk_of(
        raw_conversations=[conversation(1), conversation(2)],
        raw_conversation_events=[
            event(1, 1, at(0), by=erased_user),
            event(2, 1, at(5)),
            event(3, 2, at(0), by=retained_user),
            event(4, 2, at(5), by=erased_user, _sdc_sequence=2),
            event(4, 2, at(5), by=retained_user),
            event(None, 2, at(6), "Note", by=erased_user),
            event(None, 2, at(6), "Note"),
        ],
        product_usage=[{"usage_id": 1, "user_id": "leaver"}] * 2 + [{"usage_id": 2}],
    )
    warehouse = Warehouse(spark, tmp_path)
    write_concurrently(
        warehouse,
        {
            erasure.FACT_TABLE: helpdesk.fact,
            **{name: helpdesk.table(name) for name in erasure.PERSONAL_DATA_TABLES},
        },
    )
    users_df = spark.sql("SELECT explode(array('leaver', 'leaver', NULL)) AS user_id")

    def simulate_write_failure(name, df, layer=None):
        return Warehouse.write(
            warehouse, name, df.where("raise_error('stopped') IS NULL"), layer
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(warehouse, "write", simulate_write_failure)
        erasure.erase_users(warehouse, users_df, helpdesk.roster)

    expected = [
        (RAW_CONVERSATIONS, 1, "deleted", 1),
        *(
            (RAW_EVENTS, part_id, "deleted", n_rows)
            for part_id, n_rows in {1: 1, 2: 1, 4: 2, None: 1}.items()
        ),
        ("product_usage", 1, "deleted", 2),
        (erasure.FACT_TABLE, 1, "deleted", 1),
        (erasure.FACT_TABLE, 2, "updated", 1),
    ]
    for _ in range(2):
        assert_same_rows(
            erasure.erase_users(warehouse, users_df, helpdesk.roster).collect(),
            expected,
        )
    assert collect_columns(
        warehouse.read(erasure.FACT_TABLE), "conversation_id", "nb_messages_total"
    ) == [(2, 1)]
    assert not any(
        "leaver" in str(pq.read_table(file).to_pylist())
        for file in Path(tmp_path).rglob("*.parquet")
    )
