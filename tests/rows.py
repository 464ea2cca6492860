"""Helpers for building small input tables. All people, remarks and ids are synthetic test data."""

import csv
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from deskpulse.sources.schemas import TABLE_SCHEMAS, header_name

MONDAY = datetime(2021, 10, 4, 9)

ROSTER = [
    {"admin_id": "8100000", "first_name": "Ada", "team": "Support", "is_active": True},
    {"admin_id": "8100137", "first_name": "Ada", "team": "Support", "is_active": True},
    {
        "admin_id": "8100274",
        "first_name": "Léo ",
        "team": "Support",
        "is_active": False,
    },
    {"admin_id": "8100411", "first_name": "Idle", "team": "Support", "is_active": True},
]
ADA, NAMESAKE, LEAVER, IDLER = (agent["admin_id"] for agent in ROSTER)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from MONDAY (09:00)."""
    return MONDAY + timedelta(seconds=seconds, **timedelta_kwargs)


def format_export_time(timestamp: datetime) -> str:
    """Format a timestamp as it appears in the exports."""
    return f"{timestamp.isoformat(' ', 'milliseconds')} Z"


def make_rating_payload(
    rating,
    teammate_id: str | None = ADA,
    remark: str | None = None,
    when: str = "2021-10-05T12:00:00+0200",
) -> str:
    """Build a JSON value for the conversation_rating column."""
    return json.dumps(
        {
            "rating": rating,
            "remark": remark,
            "created_at": when,
            "teammate": {"id": teammate_id},
        }
    )


def format_tags(*names: str | None) -> str:
    """Build a JSON value for the tags column."""
    return json.dumps([{"name": name} for name in names])


def conversation(id: int | None, created_at: datetime = MONDAY, **overrides) -> dict:
    """Build a raw conversation row."""
    return {
        "id": id,
        "created_at": format_export_time(created_at),
        "updated_at": format_export_time(created_at),
        "_sdc_sequence": 1,
        **overrides,
    }


def event(
    id: int | None,
    conversation_id: int | None,
    created_at: datetime,
    group: str = "Message",
    by: tuple[str, str | None] = ("admin", ADA),
    to: str | None = None,
    **overrides,
) -> dict:
    """Build a raw event row, defaulting to a message from an agent."""
    return {
        **conversation(id, created_at),
        "conversation_id": conversation_id,
        "part_group": group,
        "author": json.dumps({"type": by[0], "id": by[1]}),
        "assigned_to": to and repr({"type": "admin", "id": to}),
        **overrides,
    }


def write_parquet(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing fields are written as null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all helpdesk input tables. Omitted tables are empty, except support_agents, which defaults to ROSTER."""
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            folder / f"{table_name}.parquet",
            table_name,
            {"support_agents": ROSTER, **tables}.get(table_name, []),
        )
    return str(folder)


def write_csv_export(
    path: Path, table_name: str, rows: Iterable[Mapping], line_terminator: str = "\n"
) -> str:
    """Write rows as a CSV export, with the columns in reverse order."""
    columns = list(reversed(TABLE_SCHEMAS[table_name]))
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_terminator)
        writer.writerow(map(header_name, columns))
        writer.writerows([row.get(column) for column in columns] for row in rows)
    return str(path)


def collect_columns(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) in row order, as tuples, or as scalars if one column is given."""
    rows = [
        tuple(row[column] for column in columns or df.columns) for row in df.collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
