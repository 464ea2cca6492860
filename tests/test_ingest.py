"""Tests for CSV ingestion. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import json
import random
from datetime import datetime

import pytest

from deskpulse.helpdesk import Helpdesk
from deskpulse.plans.ingest import Inbox, profile_columns
from deskpulse.sources.csv_exports import read_export
from deskpulse.sources.dropped_files import read_records
from deskpulse.sources.schemas import RAW_CONVERSATIONS, TABLE_SCHEMAS, header_name
from tests.comparison import assert_same_rows
from tests.limits import override_split_size
from tests.rows import MONDAY, collect_columns, conversation, write_csv_export

COLUMNS = TABLE_SCHEMAS[RAW_CONVERSATIONS]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(11)
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "😀",
        "null",
        "a",
    ]
    return [
        *fragments,
        "x" * 100_000,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(count)),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("split_bytes", "line_breaks"), [(2**27, True), (50_000, True), (50_000, False)]
)
def test_exports_load_without_data_loss(
    spark, tmp_path, line_end, split_bytes, line_breaks
):
    rows = [
        conversation(
            n,
            state=text,
            tags=text,
            is_open=n % 2 == 0,
            _sdc_batched_at=datetime(2022, 3, 13, 2, 30, 0, n),
        )
        for n, text in enumerate(
            [*generate_edge_case_texts(9_000), "many\n" * 40_000, "a\uffffb", '"\uffff']
        )
        if line_breaks or "\n" not in text
    ]
    rows += [{}, {}, rows[0]]
    path = write_csv_export(tmp_path / "export.csv", RAW_CONVERSATIONS, rows, line_end)
    with override_split_size(spark, split_bytes):
        loaded_df = read_export(spark, path, RAW_CONVERSATIONS)
        assert loaded_df.dtypes == list(COLUMNS.items())
        assert_same_rows(
            loaded_df.collect(),
            [[row.get(column) for column in COLUMNS] for row in rows],
        )


@pytest.mark.parametrize(
    ("old", "new"),
    [("ASSIGNEE,PRIORITY", "PRIORITY,ASSIGNEE"), ('"a\nb"', '"a\nb",extra')],
)
def test_mismatched_header_or_field_count_fails_load(spark, tmp_path, old, new):
    write_csv_export(tmp_path / "1.csv", RAW_CONVERSATIONS, [{"state": "a\nb"}])
    (tmp_path / "2.csv").write_text((tmp_path / "1.csv").read_text().replace(old, new))
    with pytest.raises(Exception, match="header|MALFORMED"):
        read_export(spark, tmp_path, RAW_CONVERSATIONS).collect()


@pytest.mark.parametrize("split_bytes", [2**27, 2_000])
@pytest.mark.parametrize(
    ("first", "second", "max_record_bytes"),
    [
        ('27" screen', "", 2**20),
        ('"never closed', "", 2**20),
        ('27" screen', '32" one', 2**20),
        ('"a', 'b"', 3_000),
    ],
)
def test_unbalanced_quote_fails_regardless_of_split_size(
    spark, tmp_path, split_bytes, first, second, max_record_bytes
):
    path = tmp_path / "export.csv"
    write_csv_export(
        path, RAW_CONVERSATIONS, [{"id": n, "state": f"<{n}>"} for n in range(600)]
    )
    path.write_text(path.read_text().replace("<100>", first).replace("<500>", second))
    with override_split_size(spark, split_bytes), pytest.raises(
        Exception, match="stray or never closed in .*export.csv"
    ):
        read_export(spark, path, RAW_CONVERSATIONS, max_record_bytes).collect()


def test_headers_are_case_insensitive_and_extra_columns_are_ignored(spark, tmp_path):
    headers = [
        header_name(column).lower() for column in COLUMNS if column != "_sdc_batched_at"
    ]
    (tmp_path / "export.csv").write_text(
        f"\ufeff{','.join(headers)},note\n7{',' * len(headers)}x\n"
    )
    assert collect_columns(
        read_export(spark, tmp_path / "export.csv", RAW_CONVERSATIONS)
    ) == [(7, *[None] * 13)]


def test_missing_or_invalid_exports_raise_descriptive_errors(spark, tmp_path):
    path = tmp_path / "export.csv"
    with pytest.raises(FileNotFoundError, match="export.csv"):
        read_export(spark, path, RAW_CONVERSATIONS)
    path.write_text("ID,STATE\n1,open\n")
    with pytest.raises(ValueError, match="no column CREATED_AT"):
        read_export(spark, path, RAW_CONVERSATIONS)
    write_csv_export(path, RAW_CONVERSATIONS, [{"id": "seven"}])
    with pytest.raises(Exception, match="ID is no bigint: seven"):
        read_export(spark, path, RAW_CONVERSATIONS).collect()


def test_column_profile_counts_values_and_bytes(spark):
    df = spark.createDataFrame(
        [(1, "é", None), (1, "e", None), (None, "é", None)],
        "n long, a string, b string",
    )
    expected = [
        ("t", "n", 3, 2, 1, None),
        ("t", "a", 3, 3, 2, 5),
        ("t", "b", 3, 0, 0, 0),
    ]
    assert_same_rows(profile_columns({"t": df}).collect(), expected)


def make_file_rows(*texts: str) -> list[dict]:
    return [
        {"file_id": n, "file_name": "f.csv", "delivered_at": MONDAY, "csv_text": text}
        for n, text in enumerate(texts)
    ]


def test_read_records_assigns_first_matching_validation_status(desk_of):
    expected_verdicts = {
        '1,,"[]"': "ok",
        '"007","",': "ok",
        "x,soon": "bad_width",
        "1,,,": "bad_width",
        " ": "bad_width",
        ",soon,": "bad_id",
        "+1,,": "bad_id",
        " 1,,": "bad_id",
        "9223372036854775808,,": "bad_id",
        "1,soon,{": "bad_time",
        "1,,{": "bad_json",
        "1,,{}": "ok",
    }
    csv_text = '\ufeff\r\n"id",Created_At,TAGS\r\n' + "\r\n\n".join(expected_verdicts)
    files_df = desk_of(
        export_files=make_file_rows(
            csv_text, "", "ID\n", 'ID,TAGS\n1,"[\n2,\n', "STATE\nopen"
        )
    ).table("export_files")
    records_df = read_records(files_df).orderBy("file_id", "record_no")
    assert collect_columns(
        records_df.where("file_id <> 3"), "file_id", "record_no", "verdict"
    ) == [
        *(
            (0, record_no, verdict)
            for record_no, verdict in enumerate(expected_verdicts.values(), 1)
        ),
        (4, 1, "bad_id"),
    ]


def test_read_records_preserves_quoted_field_values(desk_of):
    texts = generate_edge_case_texts(300)
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ["STATE", "ID", "PRIORITY"],
            *([text, n, text] for n, text in enumerate(texts)),
        ]
    )
    records_df = read_records(
        desk_of(export_files=make_file_rows(buffer.getvalue())).table("export_files")
    )
    assert collect_columns(records_df.orderBy("id"), "state", "priority") == [
        (text, text) for text in texts
    ]


def get_expected_verdict(header: list[str], record: list[str]) -> str:
    if len(record) != len(header):
        return "bad_width"
    row = {name.upper(): value for name, value in zip(header, record) if value}
    if not row.get("ID", "").isdigit() or int(row["ID"]) >= 2**63:
        return "bad_id"
    parsers = {
        "bad_time": (
            ("CREATED_AT", "UPDATED_AT"),
            lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f Z"),
        ),
        "bad_json": (("ASSIGNEE", "CONVERSATION_RATING", "TAGS"), json.loads),
    }
    for verdict, (columns, parse) in parsers.items():
        for name in row.keys() & columns:
            try:
                parse(row[name])
            except ValueError:
                return verdict
    return "ok"


def test_inbox_load_matches_csv_parser_and_is_idempotent(spark, samples, tmp_path):
    files_df = Helpdesk(spark, str(samples / "sf0.1")).table("export_files")
    expected = []
    for file in files_df.collect():
        rows = [
            row
            for row in csv.reader(
                io.StringIO(file.csv_text.removeprefix("\ufeff"), newline="")
            )
            if row
        ]
        expected += [
            (file.file_id, n, get_expected_verdict(rows[0], row))
            for n, row in enumerate(rows[1:], 1)
        ]

    for batch_df in (files_df.where("file_id % 2 = 0"), files_df, files_df):
        Inbox(spark, tmp_path).load(batch_df)
    inbox = Inbox(spark, tmp_path)
    assert_same_rows(
        collect_columns(inbox.verdicts(), "file_id", "record_no", "verdict"), expected
    )
    assert inbox.accepted.changes(after=0).count() + inbox.rejected.changes(
        after=0
    ).count() == len(expected)
