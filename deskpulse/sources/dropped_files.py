"""Parse CSV files stored whole in a string column, with headers that drift between files.

Spark's CSV reader needs files on disk that share one header, so these are parsed with two regular
expressions instead. Possessive quantifiers keep matching linear, and an unbalanced quote can only
affect the rest of its own file.
"""

from pyspark.sql import DataFrame

from deskpulse.functions.payloads import is_malformed_json
from deskpulse.functions.sql import literal
from deskpulse.functions.times import parse_export_time
from deskpulse.sources.schemas import RAW_CONVERSATIONS, TABLE_SCHEMAS, header_name

_BOM_PATTERN = literal("^\ufeff")
_RECORD_PATTERN = literal(r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++')
_FIELD_PATTERN = literal(r'((?:[^",]++|"[^"]*+"?+)*+)(?:,|\z)')
_DIGITS_PATTERN = literal(r"^[0-9]++\z")


def _split_fields(record: str) -> str:
    """Build SQL that splits a record into still-quoted fields, plus one trailing empty match."""
    return f"regexp_extract_all({record} || ',', {_FIELD_PATTERN}, 1)"


def _unquote(field: str) -> str:
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted_expr} ELSE {field} END"""


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse ``(file_id, csv_text)`` rows into one raw conversation per data record, with a validation status.

    The result has the raw columns plus ``file_id``, ``record_no``, the ``record`` text and ``verdict``,
    which is ``ok`` or the first failed check: ``bad_width``, ``bad_id``, ``bad_time`` or ``bad_json``.
    """
    columns = TABLE_SCHEMAS[RAW_CONVERSATIONS]
    records_expr = f"regexp_extract_all(regexp_replace(csv_text, {_BOM_PATTERN}, ''), {_RECORD_PATTERN}, 0)"
    header_expr = f"transform({_split_fields('get(records, 0)')}, name -> upper({_unquote('name')}))"
    position_exprs = (
        f"CAST(array_position(header, {literal(header_name(name))}) - 1 AS INT) AS {name}"
        for name in columns
    )
    records_df = (
        files_df.selectExpr("file_id", f"{records_expr} AS records")
        .selectExpr("*", f"{header_expr} AS header")
        .selectExpr(
            "file_id",
            "records",
            "size(header) AS width",
            f"struct({', '.join(position_exprs)}) AS position",
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
        )
        .where("record_no > 0")
    )
    # Splitting into records is cheap but parsing them is not, so repartition first to parallelize large files.
    parsed_df = (
        records_df.repartition("file_id", "record_no")
        .selectExpr("*", f"{_split_fields('record')} AS cells")
        .selectExpr(
            "*",
            *(
                f"{_unquote(f'get(cells, position.{name})')} AS {name}"
                for name in columns
            ),
        )
    )
    bad_time_conditions = (
        f"({name} IS NOT NULL AND {parse_export_time(name)} IS NULL)"
        for name in ("created_at", "updated_at")
    )
    bad_json_conditions = map(
        is_malformed_json, ("assignee", "conversation_rating", "tags")
    )
    status_expr = f"""
        CASE
            WHEN size(cells) <> width THEN 'bad_width'
            WHEN try_cast(id AS BIGINT) IS NULL OR id NOT RLIKE {_DIGITS_PATTERN} THEN 'bad_id'
            WHEN {" OR ".join(bad_time_conditions)} THEN 'bad_time'
            WHEN {" OR ".join(bad_json_conditions)} THEN 'bad_json'
            ELSE 'ok'
        END"""
    return parsed_df.selectExpr(
        "file_id",
        "CAST(record_no AS BIGINT) AS record_no",
        "record",
        f"{status_expr} AS verdict",
        *(
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ),
    )
