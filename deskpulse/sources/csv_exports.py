"""Read the helpdesk's CSV exports, whose fields may contain JSON, quotes and line breaks."""

import csv
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.sql import literal
from deskpulse.sources import files
from deskpulse.sources.csv_records import (
    BYTE_ORDER_MARK,
    MAX_RECORD_BYTES,
    extract_data_records,
)
from deskpulse.sources.schemas import TABLE_SCHEMAS, header_name

# Quotes are escaped by doubling, so backslashes are ordinary characters.
_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "FAILFAST"}
_SENTINEL_CHAR = r"'\uFFFF'"


def require_exports(spark: SparkSession, paths: Iterable[str]) -> None:
    """Check that all exports exist, raising ``FileNotFoundError`` with every missing path."""
    if missing := [
        str(path) for path in paths if not files.glob_paths(spark, str(path))
    ]:
        raise FileNotFoundError(f"missing export: {', '.join(missing)}")


def read_export(
    spark: SparkSession, path: str, table: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read an export with the schema of the raw table ``table``, matching columns by header name.

    Empty fields become null and all other text is preserved. Extra columns are ignored. A missing
    column, mismatched headers, an unbalanced quote, or a value that cannot be cast to its declared
    type raises an error. Splitting and parsing behave the same regardless of file size.

    Args:
        spark: The Spark session.
        path: A CSV file, a directory of CSV files or a glob pattern.
        table: Name of the raw table that the export contains.
        max_record_bytes: Maximum size of a multiline record. Exceeding it is reported as an unclosed quote.
    """
    require_exports(spark, [path])
    raw_df = _read_as_strings(spark, str(path), max_record_bytes)
    column_by_header = {name.upper(): name for name in raw_df.columns}

    def build_cast_expr(column: str, data_type: str) -> str:
        header = header_name(column)
        if header not in column_by_header:
            # The loader adds this batch timestamp, so manual exports do not have it.
            if column == "_sdc_batched_at":
                return f"CAST(NULL AS {data_type})"
            raise ValueError(f"export {path} has no column {header}")
        source_col = f"`{column_by_header[header]}`"
        if data_type == "string":
            return source_col
        error_expr = f"raise_error(concat({literal(f'{header} is no {data_type}: ')}, {source_col}))"
        return f"CASE WHEN {source_col} IS NOT NULL THEN coalesce(try_cast({source_col} AS {data_type}), {error_expr}) END"

    return raw_df.selectExpr(
        *(
            f"{build_cast_expr(column, data_type)} AS {column}"
            for column, data_type in TABLE_SCHEMAS[table].items()
        )
    )


def _read_as_strings(
    spark: SparkSession, path: str, max_record_bytes: int
) -> DataFrame:
    """Read every field as a string, taking column names from the header."""
    lines_df = spark.read.text(path, lineSep="\n")
    first_line = lines_df.first()
    if first_line is None:
        raise ValueError(f"export {path} is empty")
    header = first_line.value.removeprefix(BYTE_ORDER_MARK).removesuffix("\r")
    schema = ", ".join(
        f"`{name.replace('`', '``')}` STRING" for name in next(csv.reader([header]))
    )
    options = ", ".join(literal(text) for option in _DIALECT.items() for text in option)

    def build_parse_expr(record: str) -> str:
        return f"from_csv({record}, {literal(schema)}, map({options}))"

    # Spark's parser treats U+FFFF as a line terminator, so mask it with the record's MD5 hash while parsing.
    masked_expr = build_parse_expr(f"replace(record, {_SENTINEL_CHAR}, md5(record))")
    restored_expr = f"from_json(replace(to_json({masked_expr}), md5(record), {_SENTINEL_CHAR}), {literal(schema)})"
    fields_expr = f"IF(contains(record, {_SENTINEL_CHAR}), {restored_expr}, {build_parse_expr('record')})"
    return (
        extract_data_records(lines_df, header, max_record_bytes)
        .selectExpr(f"{fields_expr} AS cells")
        .select("cells.*")
    )
