"""Split CSV files of any size into records in parallel, with support for multiline fields.

Spark's reader can either split a file or allow multiline fields, but not both. Under RFC 4180 a line ends a
record if and only if the cumulative quote count is even. A first pass therefore counts the quotes in each
input split to determine which splits start inside a quoted field. Lines are then reassembled within each
split, and only records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from deskpulse.functions.sql import exprs, is_one_of, literal

MAX_RECORD_BYTES = 64 * 1024**2
BYTE_ORDER_MARK = "\ufeff"

_SPLIT_ID = "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length)"
_HAS_ODD_QUOTES = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_RECORD_PATTERN = literal(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z")
_QUOTE_ERROR_MESSAGE = "a quote is stray or never closed"
_RECORDS_PER_BATCH = 4096


def extract_data_records(
    lines_df: DataFrame, header: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Assemble lines from Spark's text reader into a ``record`` column, dropping headers and empty records.

    Every file must begin with ``header``. An unclosed quote, a mid-field quote that spans a line break,
    or a multiline record larger than ``max_record_bytes`` raises an error.
    """
    splits = _describe_splits(lines_df, header)
    if any(split.odd_lines for split in splits):
        records_df = _reassemble_records(lines_df, splits, max_record_bytes)
    else:
        records_df = lines_df.selectExpr("value AS record")
    trimmed_df = records_df.selectExpr(
        r"IF(endswith(record, '\r'), left(record, length(record) - 1), record) AS record"
    )
    return trimmed_df.where(
        f"NOT {is_one_of('record', ['', header, BYTE_ORDER_MARK + header])}"
    )


def _describe_splits(lines_df: DataFrame, header: str) -> list[Row]:
    """Collect per-split statistics in file order. The row count is bounded by Spark's own split listing."""
    header_variants = [
        f"{bom}{header}{line_ending}"
        for bom in ("", BYTE_ORDER_MARK)
        for line_ending in ("", "\r")
    ]
    annotated_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        f"{_SPLIT_ID} AS id",
        "monotonically_increasing_id() AS line_no",
        "value",
    )
    agg_exprs = exprs(
        f"count_if({_HAS_ODD_QUOTES}) AS odd_lines",
        "sum(octet_length(value)) AS n_bytes",
        f"min(line_no) <=> min(IF({is_one_of('value', header_variants)}, line_no, NULL)) AS opens_with_header",
    )
    splits = sorted(
        annotated_df.groupBy("file", "start", "id").agg(*agg_exprs).collect()
    )
    for split in splits:
        if split.start == 0 and not split.opens_with_header:
            raise ValueError(f"{split.file} has another header than {header!r}")
    return splits


def _find_continuation_splits(
    splits: Sequence[Row], max_record_bytes: int
) -> dict[int, Row]:
    """Map the ID of each split that starts mid-record to the split where that record began."""
    origin_by_split_id = {}
    for _, file_splits in groupby(splits, attrgetter("file")):
        origin_split, spanned_bytes = None, 0
        for split in file_splits:
            if origin_split:
                origin_by_split_id[split.id] = origin_split
            if split.odd_lines:
                origin_split = (
                    split if (split.odd_lines + bool(origin_split)) % 2 else None
                )
                spanned_bytes = 0
            elif (
                origin_split
                and (spanned_bytes := spanned_bytes + split.n_bytes) > max_record_bytes
            ):
                break
        if origin_split:
            raise ValueError(
                f"{_QUOTE_ERROR_MESSAGE} {_format_split_location(origin_split)}"
            )
    return origin_by_split_id


def _format_split_location(split: Row) -> str:
    return f"in {split.file}, from byte {split.start} on"


def _reassemble_records(
    lines_df: DataFrame, splits: Sequence[Row], max_record_bytes: int
) -> DataFrame:
    origin_by_split_id = _find_continuation_splits(splits, max_record_bytes)
    locations = {
        split.id: (
            _format_split_location(split),
            split.id in origin_by_split_id
            and _format_split_location(origin_by_split_id[split.id]),
        )
        for split in splits
    }
    annotated_df = lines_df.selectExpr(
        f"{_SPLIT_ID} AS id",
        "_metadata.file_block_start",
        "binary(value)",
        _HAS_ODD_QUOTES,
    )

    records_df = (
        _build_record_fragments(annotated_df, locations, max_record_bytes)
        .where("start IS NULL")
        .select("place", "text")
    )
    if origin_by_split_id:
        cross_split_df = annotated_df.where(
            is_one_of(
                "id",
                {
                    *origin_by_split_id,
                    *(split.id for split in origin_by_split_id.values()),
                },
            )
        )
        fragments_df = _build_record_fragments(
            cross_split_df, locations, max_record_bytes
        ).where("start IS NOT NULL")
        concat_expr = (
            r"array_join(sort_array(collect_list(struct(start, text))).text, '\n')"
        )
        records_df = records_df.union(
            fragments_df.groupBy("place").agg(*exprs(concat_expr))
        )
    is_valid = f"place IS NULL OR octet_length(text) <= {max_record_bytes:d} AND text RLIKE {_VALID_RECORD_PATTERN}"
    error_expr = (
        f"raise_error(concat('{_QUOTE_ERROR_MESSAGE} ', place, ': ', left(text, 200)))"
    )
    return records_df.selectExpr(f"IF({is_valid}, text, {error_expr}) AS record")


def _build_record_fragments(
    annotated_df: DataFrame,
    locations: Mapping[int, tuple[str, str | bool]],
    max_record_bytes: int,
) -> DataFrame:
    """Concatenate each record's lines within a split into a ``text`` column.

    ``place`` is the location where the record began, or null for single-line records. ``start`` is the
    byte offset of the fragment's own split, and is set only for records that cross a split boundary.
    """
    broadcast_locations = annotated_df.sparkSession.sparkContext.broadcast(locations)
    fragment_type = pa.struct(
        {"place": pa.string(), "start": pa.int64(), "text": pa.binary()}
    )

    def assemble_split(
        split_id: int, start: int, lines: Iterator[tuple]
    ) -> Iterator[tuple]:
        if split_id not in broadcast_locations.value:
            raise RuntimeError(
                "the export or the way it is split changed after it was opened"
            )
        split_location, origin_location = broadcast_locations.value[split_id]
        in_quotes = bool(origin_location)
        buffer = []
        n_bytes = 0
        for _, _, line, has_odd_quotes in lines:
            in_quotes ^= has_odd_quotes
            buffer.append(line)
            if not in_quotes:
                location = origin_location or (
                    split_location if len(buffer) > 1 else None
                )
                yield location, start if origin_location else None, b"\n".join(buffer)
                origin_location, buffer, n_bytes = False, [], 0
            elif (n_bytes := n_bytes + len(line)) > max_record_bytes:
                raise ValueError(
                    f"{_QUOTE_ERROR_MESSAGE} {origin_location or split_location}"
                )
        if buffer:
            yield origin_location or split_location, start, b"\n".join(buffer)

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in zip(*(column.to_pylist() for column in batch.columns))
        )
        fragments = (
            fragment
            for split, split_lines in groupby(lines, itemgetter(0, 1))
            for fragment in assemble_split(*split, split_lines)
        )
        for chunk in batched(fragments, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, fragment_type))

    fragments_df = annotated_df.toDF("id", "start", "line", "odd").mapInArrow(
        assemble_batches, "place string, start long, text binary"
    )
    return fragments_df.selectExpr("place", "start", "string(text) AS text")
