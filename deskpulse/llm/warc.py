"""Read and write web archives (WARC) compressed with a shared Zstandard dictionary.

Each record is a separate frame, which allows random access by offset. Small frames compress poorly on their
own, so a dictionary trained on the archived records supplies their common boilerplate.
Executors read and write the files directly, on any file system supported by ``pyarrow.fs``.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from deskpulse.functions.sql import exprs
from deskpulse.llm import warc_records
from deskpulse.llm.cluster import ship_library, workspace
from deskpulse.llm.warc_records import Capture
from deskpulse.llm.words import chunk_by_bytes
from deskpulse.operators.lookup import lookup
from deskpulse.sources import files
from deskpulse.sources.scratch import materialize

_SAMPLE_BYTES = 16 << 10
_MIN_TRAINING_RECORDS = 64
_BATCH_BYTES = 4 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "page_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
    sample_size: int = 1_000,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``folder``, which must not contain archives.

    Payloads are deduplicated: the page with the largest id is stored as a ``response`` and its duplicates as
    ``revisit`` records. Null html is treated as empty, and a null or empty url becomes ``urn:page:<id>``. Rows
    with a null id are dropped; rows with the same id and html produce one record with the greatest url.
    Other columns are ignored, payloads are never truncated, and empty input writes no archives.

    Files are renamed to their final path only once complete, and task retries are idempotent.

    Args:
        pages: The pages to archive.
        folder: Output path or URI, accessible from all executors.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        dictionary_bytes: Size of the compression dictionary.
        archive_bytes: File size at which the writer rolls over to a new archive.
        compression_level: Zstandard compression level.
        sample_size: Maximum number of records randomly sampled to train the dictionary, using up to 16 KB of each.
            The sample affects only the compression ratio, not the archived content.

    Returns:
        A manifest with the ``path``, ``offset`` and ``length`` of the frame written for each ``page_id``.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = _create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = pages.where("page_id IS NOT NULL").selectExpr(
        "*", "unhex(sha1(payload)) AS digest"
    )
    with workspace(spark) as persist_result:
        captures = materialize(
            pages.selectExpr("page_id", "url", "digest", "length(payload) AS n_bytes")
        )
        sample = pages.sample(
            min(1.0, sample_size / max(captures.count(), 1)), seed=0
        ).limit(sample_size)
        dictionary = _train_dictionary(sample, date, dictionary_bytes)
        revisits = _find_revisits(captures.where(f"n_bytes >= {min_revisit_bytes:d}"))
        with_originals = pages.repartition("page_id", "digest").join(
            revisits, ["page_id", "digest"], "left"
        )
        sorted_pages = with_originals.sortWithinPartitions(
            "page_id", "digest", "url", ascending=[True, True, False]
        )
        writer = _ArchiveWriter(
            folder, date, dictionary, archive_bytes, compression_level
        )
        return persist_result(
            sorted_pages.mapInArrow(
                writer.write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every archive in ``folder``."""
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return archives.select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Stream page records from the archives in the ``path`` column, verifying each payload against its digest.

    Returns:
        ``page_id``, ``url``, ``record_id``, ``record_type`` and the base32 ``payload_digest``, plus ``payload``
        for responses and ``refers_to_record`` (the original record's id) for revisits.
    """
    ship_library(archives.sparkSession)
    return archives.select("path").mapInArrow(
        _read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for each record, resolving revisits to their original response.

    Returns:
        ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a revisit's original
        page id) and ``url``. ``payload_bytes`` and ``refers_to`` are null if the original is not in ``records``.
    """
    metadata = materialize(
        records.selectExpr("* EXCEPT (payload)", "bigint(length(payload)) AS n_bytes")
    )
    responses = metadata.where("refers_to_record IS NULL")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "n_bytes"
    )
    revisits = metadata.where("refers_to_record IS NOT NULL").drop("n_bytes")
    resolved = lookup(revisits, originals, "refers_to_record", ["record_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "n_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified URI, so executors do not depend on the default file system."""
    if files.glob_paths(spark, f"{folder}/*.warc.zst"):
        raise FileExistsError(f"{folder} already holds archives")
    file_system, fs_path = files.locate(spark, folder)
    file_system.mkdirs(fs_path)
    return file_system.makeQualified(fs_path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return FileSystem.from_uri(re.sub("^file:/*", "/", uri))
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return captures that duplicate a higher-id page's payload, with the highest-id match as ``original``."""
    originals = captures.groupBy("digest").agg(
        *exprs("max(struct(page_id, url)) AS original", "count(*) AS copies")
    )
    duplicate_digests = materialize(originals.where("copies > 1").drop("copies"))
    matched = lookup(
        captures.select("page_id", "digest"), duplicate_digests, "digest", ["page_id"]
    )
    return matched.where("page_id < original.page_id")


def _train_dictionary(sample: DataFrame, date: str, size: int) -> bytes:
    rows = sample.selectExpr(
        "page_id", "url", "digest", f"substring(payload, 1, {_SAMPLE_BYTES})"
    ).collect()
    records = [Capture(*capture).response(date, payload) for *capture, payload in rows]
    placeholder = Capture(0, None, bytes(20))
    records += [
        placeholder.response(date, b""),
        placeholder.revisit(date, 0, placeholder),
    ]
    # Training fails with too few records but accepts duplicates, so repeat them to reach the minimum.
    records *= -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    dictionary: bytes
    archive_bytes: int
    level: int

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in chunk_by_bytes(batch["payload"], _BATCH_BYTES)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        pages = (
            next(duplicates)
            for _, duplicates in groupby(rows, itemgetter("page_id", "digest"))
        )
        for file_index, first_page in enumerate(pages):
            filename = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.zst"
            )
            yield pa.RecordBatch.from_pylist(
                self._write_file(filename, chain([first_page], pages)), _MANIFEST_SCHEMA
            )

    def _write_file(self, filename: str, pages: Iterable[dict]) -> list[dict]:
        """Write pages until the file reaches ``archive_bytes``, and return their manifest entries."""
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        )
        file_system, folder = _resolve_filesystem(self.folder)
        path = f"{self.folder}/{filename}"
        temp_path = f"{folder}/.{filename}.{TaskContext.get().taskAttemptId()}.open"
        manifest = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(warc_records.build_dictionary_frame(self.dictionary))
            offset += file.write(
                compressor.compress(warc_records.build_warcinfo_record(path, self.date))
            )
            for page in pages:
                length = file.write(compressor.compress(self._record(page)))
                manifest.append(
                    {
                        "path": path,
                        "page_id": page["page_id"],
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
                if offset >= self.archive_bytes:
                    break
        file_system.move(temp_path, f"{folder}/{filename}")
        return manifest

    def _record(self, page: dict) -> bytes:
        capture = Capture(page["page_id"], page["url"], page["digest"])
        if page["original"] is None:
            return capture.response(self.date, page["payload"])
        return capture.revisit(
            self.date,
            len(page["payload"]),
            Capture(**page["original"], digest=page["digest"]),
        )


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_file(path):
            rows.append(row)
            n_bytes += len(row["record_id"]) + len(row["payload"] or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(path: str) -> Iterator[dict]:
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as file:
        for headers, payload in warc_records.read_records(file):
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            is_response = headers["warc-type"] == "response"
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
            if (
                is_response
                and warc_records.base32(hashlib.sha1(payload).digest()) != digest
            ):
                raise ValueError(
                    f"{path}: the payload of {headers['warc-record-id']} does not match its digest"
                )
            yield {
                "page_id": (
                    int(headers["warc-page-id"]) if "warc-page-id" in headers else None
                ),
                "url": headers["warc-target-uri"],
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_digest": digest,
                "payload": payload if is_response else None,
            }
