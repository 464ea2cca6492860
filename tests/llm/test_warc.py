"""Tests for writing and reading WARC archives of synthetic pages."""

import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from deskpulse.llm import warc
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def read_back(spark, folder):
    return warc.read_archives(warc.list_archives(spark, str(folder)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = generate_text(random.Random(1), 300_000)
    pages = [
        (1, "http://a.test/1", "same"),
        (9, "http://a.test/9", "same"),
        (9, "http://a.test/9", "same"),
        (9, None, "same"),
        (5, "http://a.test/5", "same"),
        (5, "http://a.test/5", "same"),
        (5, "http://a.test/é x\r\nWARC-Type: revisit", edge_case_html),
        (2, None, None),
        (3, "", ""),
        (4, "http://a.test/4", long_html),
        (None, "http://a.test/", "nameless"),
    ]
    output_dir = tmp_path / "with space"
    warc.write_archives(table(spark, pages, PAGE_SCHEMA), str(output_dir))
    records_df = read_back(spark, output_dir)
    assert_same_rows(
        records_df.where("record_type = 'response'")
        .select("page_id", "payload")
        .collect(),
        [(9, b"same"), (5, edge_case_html.encode()), (3, b""), (4, long_html.encode())],
    )
    assert_same_rows(
        warc.resolve_revisits(records_df).drop("payload_digest").collect(),
        [
            (1, 4, "revisit", 9, "http://a.test/1"),
            (5, 4, "revisit", 9, "http://a.test/5"),
            (9, 4, "response", None, "http://a.test/9"),
            (5, 17, "response", None, "http://a.test/é%20x%0D%0AWARC-Type:%20revisit"),
            (2, 0, "revisit", 3, "urn:page:2"),
            (3, 0, "response", None, "urn:page:3"),
            (4, len(long_html), "response", None, "http://a.test/4"),
        ],
    )


def test_each_record_is_a_zstd_frame_compressed_with_header_dictionary(spark, tmp_path):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 300)
    pages = {
        page_id: f"<nav>{boilerplate}</nav>{generate_text(rng, 20)}"
        for page_id in range(300)
    }
    pages_df = table(
        spark,
        [(page_id, "http://a.test/", html) for page_id, html in pages.items()],
        PAGE_SCHEMA,
    )
    index = warc.write_archives(
        pages_df, str(tmp_path), dictionary_bytes=8_000, archive_bytes=20_000
    ).collect()
    assert (
        len(index) == 300
        and len({entry.path for entry in index})
        == len(list(tmp_path.glob("*.warc.zst")))
        > 2
    )
    for path, page_id, offset, length in index:
        data = Path(path.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"\r\n\r\n{pages[page_id]}\r\n\r\n".encode()
        )
        assert length < len(zstandard.compress(record)) / 3


def test_small_payloads_skip_dedup_and_overwrite_or_truncation_raises(spark, tmp_path):
    pages_df = table(spark, [(1, None, "tiny"), (2, None, "tiny")], PAGE_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=5)
    assert {record.record_type for record in read_back(spark, tmp_path).collect()} == {
        "response"
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))

    archive = next(tmp_path.glob("*.warc.zst"))
    # Truncate the archive to simulate a partial write on a full disk.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_back(spark, tmp_path).collect()


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert warc.resolve_revisits(read_back(spark, tmp_path)).isEmpty()
