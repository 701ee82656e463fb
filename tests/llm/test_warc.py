import base64
import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from playledger.llm.jobs import archive_pages
from playledger.llm.warc import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    read_archives,
    write_archives,
)
from tests.llm.support import with_conflicting_columns, prose, table
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block=b"hello", version="WARC/1.0", **overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    headers |= {"Content-Length": len(block)} | {
        name.replace("_", "-"): value for name, value in overrides.items()
    }
    lines = [
        version,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_skippable_frame(content, magic=DICTIONARY_MAGIC):
    return magic + len(content).to_bytes(4, "little") + content


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        4096, [record(prose(seed, 50).encode()) for seed in range(200)]
    )


def test_applies_100_byte_revisit_threshold_and_round_trips_edge_cases(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    adversarial = "\r\n\r\nWARC/1.1\r\n\0" + prose(0, 300_000)
    pages = [
        (9, large),
        (3, large),
        (3, large),
        (None, large),
        (4, small),
        (5, small),
        (6, None),
        (7, ""),
        (8, adversarial),
    ]
    rows = [
        (page_id, None if page_id == 4 else "http://a.example/ü\r\nPage-ID: 1", html)
        for page_id, html in pages
    ]
    with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "digest", "payload"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (9, None) else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                None,
            )
        )
    assert_same_rows(archive_pages(spark, str(tmp_path)).collect(), expected)


def test_writes_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    output_dir = tmp_path / "100% web"
    pages = [(n, f"http://a.example/{n}", prose(n, 200)) for n in range(120)]
    assert (
        sum(
            row.records
            for row in write_archives(
                table(spark, pages, PAGES_SCHEMA), str(output_dir)
            ).collect()
        )
        == 120
    )
    rows = read_archives(spark, str(output_dir)).collect()
    actual = [
        (
            int(row.headers["page-id"]),
            row.headers["warc-target-uri"],
            row.payload.decode(),
        )
        for row in rows
    ]
    assert sorted(actual) == pages
    for row in rows[::20]:
        content = (output_dir / row.file.rpartition("/")[2]).read_bytes()
        assert content.startswith(DICTIONARY_MAGIC)
        dictionary_bytes = zstandard.decompress(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary_bytes)
        )
        assert decoder.decompress(content[row.offset :]).endswith(
            row.payload + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGES_SCHEMA), str(output_dir))


def test_reports_corruption_and_continues_reading(spark, tmp_path, dictionary):
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(record())
    noise = random.Random(1).randbytes(50_000)
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    # Deliberately corrupted records, each paired with its expected error (None for valid records).
    frames = [
        (valid_frame, None),
        (compress(record(version="WARC/9")), "version"),
        (compress(record(WARC_Date=None)), "header"),
        (compress(record(Note="a\r\nno colon")), "header"),
        (compress(record(content_length=5)), "header"),
        (compress(record(Content_Length="-5")), "header"),
        (compress(record(Content_Length=4)), "length"),
        (compress(record(Content_Length=6)), "length"),
        (compress(record() + record()), "length"),
        (compress(record(WARC_Block_Digest="sha1:" + "A" * 32)), "digest"),
        (compress(record(WARC_Block_Digest=f"sha1:{digest}")), None),
        (valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), "frame"),
        (
            compress(
                record(noise + FRAME_MAGIC + noise[::-1], Note="folded\r\n  line")
            ),
            None,
        ),
        (valid_frame[:-6], "frame"),
    ]
    preamble = make_skippable_frame(dictionary.as_bytes()) + make_skippable_frame(
        b"index", b"\x50\x2a\x4d\x18"
    )
    (tmp_path / "a.warc.zst").write_bytes(
        preamble + b"".join(frame for frame, _ in frames)
    )
    (tmp_path / "b.warc.zst").write_bytes(zstandard.compress(record(b"no dictionary")))
    (tmp_path / "c.warc.zst").write_bytes(
        make_skippable_frame(b"not a dictionary") + valid_frame
    )
    (tmp_path / "d.warc.zst").write_bytes(preamble[:100])
    (tmp_path / "e.warc.zst").write_bytes(valid_frame)
    (tmp_path / "f.warc.zst").write_bytes(b"")
    rows = read_archives(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert [row.error for row in rows] == [error for _, error in frames] + [
        None,
        "dictionary",
        "dictionary",
        "frame",
    ]
    assert (rows[0].offset, rows[0].payload) == (len(preamble), b"hello")
    assert rows[12].headers["note"] == "folded line"
    assert (
        read_archives(spark, str(tmp_path), split_bytes=2000)
        .orderBy("file", "offset")
        .collect()
        == rows
    )


@pytest.mark.parametrize("checksum", [True, False])
def test_splits_archive_across_tasks_only_at_top_level_frame_boundaries(
    spark, tmp_path, dictionary, checksum
):
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=checksum
    ).compress
    randbytes = random.Random(2).randbytes
    nested_frame = compress(record(randbytes(3000)))
    payloads = [
        randbytes(5000),
        randbytes(40_000) + nested_frame + randbytes(40_000),
        bytes(400_000),
        b"",
        randbytes(140_000),
    ] * 4
    content = make_skippable_frame(dictionary.as_bytes()) + b"".join(
        compress(record(payload)) for payload in payloads
    )
    assert nested_frame in content
    (tmp_path / "large.warc.zst").write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), split_bytes=30_000)
    rows = (
        records_df.withColumn("task", F.spark_partition_id())
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == payloads
    assert len({row.task for row in rows}) == 8


def test_aborts_decompression_when_frame_exceeds_declared_length(spark, tmp_path):
    # This frame expands far beyond its Content-Length. It is truncated, so decoding it fully gives a different error.
    oversized_frame = zstandard.compress(
        record(bytes(20 << 20) + random.Random(3).randbytes(300_000), Content_Length=5)
    )[:-9]
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(record(bytes(20 << 20))) + oversized_frame
    )
    rows = (
        read_archives(spark, str(tmp_path))
        .orderBy("offset")
        .select(F.length("payload"), "error")
        .collect()
    )
    assert rows == [(20 << 20, None), (None, "length")]


def test_empty_input(spark, tmp_path):
    assert (
        write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/none").collect()
        == []
    )
    assert read_archives(spark, f"{tmp_path}/none").collect() == []
