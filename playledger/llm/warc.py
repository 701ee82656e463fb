"""Read and write Zstandard-compressed WARC archives (``.warc.zst``).

An archive starts with a skippable frame containing its optionally compressed dictionary, followed by one frame per
record. Tasks stream files through Arrow file systems, so an archive does not need to fit in memory. Large archives are
split at frame boundaries, located from block headers without decompression, and read in parallel.
"""

import base64
import hashlib
import io
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playledger.llm.arrays import batch_by_weight
from playledger.llm.frames import utf8_bytes
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.runtime import materialize
from playledger.sources import files

# Constants defined by the Zstandard and WARC specifications.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_MAX_FRAME_HEADER_BYTES = 18
_CHECKSUM_FLAG = 0b100
_RUN_LENGTH_BLOCK = 1
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_READ_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
# Dictionaries and record headers have no declared length. Treat them as corrupt if they decompress past this limit.
_MAX_UNDECLARED_BYTES = 128 << 20
_DICTIONARY_BYTES = 110 << 10
_DICTIONARY_SAMPLE_BYTES = 8 << 10


class _CorruptArchiveError(Exception):
    """Raised for a malformed frame or record. The message is the error category."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    num_dictionary_samples: int = 500,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder and return (file, records, bytes).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` is stored as a
    response and the rest as revisit records referring to it. The ID is stored in the ``Page-ID`` header. The
    compression dictionary is trained on the leading bytes of ``num_dictionary_samples`` pages and only affects file size.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Payloads are never split across records.
    Null IDs sort last, and rows tied for the lowest ID, such as duplicate rows, are all stored as responses. Empty
    input produces no files, and extra columns are ignored. Each file is written to a temporary path and renamed on
    completion; a retried task overwrites its own output.
    """
    folder = files.make_folder(pages.sparkSession, folder)
    captures = pages.select(
        F.col("page_id").cast("long"),
        utf8_bytes("url").alias("url"),
        utf8_bytes("html").alias("payload"),
        F.sha2(utf8_bytes("html"), 256).alias("digest"),
    )
    originals = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    samples = captures.select(F.substring("payload", 1, _DICTIONARY_SAMPLE_BYTES)).take(
        num_dictionary_samples
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file,
        folder=folder,
        date=date,
        dictionary=_train_dictionary([bytes(row[0]) for row in samples], date),
    )
    records = lookup_join(captures, broadcast_if_small(originals), ["digest"])
    return materialize(
        records.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at ``path``, returning one ``RECORD_SCHEMA`` row per record.

    ``offset`` is the byte offset of the record's frame. ``headers`` maps lowercase field names to values, with repeated
    fields joined by commas. HTTP blocks are split into ``http_head`` and ``payload``; other blocks go entirely into
    ``payload``. ``split_bytes`` is the approximate input size per task and does not affect the result.

    A corrupt record produces a row with only its location and an ``error``: ``frame``, ``version``, ``header``,
    ``length`` or ``digest``. Reading resumes at the next frame. An invalid dictionary produces one ``dictionary`` error
    row for the file. Decompression aborts early if a frame exceeds its record's declared length. Empty files and
    folders produce no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    archives = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"), "length"
    )
    num_files, total_bytes = archives.agg(F.count("*"), F.sum("length")).first()
    num_partitions = max(
        1,
        min(num_files, 2 * spark.sparkContext.defaultParallelism),
        math.ceil((total_bytes or 0) / split_bytes),
    )
    compute_splits = partial(_split_files, split_bytes=split_bytes)
    splits = archives.repartition(min(num_partitions, num_files or 1)).mapInArrow(
        compute_splits, "path string, start long, stop long"
    )
    return splits.repartition(num_partitions).mapInArrow(
        _read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original not in (None, page_id)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _train_dictionary(payloads: list[bytes], date: str) -> bytes:
    """Train a compression dictionary on sample payloads. Return empty bytes if there are too few samples."""
    samples = [
        _serialize_record(
            date, index, b"", payload, hashlib.sha256(payload).hexdigest(), None
        )
        for index, payload in enumerate(payloads)
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch.slice(offset, 64).to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    file_system, base_path = _resolve_path(folder)
    file_name = f"part-{TaskContext.get().partitionId():06}.warc.zst"
    temp_path = f"{base_path}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        if dictionary:
            dictionary_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary
            )
            stream.write(
                DICTIONARY_MAGIC
                + len(dictionary_frame).to_bytes(4, "little")
                + dictionary_frame
            )
        stream.write(compressor.compress(_serialize_record(date, **first_row)))
        num_records = 1
        for num_records, row in enumerate(rows, 2):
            stream.write(compressor.compress(_serialize_record(date, **row)))
        size = stream.tell()
    file_system.move(temp_path, f"{base_path}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [num_records], "bytes": [size]}
    )


def _open(path: str) -> BinaryIO:
    file_system, resolved_path = _resolve_path(path)
    return io.BufferedReader(file_system.open_input_file(resolved_path), _BATCH_BYTES)


def _split_files(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each archive into [start, stop) byte ranges aligned to frame boundaries."""
    for archive in (row for batch in batches for row in batch.to_pylist()):
        path = unquote(archive["path"])
        size = archive["length"]
        split_offsets = [0]
        if size > split_bytes:
            with _open(path) as stream:
                for offset in _iter_frame_offsets(stream, size):
                    if offset - split_offsets[-1] >= split_bytes:
                        split_offsets.append(offset)
        yield pa.record_batch(
            {
                "path": [path] * len(split_offsets),
                "start": split_offsets,
                "stop": [*split_offsets[1:], size],
            }
        )


def _iter_frame_offsets(stream: BinaryIO, size: int) -> Iterator[int]:
    """Yield frame offsets by walking the frames. Searching for the magic number would also match inside payloads."""
    try:
        decompressor, offset = _load_dictionary(stream, size)
    except (_CorruptArchiveError, zstandard.ZstdError):
        return
    while offset < size:
        yield offset
        offset = (
            _skip_frame(stream, offset, size)
            or _read_record(stream, offset, size, decompressor)[1]
        )


def _skip_frame(stream: BinaryIO, offset: int, size: int) -> int | None:
    """Return the next frame's offset by following block headers, or None if they do not lead to a frame."""
    stream.seek(offset)
    header = stream.read(_MAX_FRAME_HEADER_BYTES)
    if len(header) < _MAX_FRAME_HEADER_BYTES or not header.startswith(FRAME_MAGIC):
        return None
    end = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last and end < size:
        stream.seek(end)
        block_header = int.from_bytes(stream.read(3), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    end += 4 if header[len(FRAME_MAGIC)] & _CHECKSUM_FLAG else 0
    stream.seek(min(end, size))
    return end if stream.read(len(FRAME_MAGIC)) == FRAME_MAGIC else None


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["path"]) as stream:
            rows = (
                {"file": split["path"], **record}
                for record in _iter_records(stream, split["start"], split["stop"])
            )
            for batch in batch_by_weight(
                rows, lambda row: len(row.get("payload", b"")) + 512, _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)


def _iter_records(stream: BinaryIO, start: int, stop: int) -> Iterator[dict]:
    size = stream.seek(0, io.SEEK_END)
    try:
        decompressor, first_record_offset = _load_dictionary(stream, size)
    except (_CorruptArchiveError, zstandard.ZstdError):
        yield {"offset": 0, "error": "dictionary"}
        return
    offset = max(start, first_record_offset)
    while offset < stop:
        record, offset = _read_record(stream, offset, size, decompressor)
        if record:
            yield record


def _read_record(
    stream: BinaryIO, offset: int, size: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[dict | None, int]:
    """Return the row for the frame at ``offset`` (None for a skippable frame) and the next offset to read."""
    end = None
    try:
        content, end = _read_frame(
            stream, offset, size, decompressor, _parse_record_size
        )
        return (
            None if content is None else {"offset": offset, **_parse_record(content)}
        ), end
    except _CorruptArchiveError as error:
        return {"offset": offset, "error": str(error)}, end or _find_next_frame(
            stream, offset + 1, size
        )


def _load_dictionary(
    stream: BinaryIO, size: int
) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor using the archive's dictionary, if any, and the offset of the first record."""
    default_decompressor = zstandard.ZstdDecompressor()
    stream.seek(0)
    if stream.read(4) != DICTIONARY_MAGIC:
        return default_decompressor, 0
    end = 8 + int.from_bytes(stream.read(4), "little")
    if end > size:
        raise _CorruptArchiveError("dictionary")
    dictionary = stream.read(end - 8)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _read_frame(
            io.BytesIO(dictionary),
            0,
            len(dictionary),
            default_decompressor,
            lambda _: _MAX_UNDECLARED_BYTES,
        )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_FULLDICT)
    )
    # Force validation of the dictionary, which is otherwise deferred until first use.
    decompressor.decompressobj()
    return decompressor, end


def _read_frame(
    stream: BinaryIO,
    offset: int,
    size: int,
    decompressor: zstandard.ZstdDecompressor,
    get_size_limit: Callable[[bytes], int],
) -> tuple[bytes | None, int]:
    """Return the decompressed frame at ``offset`` (None for a skippable frame) and its end offset.

    A small frame can decompress to an arbitrary size. Once the output is large, ``get_size_limit`` is called with the
    bytes decompressed so far to determine the maximum allowed size.
    """
    stream.seek(offset)
    chunk = stream.read(_READ_BYTES)
    if _SKIPPABLE_MAGIC.match(chunk):
        end = offset + 8 + int.from_bytes(chunk[4:8], "little")
        if end > size:
            raise _CorruptArchiveError("frame")
        return None, end
    decoder = decompressor.decompressobj()
    parts = []
    decoded_size = 0
    size_limit = _BATCH_BYTES
    while chunk:
        try:
            parts.append(decoder.decompress(chunk))
        except zstandard.ZstdError as error:
            raise _CorruptArchiveError("frame") from error
        decoded_size += len(parts[-1])
        if decoded_size > size_limit and decoded_size > (
            size_limit := get_size_limit(b"".join(parts))
        ):
            raise _CorruptArchiveError("length")
        if decoder.eof:
            return b"".join(parts), stream.tell() - len(decoder.unused_data)
        chunk = stream.read(_READ_BYTES)
    raise _CorruptArchiveError("frame")


def _parse_record_size(start: bytes) -> int:
    """Return the total record size from the header in ``start``, or the default limit if the header is incomplete."""
    header, separator, _ = start.partition(_BLANK_LINE)
    if not separator:
        return _MAX_UNDECLARED_BYTES
    return (
        len(header)
        + int(_parse_header_fields(header.decode(errors="replace"))["content-length"])
        + 2 * len(_BLANK_LINE)
    )


def _find_next_frame(stream: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if (
            match_index := stream.read(_READ_BYTES + len(FRAME_MAGIC) - 1).find(
                FRAME_MAGIC
            )
        ) >= 0:
            return start + match_index
    return size


def _parse_record(record: bytes) -> dict:
    raw_header, _, body = record.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_header.decode(errors="replace"))
    content_length = int(headers["content-length"])
    if body[content_length:] != _BLANK_LINE:
        raise _CorruptArchiveError("length")
    http_head, payload = None, body[:content_length]
    _verify_digest(headers.get("warc-block-digest"), payload)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    # The digest covers the complete, unchunked payload, so skip it for partial or transfer-encoded records.
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    if not is_partial and b"\ntransfer-encoding:" not in (http_head or b"").lower():
        _verify_digest(headers.get("warc-payload-digest"), payload)
    return {"headers": headers, "http_head": http_head, "payload": payload}


def _parse_header_fields(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise _CorruptArchiveError("version")
    fields = {}
    for field_match in map(_HEADER_FIELD_PATTERN.fullmatch, lines):
        if not field_match:
            raise _CorruptArchiveError("header")
        name = field_match[1].lower()
        value = field_match[2].strip()
        if name in fields and name in _MANDATORY_FIELDS:
            raise _CorruptArchiveError("header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptArchiveError("header")
    return fields


def _verify_digest(expected_digest: str | None, content: bytes) -> None:
    """Verify ``content`` against a hex or Base32 digest. Skip verification if the algorithm is unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptArchiveError("digest")
