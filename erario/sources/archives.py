"""Extract downloaded ZIP archives on the executors that read them."""

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Chunk size for reading archive members. Each chunk is extended to the next line boundary.
_PIECE_BYTES = 1 << 20

# Rows must be under 2 GiB and Latin-1 can double in size as UTF-8, so longer lines may not fit.
_MAX_LINE_BYTES = 1 << 30

_MEMBER_FIELDS = {
    "member": pa.int32(),
    "line_offset": pa.int64(),
    "content": pa.binary(),
    "fault": pa.string(),
}

# Exceptions `zipfile` raises for corrupt or encrypted archives and unsupported compression methods.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_members(archives_df: DataFrame, content: str, suffix: str) -> DataFrame:
    """Extract the text members whose lowercased name ends in `suffix`, as one row per chunk.

    Each chunk's `content` holds the member's header and a block of data lines, in UTF-8. Adds
    `member`, the 1-based index in the archive, and `line_offset`, which maps line numbers in the
    chunk to those in the member. A member that is not entirely valid UTF-8 is decoded as Latin-1.

    If any matching member is unreadable, the archive yields a single error row with null content
    and a `fault`. An oversized line also yields an error row, with the number of preceding lines
    as its offset.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, data in enumerate(batch[content]):
                for values in _iter_members(data.as_py(), suffix):
                    row = batch.drop_columns([content]).slice(row_index, 1)
                    for (name, dtype), value in zip(
                        _MEMBER_FIELDS.items(), values, strict=True
                    ):
                        row = row.append_column(name, pa.array([value], dtype))
                    yield row

    member_schema = StructType.fromDDL(
        "member int, line_offset bigint, content binary, fault string"
    )
    output_schema = StructType([*archives_df.drop(content).schema, *member_schema])
    return archives_df.mapInArrow(unpack_batches, output_schema).withColumnRenamed(
        "content", content
    )


def _iter_members(data: bytes, suffix: str) -> Iterator[tuple]:
    """Yield chunks of matching members, validating all first so a corrupt archive yields no data."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        entries = enumerate(archive.infolist(), start=1)
        matching_entries = {
            index: entry
            for index, entry in entries
            if entry.filename.lower().endswith(suffix)
        }
        encodings = {
            index: _detect_encoding(archive, entry)
            for index, entry in matching_entries.items()
        }
    except _ARCHIVE_ERRORS as error:
        yield None, None, None, repr(error)
        return
    with archive:
        for index, entry in matching_entries.items():
            with io.BufferedReader(archive.open(entry)) as stream:
                yield from (
                    (index, *chunk) for chunk in _iter_chunks(stream, encodings[index])
                )


def _detect_encoding(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> str:
    """Detect whether a member is UTF-8 or Latin-1. Reading to EOF also verifies its checksum."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(entry) as stream:
        try:
            while chunk := stream.read(_PIECE_BYTES):
                decoder.decode(chunk)
            decoder.decode(b"", final=True)
            return "utf-8"
        except UnicodeDecodeError:
            while stream.read(_PIECE_BYTES):
                pass
            return "latin-1"


def _iter_chunks(stream: IO[bytes], encoding: str) -> Iterator[tuple]:
    """Yield `(line_offset, content, fault)` per chunk. An empty member still yields one chunk."""
    error_message = f"a line of more than {_MAX_LINE_BYTES} bytes"
    header = _read_rest_of_line(stream)
    line_offset = 0
    if header is None:
        yield line_offset, None, error_message
        return
    chunk = stream.read(_PIECE_BYTES)
    while True:
        remainder = _read_rest_of_line(stream)
        chunk = (
            chunk[: chunk.rfind(b"\n") + 1] if remainder is None else chunk + remainder
        )
        yield line_offset, (header + chunk).decode(encoding).encode(), None
        line_offset += chunk.count(b"\n")
        if remainder is None:
            line_offset += 1
            yield line_offset, None, error_message
        if not (chunk := stream.read(_PIECE_BYTES)):
            return


def _read_rest_of_line(stream: IO[bytes]) -> bytes | None:
    """Read through the next newline. Return the bytes, or None if they exceed `_MAX_LINE_BYTES`."""
    remainder = stream.readline(_MAX_LINE_BYTES + 1)
    if len(remainder) <= _MAX_LINE_BYTES:
        return remainder
    while remainder and not remainder.endswith(b"\n"):
        remainder = stream.readline(_PIECE_BYTES)
    return None
