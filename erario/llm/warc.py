"""Write, read and deduplicate web archives (WARC files).

Deduplication shuffles only record headers, keyed by payload digest. Each archive is then rewritten
as a stream by one task, so payloads are never shuffled. Archives are written to a hidden staging
directory and moved to the output folder once Spark commits the task, so readers never see output
from failed or speculative attempts. Folders must be on a file system that PyArrow can access.
"""

import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    when,
)

from erario.llm.arrays import map_records
from erario.llm.rows import MISSING_ID, to_utf8
from erario.llm.warc_format import (
    REVISIT_PROFILE,
    WarcRecord,
    compute_digest,
    parse_records,
    target_uri,
)
from erario.operators.staging import salted_lookup_join, stage
from erario.session import get_shuffle_partitions
from erario.sources.folders import Location

# Smaller payloads are not deduplicated, as a revisit's extra fields would take up more space.
MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1_000_000_000

_STAGING_DIR = "_drafts"
_HEADERS_SCHEMA = (
    "file string, position long, record_type string, record_id string, page_id long, url string, "
    "date string, digest string, payload_bytes long, payload_sha256 string"
)


def write_archives(
    pages_df: DataFrame,
    folder: Location,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write a response record for each row of `page_id`, `url` and `html` to a new folder.

    Returns the record headers in the same format as `read_archives`. Null html becomes an empty
    payload, a null url becomes `about:blank`, and a null id is omitted. Duplicate rows produce
    separate records. Other columns are ignored, and empty input produces an empty folder.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    output_uri = _create_output_folder(folder)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        responses = (_build_response_record(*row, date) for row in rows)
        for first_response in responses:
            records = chain([_build_warcinfo_record(date), first_response], responses)
            yield from _write_staged_archive(output_uri, records, max_file_bytes)

    page_columns = (
        col("page_id").cast("long"),
        col("url").cast("string"),
        to_utf8("html"),
    )
    return _commit_staged_archives(
        map_records(pages_df.select(*page_columns), write_partition, _HEADERS_SCHEMA)
    )


def read_archives(folder: Location, with_payloads: bool = False) -> DataFrame:
    """Read each `.warc` and `.warc.gz` file in the folder as a stream, one row per record.

    Each row has the record's `file`, its `position` in that file, its main fields, and its declared
    payload `digest`, falling back to SHA-256. Responses also have a computed `payload_bytes` and
    `payload_sha256`, plus the `payload` if requested. A corrupt file raises `WarcError`.
    """

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for (file,) in files:
            for position, record in enumerate(_read_records(file)):
                *header, payload = _record_to_row(file, position, record)
                yield (*header, payload) if with_payloads else header

    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    schema = f"{_HEADERS_SCHEMA}, payload binary" if with_payloads else _HEADERS_SCHEMA
    return map_records(reader.load(folder.path).select("path"), read_partition, schema)


def resolve_revisits(headers_df: DataFrame) -> DataFrame:
    """Return responses and revisits, giving each revisit its original's payload size and SHA-256.

    `refers_to` is the original's page id and `refers_to_record` its record id. The original is the
    response with the same digest and the smallest page id; if there is none, these stay null.
    """
    is_revisit = col("record_type") == "revisit"
    joined_df = _with_originals(stage(headers_df))
    resolved_columns = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in ("payload_bytes", "payload_sha256")
    }
    resolved_columns["refers_to"] = when(is_revisit, col("original.page_id"))
    resolved_columns["refers_to_record"] = when(is_revisit, col("original.record_id"))
    return joined_df.withColumns(resolved_columns).drop("original")


def deduplicate_archives(
    headers_df: DataFrame, folder: Location, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Copy the archives listed in `headers_df` to a new folder, deduplicating their payloads.

    Among responses with identical payloads of at least `min_bytes`, the one with the smallest page
    id is kept and the rest become revisits of it. Null ids sort last, and exactly one record is
    kept on a tie. Existing revisits are updated to refer to it too. Every record gets a new header
    and id, and references between records are updated to match. Returns the new headers.
    """
    headers_df = stage(headers_df)
    output_uri = _create_output_folder(folder)
    run_id = uuid.uuid4()
    original = col("original")
    is_not_original = (col("file") != original["file"]) | (
        col("position") != original["position"]
    )
    is_duplicate = is_not_original & (
        col("payload_sha256") == original["payload_sha256"]
    )
    is_resolved_revisit = (col("record_type") == "revisit") & original.isNotNull()
    original_ref = array("original.record_id", "original.url", "original.date")
    revisits_df = (
        _with_originals(headers_df)
        .filter(
            is_resolved_revisit | is_duplicate & (col("payload_bytes") >= min_bytes)
        )
        .groupBy("file")
        .agg(
            map_from_entries(collect_list(struct("position", original_ref))).alias(
                "revisits"
            )
        )
    )

    def rewrite_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for file, entries in files:
            originals = dict(entries or [])
            records = enumerate(_read_records(file))
            rewritten = (
                _rewrite_record(record, run_id, originals.get(pos))
                for pos, record in records
            )
            yield from _write_staged_archive(output_uri, rewritten)

    files_df = headers_df.select("file").distinct().join(revisits_df, "file", "left")
    files_df = files_df.repartitionByRange(get_shuffle_partitions(folder.spark), "file")
    return _commit_staged_archives(
        map_records(files_df, rewrite_partition, _HEADERS_SCHEMA)
    )


def _with_originals(headers_df: DataFrame) -> DataFrame:
    """Join responses and revisits to the first response with the same digest, as `original`."""
    captures_df = headers_df.filter(col("record_type").isin("response", "revisit"))
    original_columns = (
        "page_id",
        "url",
        "date",
        "record_id",
        "payload_bytes",
        "payload_sha256",
    )
    sort_key = coalesce("page_id", lit(MISSING_ID)).alias("order")
    originals_df = (
        captures_df.groupBy("digest")
        .agg(
            count("*").alias("captures"),
            F.min(
                when(
                    col("record_type") == "response",
                    struct(sort_key, *original_columns, "file", "position"),
                )
            ).alias("original"),
        )
        .filter(col("captures") > 1)
        .drop("captures")
    )
    return salted_lookup_join(
        captures_df, originals_df, ["digest"], ["file", "position"]
    )


def _build_response_record(
    page_id: int | None, url: str | None, payload: bytes, date: str
) -> WarcRecord:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["WARC-Page-ID"] = str(page_id)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return WarcRecord(fields, http_header.encode() + payload)


def _build_warcinfo_record(date: str) -> WarcRecord:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(fields, b"software: erario\r\nformat: WARC File Format 1.1\r\n")


def _rewrite_record(
    record: WarcRecord, run_id: uuid.UUID, original: list[str] | None
) -> WarcRecord:
    """Return the record with new ids, as a revisit if `original` (record id, url, date) is given.

    New ids derive deterministically from old ones, so tasks can reference each other's records.
    """
    fields, block = dict(record.fields), record.block
    id_fields = ["WARC-Record-ID", "WARC-Concurrent-To", "WARC-Warcinfo-ID"]
    if original:
        ref_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= {
            name: value
            for name, value in zip(ref_fields, original, strict=True)
            if value
        }
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
        block, payload = record.http_parts()
        fields.setdefault("WARC-Payload-Digest", compute_digest(payload))
    # A revisit with no original here refers to an external archive, so preserve its reference.
    if original or fields.get("WARC-Type") != "revisit":
        id_fields.append("WARC-Refers-To")
    fields |= {
        name: f"<{uuid.uuid5(run_id, fields[name]).urn}>"
        for name in id_fields
        if name in fields
    }
    return WarcRecord(fields, block)


def _record_to_row(file: str, position: int, record: WarcRecord) -> tuple:
    """Convert a record to a tuple of the `_HEADERS_SCHEMA` columns followed by the payload."""
    get_field = record.fields.get
    digest = get_field("WARC-Payload-Digest")
    size = None
    sha256 = None
    payload = None
    if get_field("WARC-Type") == "response":
        payload = record.http_parts()[1]
        size = len(payload)
        sha256 = hashlib.sha256(payload).hexdigest()
        digest = digest or f"sha256:{sha256}"
    page_id = int(get_field("WARC-Page-ID")) if get_field("WARC-Page-ID") else None
    record_info = (get_field("WARC-Type"), get_field("WARC-Record-ID"), page_id)
    capture_info = (get_field("WARC-Target-URI"), get_field("WARC-Date"), digest)
    return file, position, *record_info, *capture_info, size, sha256, payload


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _read_records(file: str) -> Iterator[WarcRecord]:
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(path, compression="detect") as stream:
        yield from parse_records(io.BufferedReader(stream, 1 << 20))


def _create_output_folder(folder: Location) -> str:
    if folder.exists():
        raise FileExistsError(folder.path)
    filesystem, path = _resolve_filesystem(folder.uri())
    filesystem.create_dir(f"{path}/{_STAGING_DIR}")
    return folder.uri()


def _staging_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path), _STAGING_DIR, posixpath.basename(path)
    )


def _write_staged_archive(
    folder: str, records: Iterable[WarcRecord], max_bytes: int | None = None
) -> Iterator[tuple]:
    """Write records to a new staged archive until it reaches `max_bytes`, yielding the headers."""
    filename = f"{uuid.uuid4().hex}.warc.gz"
    filesystem, path = _resolve_filesystem(f"{folder}/{filename}")
    with filesystem.open_output_stream(
        _staging_path(path), None, buffer_size=1 << 20
    ) as stream:
        for position, record in enumerate(records):
            if record.fields.get("WARC-Type") == "warcinfo":
                record.fields["WARC-Filename"] = filename
            stream.write(record.gzip_member())
            yield _record_to_row(f"{folder}/{filename}", position, record)[:-1]
            if position and max_bytes and stream.tell() >= max_bytes:
                break


def _commit_staged_archives(written_df: DataFrame) -> DataFrame:
    """Run the write tasks, then move the staged files of committed tasks to the output folder."""

    def move_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for (file,) in files:
            filesystem, path = _resolve_filesystem(file)
            if not filesystem.get_file_info(path).is_file:
                filesystem.move(_staging_path(path), path)
            yield (file,)

    headers_df = stage(written_df)
    map_records(headers_df.select("file").distinct(), move_files, "file string").count()
    return headers_df
