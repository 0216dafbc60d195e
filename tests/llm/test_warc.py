"""Tests for WARC round trips, revisit records and third-party archives, using synthetic pages."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from erario.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from erario.llm.warc_format import (
    REVISIT_PROFILE,
    WarcError,
    compute_digest,
    parse_records,
)
from erario.operators.staging import BROADCAST_LIMIT_SETTING
from erario.session import session_setting
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 5


def read_warc_records(folder) -> list:
    compressed = b"".join(
        file.read_bytes() for file in Path(folder.path).glob("*.warc.gz")
    )
    return list(parse_records(io.BytesIO(gzip.decompress(compressed))))


def test_pages_round_trip_across_multiple_files(spark, folder):
    rows = [
        (1, "https://example.org/a b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
        (2, None, None),
        (None, "https://example.org/ñ", "x" * 3_000_000),
    ]
    output_dir = folder / "with space 100%"
    written_df = write_archives(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(1), output_dir, max_file_bytes=1
    )
    loaded_df = read_archives(output_dir, with_payloads=True)
    assert collect_sorted_rows(loaded_df.drop("payload")) == collect_sorted_rows(
        written_df
    )
    assert len(list(Path(output_dir.path).glob("*.warc.gz"))) == 3
    assert collect_sorted_rows(
        loaded_df.filter("record_type = 'response'"), "page_id", "url", "payload"
    ) == [
        (None, "https://example.org/%C3%B1", b"x" * 3_000_000),
        (
            1,
            "https://example.org/a%20b%0D%0AWARC-Type:%20x",
            WARC_LIKE_PAYLOAD.encode(),
        ),
        (2, "about:blank", b""),
    ]
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGES_SCHEMA, rows), output_dir)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_duplicate_payloads_become_revisits_of_first_page(
    spark, folder, broadcast_limit
):
    expected = [
        *[
            (page_id, WARC_LIKE_PAYLOAD, "revisit", 10)
            for page_id in (None, *range(10, 40))
        ],
        (10, WARC_LIKE_PAYLOAD, "response", None),
        *[(-1, "é" * 50, "response", None), (2, "é" * 50, "revisit", -1)],
        *[(3, "x" * 99, "response", None), (4, "x" * 99, "response", None)],
        *[
            (5, "", "response", None),
            (6, "", "response", None),
            (7, "y" * 500, "response", None),
        ],
    ]
    rows = [
        (page_id, f"http://{page_id}.example", html) for page_id, html, *_ in expected
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows)
    with session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        deduplicate_archives(write_archives(pages_df, folder / "raw"), folder / "once")
        resolved_df = resolve_revisits(read_archives(folder / "once"))
    columns = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_sha256")
    actual = collect_sorted_rows(resolved_df, *columns)
    assert len(actual) == len(expected) and set(actual) == {
        (
            page_id,
            record_type,
            refers_to,
            len(html.encode()),
            hashlib.sha256(html.encode()).hexdigest(),
        )
        for page_id, html, record_type, refers_to in expected
    }

    raw_record_ids = {
        record.fields["WARC-Record-ID"] for record in read_warc_records(folder / "raw")
    }
    deduped_records = {
        record.fields["WARC-Record-ID"]: record
        for record in read_warc_records(folder / "once")
    }
    assert len(deduped_records) == len(raw_record_ids) and raw_record_ids.isdisjoint(
        deduped_records
    )
    for fields, block in deduped_records.values():
        assert fields["WARC-Block-Digest"] == compute_digest(block)
        if fields["WARC-Type"] == "revisit":
            original = deduped_records[fields["WARC-Refers-To"]]
            assert fields["WARC-Payload-Digest"] == compute_digest(
                original.http_parts()[1]
            )
            assert (
                fields["WARC-Refers-To-Target-URI"]
                == original.fields["WARC-Target-URI"]
            )
            assert (
                fields["WARC-Profile"] == REVISIT_PROFILE
                and block == original.http_parts()[0]
            )


def test_deduplication_preserves_third_party_records_and_references(spark, folder):
    def build_record(
        record_type: str, record_id: str, block: str, extra_fields: str = ""
    ) -> str:
        fields = f"warc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{extra_fields}"
        return (
            f"WARC/1.0\r\n{fields}content-length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        )

    source_dir = Path(folder.path, "crawl")
    (source_dir / "_drafts").mkdir(parents=True)
    (source_dir / "_drafts" / "failed attempt.warc").write_text("half a rec")
    (source_dir / "plain.warc").write_text(
        build_record("response", "a", "z" * 200)
        + build_record("response", "b", "z" * 200)
        + build_record("request", "c", "GET", "WARC-Concurrent-To:\r\n <b>\r\n")
        + build_record(
            "revisit",
            "d",
            "",
            "WARC-Refers-To: <far>\r\nWARC-Payload-Digest: sha1:X\r\n",
        )
    )
    deduplicate_archives(read_archives(folder / "crawl"), folder / "once")
    first, second, request, unresolved_revisit = (
        record.fields for record in read_warc_records(folder / "once")
    )
    assert (second["WARC-Type"], second["WARC-Refers-To"]) == (
        "revisit",
        first["WARC-Record-ID"],
    )
    assert request["WARC-Concurrent-To"] == second["WARC-Record-ID"]
    assert unresolved_revisit["WARC-Refers-To"] == "<far>"


@pytest.mark.parametrize(
    "data", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_malformed_files_raise_warc_error(data):
    with pytest.raises(WarcError):
        list(parse_records(io.BytesIO(data)))
