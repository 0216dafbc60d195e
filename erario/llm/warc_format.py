"""Serialize and parse records in the WARC 1.1 web archive format (ISO 28500)."""

import hashlib
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The standard profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_UPPER_CASE_WORDS = {"Warc", "Id", "Uri", "Ip"}


class WarcError(ValueError):
    """Raised when a file is truncated or is not a web archive."""


class WarcRecord(NamedTuple):
    """A WARC record, made up of header `fields` and a content `block`."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Return the HTTP header (with blank line) and payload. Non-HTTP blocks are all payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        header, blank_line, payload = self.block.partition(_BLANK_LINE)
        return header + blank_line, payload

    def gzip_member(self) -> bytes:
        """Serialize the record as a standalone gzip member, adding its length and block digest."""
        computed_fields = {
            "WARC-Block-Digest": compute_digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = (
            f"{name}: {value}"
            for name, value in (self.fields | computed_fields).items()
        )
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        compressor = zlib.compressobj(level=1, wbits=16 + zlib.MAX_WBITS)
        return (
            compressor.compress(header + _BLANK_LINE + self.block + _BLANK_LINE)
            + compressor.flush()
        )


def compute_digest(data: bytes) -> str:
    """Return the SHA-256 of `data` in the `algorithm:value` format of WARC digest fields."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header line, or return `about:blank` if it is missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, normalizing the case of field names."""
    name_cache: dict[bytes, str] = {}
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"expected a record, but found {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            if line[:1] in b" \t" and name:
                fields[name] = (
                    f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip()
                )
                continue
            raw_name, _, value = line.partition(b":")
            name = name_cache.get(raw_name) or name_cache.setdefault(
                raw_name, _normalize_field_name(raw_name)
            )
            fields[name] = value.strip().decode(errors="replace")
        length = fields.get("Content-Length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise WarcError(f"the record {fields.get('WARC-Record-ID')} is cut short")
        yield WarcRecord(fields, block)


def _normalize_field_name(name: bytes) -> str:
    words = name.decode(errors="replace").strip().title().split("-")
    return "-".join(
        word.upper() if word in _UPPER_CASE_WORDS else word for word in words
    )
