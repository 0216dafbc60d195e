"""Tests for ZIP archive extraction. All test data, including corrupt data, is synthetic."""

import io
import zipfile

from erario.sources import archives


def test_archive_larger_than_one_gib_is_fully_extracted():
    lines = (b"x" * 1023 + b"\n") * 1024
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open("large.csv", "w") as member:
            for _ in range(1025):
                member.write(lines)
        archive.writestr("small.csv", "year\n2022\n")
    row_counts = {1: 0, 2: 0}
    for member, *_, content, error in archives._iter_members(buffer.getvalue(), ".csv"):
        assert error is None and len(content) < 2 << 20
        row_counts[member] += content.count(b"\n") - 1
    assert row_counts == {1: 1025 * 1024 - 1, 2: 1}


def test_archive_with_corrupt_member_yields_no_chunks_from_earlier_members():
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.writestr("a.csv", "year\n2021\n")
        archive.writestr("b.csv", "year\n2022\n")
    [(*chunk_fields, error)] = archives._iter_members(
        buffer.getvalue().replace(b"2022", b"2023"), ".csv"
    )
    assert not any(chunk_fields) and "CRC" in error


def test_oversized_line_is_rejected_without_dropping_other_lines(monkeypatch):
    monkeypatch.setattr(archives, "_PIECE_BYTES", 4)
    monkeypatch.setattr(archives, "_MAX_LINE_BYTES", 10)
    stream = io.BytesIO(b"year\n1\n" + b"x" * 40 + b"\n3")
    assert list(archives._iter_chunks(stream, "utf-8")) == [
        (0, b"year\n1\n", None),
        (2, None, "a line of more than 10 bytes"),
        (2, b"year\n3", None),
    ]
