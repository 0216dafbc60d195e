"""Tests for the reports and the pipeline, using fixture tables plus edge-case rows."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from erario.llm import queries
from erario.llm.__main__ import main
from erario.llm.sentence_pieces import decode_ids, read_model
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import data_dir, read_fixture_table, collect_sorted_rows, write_table


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    fixture_table = read_fixture_table("sf0.001", "documents")
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_table(corpus_dir, "documents", fixture_table, "given")
    write_table(
        corpus_dir,
        "documents",
        pa.Table.from_pylist(edge_case_rows, fixture_table.schema),
        "odd",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str | None]:
    table = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_scan, brute_force.secrets, ["assign", "access", "hex"]),
        (queries.pii_scan, brute_force.personal_data, ["email", "ip", "card", "phone"]),
    ],
)
def test_span_reports(spark, corpus, texts, query, find, kinds):
    def summarise_spans(spans: list) -> tuple:
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return *counts, sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        )

    expected = [
        (doc_id, *summarise_spans(find(text))) for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(query(spark, corpus).drop("spans")) == expected


def test_suffix_array_report(spark, corpus, texts):
    expected = []
    duplicate_spans = brute_force.find_duplicate_byte_spans(list(texts.values()), 400)
    for (doc_id, text), spans in zip(texts.items(), duplicate_spans, strict=True):
        text_bytes = (text or "").encode()
        kept_bytes = bytes(brute_force.remove_spans(text_bytes, spans))
        expected.append(
            (
                doc_id,
                len(text_bytes),
                len(text_bytes) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, corpus)) == expected


def test_substring_report(spark, corpus, texts):
    expected = []
    duplicate_spans = brute_force.find_duplicate_passage_spans(list(texts.items()), 50)
    for (doc_id, text), spans in zip(texts.items(), duplicate_spans, strict=True):
        words = brute_force.split_words(text)
        kept_words = brute_force.remove_spans(words, spans)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(kept_words),
                sha256(" ".join(kept_words)),
            )
        )
    assert collect_sorted_rows(queries.substring_dedup(spark, corpus)) == expected


def test_simhash_report(spark, corpus, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = []
    for group in brute_force.find_near_duplicate_groups(list(fingerprints.values()), 3):
        member_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, corpus)) == sorted(
        expected
    )


def test_quality_report(spark, corpus, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, corpus).collect()
    }
    for doc_id, text in texts.items():
        signals = brute_force.compute_text_signals(text)
        failed = signals[0] < 20 or 100 * signals[-1] > 30 * signals[0]
        assert rows_by_id[doc_id][1:7] == (*signals, failed) and not (
            failed and rows_by_id[doc_id].kept
        )
    for label in read_fixture_table("sf0.001", "labels").to_pylist():
        row = rows_by_id[label["doc_id"]]
        assert row.kept or row.base_failed or not label["quality"]


def test_warc_report(spark):
    pages = read_fixture_table("sf0.001", "pages").sort_by("page_id").to_pylist()
    assert collect_sorted_rows(queries.warc_revisits(spark, data_dir("sf0.001"))) == [
        (
            page["page_id"],
            len(page["html"].encode()),
            sha256(page["html"]),
            "response",
            None,
        )
        for page in pages
    ]


def test_neighbour_report_meets_recall_target(spark):
    table = read_fixture_table("sf0.1", "embeddings")
    ids = table["vec_id"].to_numpy()
    points = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, point in zip(
            ids[ids % 20 == 0], points[ids % 20 == 0], strict=True
        )
        for neighbour_id in ids[
            np.argsort(np.where(ids == query_id, np.inf, -points @ point))[:20]
        ]
    }
    actual = collect_sorted_rows(
        queries.embedding_neighbours(spark, data_dir("sf0.1")), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_pipeline_applies_each_stage_and_resumes_on_rerun(spark, corpus, texts, folder):
    encoded_df = corpus_pipeline.run_pipeline(spark, corpus, folder.path)
    stage_tables = [
        pq.read_table(Path(folder.path, name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    columns = read_fixture_table("sf0.001", "documents").column_names
    assert all(table.column_names == columns for table in stage_tables)
    filtered, deduplicated, masked, mixed = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()}
        for table in stage_tables
    )
    assert texts.items() > filtered.items() > deduplicated.items()
    fingerprints = list(map(brute_force.simhash, filtered.values()))
    assert len(deduplicated) == len(
        brute_force.find_near_duplicate_groups(fingerprints, 3)
    )
    assert masked.keys() == deduplicated.keys() and masked != deduplicated
    assert not any(map(brute_force.personal_data, masked.values()))
    assert masked.items() >= mixed.items() and len(mixed) > 0.8 * len(masked)
    assert (
        dict(encoded_df.select("doc_id", decode_ids("ids", read_model())).collect())
        == mixed
    )

    first_run_files = set(Path(folder.path).rglob("*.parquet"))
    assert corpus_pipeline.run_pipeline(spark, corpus, folder.path).count() == len(
        mixed
    )
    assert set(Path(folder.path).rglob("*.parquet")) == first_run_files


def test_pipeline_and_warc_report_handle_empty_tables(spark, tmp_path):
    for table_name in ("documents", "pages"):
        write_table(
            tmp_path, table_name, read_fixture_table("sf0.001", table_name).slice(0, 0)
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
    assert queries.warc_revisits(spark, str(tmp_path)).collect() == []


def test_cli_writes_report(spark, corpus, texts, folder):
    main(["pii_scan", "--input", corpus, "--output", folder.path])
    assert pq.read_table(folder.path).num_rows == len(texts)
