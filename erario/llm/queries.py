"""Report queries that run each operator on a full input table with its production settings.

The reports contain counts, offsets and digests instead of text, so they can be shared without the
corpus and compared between runs. The input directory contains the Parquet tables `documents`,
`pages` and `embeddings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from erario.llm.mixing import schedule_sources
from erario.llm.neighbours import find_nearest_neighbours
from erario.llm.pii import BASE_KINDS, find_pii
from erario.llm.quality import judge_documents, split_words
from erario.llm.secret_scan import BASE_RULES, find_secrets
from erario.llm.sentence_pieces import encode_documents, read_model
from erario.llm.simhash import near_duplicate_groups
from erario.llm.substring_dedup import remove_repeated_passages
from erario.llm.suffix_dedup import remove_repeated_bytes
from erario.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import read_input_unvalidated


def _read_documents(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    return read_input_unvalidated(spark, input_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _build_span_report(
    scanned_docs: DataFrame, spans_column: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's base kind counts, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return concat_ws(",", entries)

    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans_column).alias("spans"),
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and locate the passwords, keys and tokens in each document."""
    scanned_docs = find_secrets(_read_documents(spark, input_dir))
    return _build_span_report(
        scanned_docs, "secrets", [rule.kind for rule in BASE_RULES]
    )


def pii_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and locate the email addresses, card numbers and other PII in each document."""
    scanned_docs = find_pii(_read_documents(spark, input_dir))
    return _build_span_report(scanned_docs, "pii", [kind.name for kind in BASE_KINDS])


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the document and host rules."""
    return judge_documents(_read_documents(spark, input_dir, "source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "rule_failed",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
    )


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, input_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a position in a data mixture that downweights the largest sources."""
    return schedule_sources(_read_documents(spark, input_dir, "source").drop("text"))


def sentencepiece_nbest(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute each document's 4-best encodings and check that its token IDs decode to its text."""
    encoded = encode_documents(
        _read_documents(spark, input_dir), read_model(model_path), n_best=4
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


def _removed_count() -> Column:
    sizes = transform("removed_spans", lambda span: span["end"] - span["start"])
    return aggregate(sizes, lit(0).cast("long"), lambda acc, size: acc + size)


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report removal statistics per document."""
    return remove_repeated_bytes(
        _read_documents(spark, input_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        _removed_count().alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep each 50-word passage only in its first document and report removals per document."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, input_dir), min_words=50
    )
    tokenized = deduplicated.withColumn("words", split_words(coalesce("text", lit(""))))
    return tokenized.select(
        "doc_id",
        (F.size("words") + _removed_count()).alias("n_words"),
        _removed_count().alias("n_removed"),
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def warc_revisits(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the pages, deduplicate the archives, and report each page as it is read back."""
    output_dir = resolve_output_root(spark, root)
    captured = write_archives(
        read_input_unvalidated(spark, input_dir, "pages"), output_dir / "captured"
    )
    deduplicate_archives(captured, output_dir / "deduplicated", min_bytes=100)
    return resolve_revisits(read_archives(output_dir / "deduplicated")).select(
        "page_id",
        "payload_bytes",
        col("payload_sha256").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is a multiple of 20."""
    vectors = read_input_unvalidated(spark, input_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )
