"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mask, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns, including any extra ones. Every stage handles nulls
in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from erario.llm.mixing import mix_sources
from erario.llm.pii import mask_pii
from erario.llm.quality import drop_rejected
from erario.llm.sentence_pieces import encode_documents, read_model
from erario.llm.simhash import drop_near_duplicates
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import read_input_unvalidated
from erario.sources.snapshots import write_once
from erario.sources.tables import read_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, have null text or come from a rejected host."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No documents are dropped."""
    return mask_pii(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources by temperature-scaled weights, downsampling the largest ones.

    When the result is written, reading the files in name order reproduces the mixing order.
    """
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token IDs and three alternative segmentations, checked by decoding."""
    encoded_df = encode_documents(docs, read_model(), n_best=4)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet under `root` (a scratch directory by default) and read
    back by the next stage. Rerunning with the same `root` resumes after the last completed stage.
    """
    output_root = resolve_output_root(spark, root)
    docs = read_input_unvalidated(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if (output_root / stage_name).exists():
            docs = read_parquet(output_root / stage_name)
        else:
            docs = write_once(stage_fn(spark, docs, sf_dir), output_root, stage_name)
    return docs
