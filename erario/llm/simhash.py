"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

When split into r + 1 bands, fingerprints within Hamming distance r match on at least one band and
therefore share a bucket. Oversized buckets are recursively split on their remaining bits, which by
the same argument loses no matches. Comparisons within a bucket are bit-sliced and use only distinct
fingerprints, so a large group of exact duplicates costs no more than a single document.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from erario.llm.bit_slices import link_buckets, pack_bits, unpack_bits
from erario.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    with_document_key,
    unnest_rows,
    to_utf8,
)
from erario.operators.components import connected_components
from erario.operators.staging import (
    prepare_lookup_with_metrics,
    salted_lookup_join,
    stage,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 8192

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return one row per document with its `doc_id`, `fingerprint` and group's `component_id`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    `component_id` is the smallest id in the group, and is null only if all its ids are null. Null
    and blank texts have fingerprint 0 and are matched like any other. `bucket_limit` caps the
    number of fingerprints a task compares at once and does not affect the result.
    """
    grouped_df = _group_near_duplicates(docs, shingle_words, max_distance, bucket_limit)
    component_id = coalesce("first", "doc_id").alias("component_id")
    return _with_group_first(grouped_df, col("doc_id")).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group in `near_duplicate_groups`.

    The lookup table holds only the keys of the rows to drop, so no text is shuffled as long as it
    fits within the broadcast threshold. Otherwise, the texts are shuffled once by document key.
    """
    grouped_df = _group_near_duplicates(docs, shingle_words, max_distance, bucket_limit)
    doc_key = struct(*DOCUMENT_KEY_COLUMNS)
    duplicate_keys_df, metrics = prepare_lookup_with_metrics(
        _with_group_first(grouped_df, doc_key)
        .filter(col("first").isNotNull())
        .groupBy(*DOCUMENT_KEY_COLUMNS, (doc_key == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
        .drop("count"),
        repeated_firsts=count_if("is_first"),
    )
    keyed_df = with_document_key(docs)
    deduplicated_df = keyed_df.join(
        duplicate_keys_df, DOCUMENT_KEY_COLUMNS, "left_anti"
    )
    if metrics["repeated_firsts"]:
        tied_df = keyed_df.join(
            duplicate_keys_df.filter("is_first"), DOCUMENT_KEY_COLUMNS, "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            tied_df.dropDuplicates(DOCUMENT_KEY_COLUMNS)
        )
    return unnest_rows(deduplicated_df)


def _with_group_first(grouped_df: DataFrame, sort_key: Column) -> DataFrame:
    """Add `first`, the minimum `sort_key` in each row's group, or null for single-row groups."""
    group_stats_df = grouped_df.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    return salted_lookup_join(
        grouped_df,
        group_stats_df.filter("n > 1").drop("n"),
        ["group"],
        DOCUMENT_KEY_COLUMNS,
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each document's key, id, fingerprint and `group` (its group's minimum fingerprint)."""
    fingerprint = simhash(to_utf8(), shingle_words).alias("fingerprint")
    fingerprints_df = stage(
        with_document_key(docs).select(*DOCUMENT_KEY_COLUMNS, "row.doc_id", fingerprint)
    )
    edges_df = build_fingerprint_edges(
        fingerprints_df.select("fingerprint"), max_distance, bucket_limit
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "group")
    grouped_df = salted_lookup_join(
        fingerprints_df, components_df, ["fingerprint"], DOCUMENT_KEY_COLUMNS
    )
    return grouped_df.withColumn("group", coalesce("group", "fingerprint"))


def simhash(utf8: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by a strict per-bit majority vote over XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle is counted. Text shorter than `shingle_words` words forms a single shingle, and text
    with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [_majority_bits(text.as_py(), shingle_words) for text in texts]
        return pa.array(pack_bits(np.array(bits, bool)).view(np.int64))

    return compute_fingerprints(utf8)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Build `fingerprint` edges with the same connected components as the near-duplicate graph.

    Each bucket emits at most one edge per fingerprint, regardless of its number of neighbours.
    """
    if max_distance < 0 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_limit"
        )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            values = members.flatten().to_numpy()
            bucket_sizes = members.value_lengths().to_numpy()
            roots = values[
                link_buckets(values.view(np.uint64), bucket_sizes, max_distance)
            ]
            is_non_root = roots != values
            yield pa.record_batch(
                {"fingerprint": values[is_non_root], "near": roots[is_non_root]}
            )

    return (
        _build_bounded_buckets(
            stage(fingerprints_df.distinct()), max_distance + 1, bucket_limit
        )
        .groupBy("mask", "key")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
        .mapInArrow(find_bucket_edges, "fingerprint long, near long")
    )


def _build_bounded_buckets(
    distinct_df: DataFrame, num_bands: int, limit: int
) -> DataFrame:
    """Assign each `fingerprint` to several buckets of at most `limit` rows, keyed by masked bits."""
    bucket_keys = ["mask", "key"]
    pending_df, masks, bucket_dfs = (
        distinct_df.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = {mask: _refine_mask(mask, num_bands) for mask in masks}
        members_df = pending_df.select(
            "fingerprint", explode(_map_lookup(refined_masks, "mask")).alias("mask")
        )
        if bucket_dfs:
            members_df = stage(members_df.distinct())
        members_df = members_df.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = (
            members_df.groupBy(*bucket_keys).count().filter(col("count") > limit)
        )
        oversized_lookup_df, metrics = prepare_lookup_with_metrics(
            oversized_df, masks=collect_set("mask")
        )
        masks = metrics["masks"]
        bucket_dfs.append(
            members_df.join(oversized_lookup_df, bucket_keys, "left_anti")
            if masks
            else members_df
        )
        pending_df = members_df.join(oversized_lookup_df, bucket_keys, "left_semi")
    return reduce(DataFrame.unionByName, bucket_dfs)


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits into bands and return one extended mask per band."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    unset_bits = [bit for bit in bits if not mask & bit]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _map_lookup(mapping: dict[int, list[int]], column: str) -> Column:
    entries = (
        f"{key}L, array({'L, '.join(map(str, values))}L)"
        for key, values in mapping.items()
    )
    return expr(f"map({', '.join(entries)})")[col(column)]
