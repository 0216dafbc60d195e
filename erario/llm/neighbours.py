"""Approximate nearest neighbour search by inner product, with calibrated recall.

A k-means tree is fitted to a bounded sample, and every vector is assigned to a leaf. The leaves are
concatenated and split into equal-sized shards, so a skewed leaf spans multiple shards. Each query
probes its highest-priority leaves and is routed once to every shard that holds any of them. Each
task keeps one shard in memory at a time and streams the queries against it.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from erario.llm.arrays import (
    arrow_schema,
    to_record_batch,
    chunked,
    lengths_to_offsets,
    concat_ranges,
    flag_run_starts,
)
from erario.llm.kmeans_tree import KMeansTree
from erario.operators.staging import ensure_parallelism, stage
from erario.session import get_shuffle_partitions

_LOG = logging.getLogger(__name__)

_MIN_SHARD_ROWS = 1024
_CELLS_PER_BATCH = 1 << 21
_PROBE_GROWTH_FACTOR = 1.05

_PROBES_SCHEMA = (
    "shard int, is_query boolean, id long, vector array<double>, leaves array<int>"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class TreeSettings:
    """Tree shape, and size limits for the two samples collected to the driver."""

    branching: int = 8
    leaf_size: int = 64
    # Maximum vectors used to fit the tree, giving about `fit_sample` / `leaf_size` leaves.
    fit_sample: int = 50_000
    # Maximum queries searched exactly to measure recall.
    calibration_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class LeafLayout:
    """A tree, the row `offsets` of its concatenated leaves, and the number of rows per shard."""

    tree: KMeansTree
    offsets: np.ndarray
    shard_rows: int

    def visits(
        self, query: np.ndarray, num_probes: int, min_rows: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group the top `num_probes` leaves by shard, adding leaves until they cover `min_rows`."""
        ranked_leaves = self.tree.best_bins(query)
        offsets = self.offsets
        leaf_ids = np.fromiter(islice(ranked_leaves, num_probes), np.int32)
        while np.sum(offsets[leaf_ids + 1] - offsets[leaf_ids]) < min(
            min_rows, offsets[-1]
        ):
            leaf_ids = np.append(leaf_ids, np.int32(next(ranked_leaves)))
        leaf_ids = np.sort(leaf_ids[offsets[leaf_ids + 1] > offsets[leaf_ids]])
        first_shards = offsets[leaf_ids] // self.shard_rows
        shard_counts = (offsets[leaf_ids + 1] - 1) // self.shard_rows - first_shards + 1
        shards = concat_ranges(first_shards, shard_counts)
        run_starts = np.flatnonzero(flag_run_starts(shards))
        leaves_by_shard = np.split(np.repeat(leaf_ids, shard_counts), run_starts)[1:]
        return zip(shards[run_starts].tolist(), leaves_by_shard, strict=True)


@dataclass(frozen=True)
class TreeIndex:
    """The indexed vectors with their shard and leaf, and the layout used to route queries."""

    layout: LeafLayout
    members: DataFrame


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product, summed sequentially in double precision. Ties go to the smaller id, a query never
    matches its own id, and all candidates are returned if there are fewer than `k`. `recall` is the
    average fraction of true neighbours to find; `sample_recall` is the value measured during
    calibration. Rows are filtered by `select_valid_vectors`, and the result is empty if either
    input has no valid rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    index = build_index(select_valid_vectors(vectors_df), settings)
    valid_queries_df = stage(select_valid_vectors(queries_df))
    num_probes, sample_recall = calibrate_probe_count(
        index, valid_queries_df, k, recall, settings
    )
    neighbours_df = search(index, valid_queries_df, k, num_probes).drop("leaf")
    return neighbours_df.withColumn("sample_recall", lit(sample_recall))


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows with an id and a finite, non-zero vector without nulls.

    Deduplicates by id, keeping the smallest vector in sort order. Shorter vectors are treated as
    zero-padded.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_df = df.filter(col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def build_index(
    vectors_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> TreeIndex:
    """Fit the tree to a sample of the `select_valid_vectors` output, then index every vector."""
    spark = vectors_df.sparkSession
    vectors_df = stage(vectors_df)
    row_count, max_dimensions = vectors_df.agg(
        count("*"), F.max(size("vector"))
    ).first()
    sample = (
        _sample_by_id(vectors_df, row_count, settings.fit_sample, settings.seed)
        .toArrow()
        .sort_by("id")
    )
    sample_matrix = _to_padded_matrix(
        sample["vector"].combine_chunks(), max_dimensions or 1
    )
    tree = KMeansTree(
        sample_matrix, settings.branching, settings.leaf_size, settings.seed
    )

    @arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.assign(_to_padded_matrix(vectors, tree.dimensions)))

    assigned_df = stage(vectors_df.withColumn("leaf", assign_leaf("vector")))
    leaf_counts = assigned_df.groupBy("leaf").count().toArrow()
    sizes = np.zeros(tree.leaves, np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    rows_per_partition = math.ceil(row_count / get_shuffle_partitions(spark))
    shard_rows = max(
        _MIN_SHARD_ROWS, min(rows_per_partition, _CELLS_PER_BATCH // tree.dimensions)
    )
    layout = LeafLayout(tree, lengths_to_offsets(sizes), shard_rows)

    leaf_table = pa.table(
        {"leaf": range(tree.leaves), "offset": layout.offsets[:-1], "size": sizes}
    )
    position = col("offset") + pmod(xxhash64("id"), col("size"))
    members_df = assigned_df.join(
        broadcast(spark.createDataFrame(leaf_table)), "leaf"
    ).select(
        floor(position / shard_rows).cast("int").alias("shard"),
        lit(False).alias("is_query"),
        *("id", "vector"),
        array(col("leaf").cast("int")).alias("leaves"),
    )
    return TreeIndex(layout, members_df)


def calibrate_probe_count(
    index: TreeIndex,
    queries_df: DataFrame,
    k: int,
    recall: float,
    settings: TreeSettings,
) -> tuple[int, float]:
    """Increase the number of probed leaves until a query sample reaches the target `recall`.

    Returns the probe count and the recall it achieves against brute-force search.
    """
    tree = index.layout.tree
    sample_df = stage(
        _sample_by_id(
            queries_df, queries_df.count(), settings.calibration_queries, settings.seed
        )
    )
    exact_by_query = search(index, sample_df, k, tree.leaves).groupBy(
        col("query_id").alias("id")
    )
    ground_truth = sample_df.join(
        exact_by_query.agg(collect_list("leaf").alias("leaves")), "id"
    ).toArrow()
    traversals = [
        *map(
            tree.best_bins,
            _to_padded_matrix(ground_truth["vector"].combine_chunks(), tree.dimensions),
        )
    ]
    true_leaves = ground_truth["leaves"].to_pylist()
    total = sum(map(len, true_leaves))
    found = 0
    num_probes = 0
    while found < recall * total:
        extra_probes = max(1, int(num_probes * _PROBE_GROWTH_FACTOR) - num_probes)
        for traversal, leaves in zip(traversals, true_leaves, strict=True):
            found += sum(map(leaves.count, islice(traversal, extra_probes)))
        num_probes += extra_probes
    _LOG.info(
        "%d of %d leaves find %d of %d true neighbours",
        num_probes,
        tree.leaves,
        found,
        total,
    )
    return num_probes, found / total if total else 1.0


def search(
    index: TreeIndex, queries_df: DataFrame, k: int, num_probes: int
) -> DataFrame:
    """Probe `num_probes` leaves per query and return its ranked top `k` hits with their `leaf`."""
    layout = index.layout
    probe_schema = arrow_schema(_PROBES_SCHEMA)
    hit_schema = arrow_schema(_HITS_SCHEMA)
    dimensions = layout.tree.dimensions

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = zip(
                batch["id"].to_pylist(),
                _to_padded_matrix(batch["vector"], dimensions),
                strict=True,
            )
            probe_rows = (
                (shard, True, query_id, vector, leaves)
                for query_id, vector in queries
                for shard, leaves in layout.visits(vector, num_probes, k + 1)
            )
            for chunk in chunked(
                probe_rows, _CELLS_PER_BATCH, lambda row: dimensions + len(row[-1])
            ):
                yield to_record_batch(chunk, probe_schema)

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard_id, shard = None, None
        for (shard_id, is_query), group in groupby(
            _split_batches_by_key(batches), key=lambda item: item[0]
        ):
            if not is_query:
                loaded_shard_id, shard = shard_id, _Shard(
                    pa.concat_batches([b for _, b in group]), dimensions
                )
            elif shard_id == loaded_shard_id:
                for _, batch in group:
                    yield from (
                        pa.record_batch(hits, hit_schema)
                        for hits in shard.best(batch, k)
                    )

    combined_df = index.members.unionByName(
        ensure_parallelism(queries_df).mapInArrow(route_queries, _PROBES_SCHEMA)
    )
    num_partitions = get_shuffle_partitions(combined_df.sparkSession)
    partitioned_df = combined_df.repartitionById(
        num_partitions, col("shard") % num_partitions
    )
    hits_df = partitioned_df.sortWithinPartitions("shard", "is_query").mapInArrow(
        scan_shards, _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = hits_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked_df.filter(col("rank") <= k)


class _Shard:
    """The vectors of one shard, sorted by leaf."""

    def __init__(self, members: pa.RecordBatch, dimensions: int) -> None:
        leaves = members["leaves"].flatten().to_numpy()
        order = np.argsort(leaves)
        self._leaves = leaves[order]
        self._ids = members["id"].to_numpy()[order]
        self._vectors = _to_padded_matrix(members["vector"], dimensions)[order]

    def best(self, queries: pa.RecordBatch, k: int) -> Iterator[list[np.ndarray]]:
        """Yield `_HITS_SCHEMA` columns for each query's top `k` vectors in its probed leaves."""
        batch_size = max(1, _CELLS_PER_BATCH // len(self._ids))
        for offset in range(0, len(queries), batch_size):
            batch = queries.slice(offset, batch_size)
            query_ids = batch["id"].to_numpy()
            query_vectors = _to_padded_matrix(batch["vector"], self._vectors.shape[1])
            query_idx, member_idx = self._shortlist(
                query_ids, query_vectors, batch["leaves"], k
            )
            scores = np.zeros(len(query_idx))
            for query_column, member_column in zip(
                query_vectors.T, self._vectors.T, strict=True
            ):
                scores += query_column[query_idx] * member_column[member_idx]
            order = np.lexsort((self._ids[member_idx], -scores, query_idx))
            top = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            yield [
                query_ids[query_idx[top]],
                self._ids[member_idx[top]],
                scores[top],
                self._leaves[member_idx[top]],
            ]

    def _shortlist(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        query_leaves: pa.ListArray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, member) indices of top-`k` candidates, allowing for matmul rounding."""
        approx_scores = np.full((len(query_ids), len(self._ids)), -np.inf)
        leaf_ids = query_leaves.flatten().to_numpy()
        order = np.argsort(leaf_ids, kind="stable")
        query_idx = np.repeat(
            np.arange(len(query_ids)), query_leaves.value_lengths().to_numpy()
        )[order]
        run_starts = np.flatnonzero(flag_run_starts(leaf_ids[order]))
        for leaf, rows in zip(
            leaf_ids[order][run_starts],
            np.split(query_idx, run_starts)[1:],
            strict=True,
        ):
            leaf_slice = slice(*np.searchsorted(self._leaves, [leaf, leaf + 1]))
            approx_scores[rows, leaf_slice] = (
                query_vectors[rows] @ self._vectors[leaf_slice].T
            )
        approx_scores[query_ids[:, None] == self._ids] = -np.inf
        kth_idx = max(len(self._ids) - k, 0)
        kth_best = np.partition(approx_scores, kth_idx, axis=1)[:, kth_idx]
        score_bound = np.abs(query_vectors) @ np.abs(self._vectors).max(axis=0)
        tolerance = 4 * query_vectors.shape[1] * np.finfo(float).eps * score_bound
        return np.nonzero(
            (approx_scores > -np.inf)
            & ~(approx_scores < (kth_best - tolerance)[:, None])
        )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the (`shard`, `is_query`) key changes, yielding (key, slice) pairs."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["is_query"].to_numpy(False)
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(shards, is_query)), len(batch)]
        ):
            yield (shards[start], is_query[start]), batch.slice(start, end - start)


def _sample_by_id(df: DataFrame, row_count: int, limit: int, seed: int) -> DataFrame:
    """Deterministically sample at most `limit` of `row_count` rows by hashing their ids."""
    bucket = pmod(xxhash64(lit(seed), "id"), lit(max(row_count, 1)))
    return df.filter(bucket < limit).orderBy(bucket, "id").limit(limit)


def _to_padded_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
