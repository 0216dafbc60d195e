"""Distributed prefix doubling (Manber and Myers 1993), discarding unique suffixes in each round.

Each suffix is initially ranked by its first few bytes. Each round pairs a suffix's rank with the
rank at a growing offset, then sorts and reranks the pairs, doubling the prefix length that a rank
represents. Suffixes with a unique rank are discarded. Once the prefix length reaches the threshold,
the remaining suffixes are exactly those that start a repeat. Equality never depends on a hash.

Positions are stored in blocks and shuffled as packed arrays instead of individual rows. A round has
two shuffles: each block sends its distinct pairs to buckets, then each bucket sorts the pairs from
all blocks and returns the new ranks. However frequent a pair is, a bucket receives it at most once
per block. Each round is checkpointed, so losing an executor only recomputes part of one round.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, when

from erario.llm.arrays import (
    MAX_BATCH_BYTES,
    chunked,
    combine_hashes,
    map_records,
    lengths_to_offsets,
    concat_ranges,
    flag_run_starts,
)
from erario.llm.packing import Packer, sort_pairs, delta_encode
from erario.llm.shared_regions import partition_by_cluster
from erario.operators.staging import RollingCheckpointer
from erario.session import session_setting

# A task needs about 200 bytes of memory for each position of a block.
BLOCK_POSITIONS = 1 << 20

_SEED_BYTES = 7
_BLOCKS_PER_BUCKET = 3
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_MESSAGES_SCHEMA = "block long, bucket int, data binary"
_SPANS_SCHEMA = "doc long, text_hash long, start int, end int"

# Sentinel bucket ID for the message that carries a block's own state through the shuffles.
_STATE_BUCKET = -1

Message = tuple[int, int, bytes]


class Block(NamedTuple):
    """Concatenated regions, separated by one position. Rank 0 marks a discarded suffix."""

    number: int
    # The `doc`, `text_hash`, `start` and offset within the block of each region, as four arrays.
    regions: list[np.ndarray]
    ranks: np.ndarray

    def in_copies(self) -> np.ndarray:
        """Return a mask of the positions shared by duplicate regions, which a block stores once."""
        offsets, region_counts = np.unique(self.regions[-1], return_counts=True)
        return np.repeat(region_counts > 1, np.diff(offsets, append=len(self.ranks)))


def find_repeated_spans(
    regions: DataFrame,
    length: int,
    checkpointer: RollingCheckpointer,
    block_positions: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Return spans covering exactly the substrings of `length` bytes that repeat in the regions."""
    spark = regions.sparkSession
    total_positions = regions.agg(F.sum("size")).first()[0] or 0
    required_buckets = math.ceil(
        total_positions / (_BLOCKS_PER_BUCKET * block_positions)
    )
    # Each bucket gets its own task, so task size does not grow with the corpus.
    buckets = max(required_buckets, spark.sparkContext.defaultParallelism)

    prefix_length = min(_SEED_BYTES, length)
    rows = partition_by_cluster(regions).withColumn("task", spark_partition_id())
    build_blocks = partial(
        _seed_blocks, seed_bytes=prefix_length, limit=block_positions
    )
    for offset in _doubling_offsets(prefix_length, length):
        requests = _flat_map_blocks(
            rows,
            build_blocks,
            partial(_emit_rank_requests, offset=offset, buckets=buckets),
        )
        partition_key = when(col("bucket") == _STATE_BUCKET, F.hash("block"))
        by_bucket = _repartition_and_sort(
            requests, buckets, partition_key.otherwise(col("bucket")), "bucket", "block"
        )
        with session_setting(spark, _BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES)):
            responses = checkpointer.save(
                map_records(by_bucket, _emit_rank_responses, _MESSAGES_SCHEMA)
            )
        rows = _repartition_and_sort(
            responses, buckets, F.hash("block"), "block", "bucket"
        )
        build_blocks = partial(_rerank_blocks, buckets=buckets)
    with session_setting(spark, _BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES)):
        return checkpointer.save(
            _flat_map_blocks(
                rows,
                build_blocks,
                partial(_extract_spans, length=length),
                _SPANS_SCHEMA,
            )
        )


def _doubling_offsets(prefix_length: int, length: int) -> Iterator[int]:
    """Yield offsets that extend `prefix_length` to `length`. In the last, halves may overlap."""
    while 2 * prefix_length < length:
        yield prefix_length
        prefix_length *= 2
    yield length - prefix_length


def _repartition_and_sort(
    messages: DataFrame, num_partitions: int, partition_key: Column, *sort_columns: str
) -> DataFrame:
    return messages.repartitionById(
        num_partitions, pmod(partition_key, num_partitions)
    ).sortWithinPartitions(*sort_columns)


def _flat_map_blocks(
    df: DataFrame,
    build_blocks: Callable[[Iterator[tuple]], Iterator[Block]],
    process_block: Callable[[Block], Iterable[tuple]],
    schema: str = _MESSAGES_SCHEMA,
) -> DataFrame:
    return map_records(
        df,
        lambda rows: chain.from_iterable(map(process_block, build_blocks(rows))),
        schema,
    )


def _seed_blocks(
    regions: Iterator[tuple], seed_bytes: int, limit: int
) -> Iterator[Block]:
    """Build the initial blocks, ranking each suffix by its first bytes read as an integer."""
    for chunk_index, chunk in enumerate(
        chunked(regions, limit, lambda region: len(region[3]))
    ):
        docs, hashes, starts, contents, partition_ids = zip(*chunk, strict=True)
        distinct = list(dict.fromkeys(contents))
        offsets = lengths_to_offsets(len(content) + 1 for content in distinct)
        text = b"\0".join(distinct) + bytes(8)
        prefixes = np.ndarray(offsets[-1], ">u8", text, strides=(1,))
        ranks = (prefixes >> np.uint64(64 - 8 * seed_bytes)) + np.uint64(1)
        ranks[
            concat_ranges(offsets[1:] - seed_bytes, np.full(len(distinct), seed_bytes))
        ] = 0
        region_offsets = list(
            map(dict(zip(distinct, offsets[:-1], strict=True)).get, contents)
        )
        region_columns = [
            np.array(column, np.int64)
            for column in (docs, hashes, starts, region_offsets)
        ]
        yield Block(partition_ids[0] << 32 | chunk_index, region_columns, ranks)


def _emit_rank_requests(block: Block, offset: int, buckets: int) -> Iterator[Message]:
    """Emit each distinct rank pair to its bucket, plus state mapping each position to its pair."""
    packer, ranks = Packer(), block.ranks
    active = np.flatnonzero((ranks[: len(ranks) - offset] > 0) & (ranks[offset:] > 0))
    order, first, second = sort_pairs(ranks[active], ranks[offset:][active])
    active = active[order]
    run_starts = np.flatnonzero(flag_run_starts(first, second))
    counts = np.diff(run_starts, append=len(active))
    first = first[run_starts].astype(np.uint64)
    second = second[run_starts].astype(np.uint64)
    flagged_second = (
        second << np.uint64(1) | (counts > 1) | block.in_copies()[active[run_starts]]
    )

    bucket_ids = (combine_hashes(first, second) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    send_order = np.argsort(bucket_ids, kind="stable")
    pair_ids = np.empty(len(send_order), np.uint32)
    pair_id_by_position = np.zeros(len(ranks), np.uint32)
    pair_ids[send_order] = np.arange(1, len(send_order) + 1)
    pair_id_by_position[active] = np.repeat(pair_ids, counts)
    yield block.number, _STATE_BUCKET, packer.pack(pair_id_by_position, *block.regions)

    bucket_ids = bucket_ids[send_order]
    flagged_second = flagged_second[send_order]
    bucket_starts = np.flatnonzero(flag_run_starts(bucket_ids))
    deltas = delta_encode(first[send_order], bucket_starts)
    for start, end in pairwise([*bucket_starts.tolist(), len(send_order)]):
        yield block.number, int(bucket_ids[start]), packer.pack(
            deltas[start:end], flagged_second[start:end]
        )


def _emit_rank_responses(messages: Iterator[Message]) -> Iterator[Message]:
    """Sort each bucket's pairs and emit the ranks of repeated pairs to the requesting blocks.

    Blocks send pairs in ascending order, so the ranks are delta-encoded, with 0 for a unique pair.
    """
    packer = Packer()
    for bucket, group in groupby(messages, key=lambda message: message[1]):
        if bucket == _STATE_BUCKET:
            yield from group
            continue
        blocks, deltas, flagged_second = zip(
            *((block, *packer.unpack(data)) for block, _, data in group), strict=True
        )
        bounds = lengths_to_offsets(map(len, deltas))[1:-1]
        ranks = _rank_pairs(
            np.concatenate(list(map(np.cumsum, deltas))), np.concatenate(flagged_second)
        )
        for block, block_ranks in zip(blocks, np.split(ranks, bounds), strict=True):
            yield block, bucket, packer.pack(
                delta_encode(np.maximum.accumulate(block_ranks))
            )


def _rank_pairs(first: np.ndarray, flagged_second: np.ndarray) -> np.ndarray:
    order, first, flagged_second = sort_pairs(
        _downcast(first), _downcast(flagged_second)
    )
    run_starts = np.flatnonzero(flag_run_starts(first, flagged_second >> 1))
    block_counts = np.diff(run_starts, append=len(order))
    is_repeated = (block_counts > 1) | (flagged_second[run_starts] & 1 > 0)
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.repeat(np.cumsum(is_repeated) * is_repeated, block_counts)
    return ranks


def _rerank_blocks(messages: Iterator[Message], buckets: int) -> Iterator[Block]:
    """Rebuild blocks from the responses, interleaving per-bucket ranks to make them global."""
    packer = Packer()
    for block_number, group in groupby(messages, key=lambda message: message[0]):
        pair_id_by_position, *regions = packer.unpack(next(group)[2])
        pair_ranks = [np.zeros(1, np.uint64)]
        for _, bucket, data in group:
            (deltas,) = packer.unpack(data)
            pair_ranks.append((np.cumsum(deltas) * buckets + bucket) * (deltas > 0))
        ranks = _downcast(np.concatenate(pair_ranks))[
            pair_id_by_position.view(np.int64)
        ]
        if ranks.any():
            yield Block(
                block_number, [column.view(np.int64) for column in regions], ranks
            )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest dtype that holds them, to speed up random access."""
    return values.astype(np.min_scalar_type(values.max()))


def _extract_spans(block: Block, length: int) -> Iterator[tuple]:
    """Return the byte span covered by each run of remaining suffixes in each region."""
    docs, hashes, starts, offsets = block.regions
    edges = np.flatnonzero(np.diff(block.ranks > 0, prepend=False))
    span_starts = edges[::2]
    span_ends = edges[1::2] + length - 1
    unique_offsets = np.unique(offsets)
    span_region_offsets = unique_offsets[
        np.searchsorted(unique_offsets, span_starts, side="right") - 1
    ]
    low, high = (
        np.searchsorted(span_region_offsets, offsets, side)
        for side in ("left", "right")
    )
    region_ids = np.repeat(np.arange(len(docs)), high - low)
    span_ids = concat_ranges(low, high - low)
    shift = starts[region_ids] - offsets[region_ids]
    columns = (
        docs[region_ids],
        hashes[region_ids],
        span_starts[span_ids] + shift,
        span_ends[span_ids] + shift,
    )
    return zip(*(column.tolist() for column in columns), strict=True)
