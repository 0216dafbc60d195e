"""Interleave sources so that every prefix of the output follows the target weights.

Implements proportionate-fair scheduling (Baruah et al., "Proportionate Progress", 1996). Each
source is shuffled and split into blocks. For a source with share w, block j is released at slot
floor(j / w) and has deadline ceil((j + 1) / w). Each slot is assigned to the released block with
the earliest deadline, so every source always deviates from its share by less than one block.

Weights are exact for any number of sources and documents. Spark numbers the documents and assigns
slots to their blocks in independent time ranges, using built-in functions only.
"""

import heapq
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from erario.llm.deadlines import assign_slots
from erario.llm.rows import nest_rows, text_or_empty, unnest_rows
from erario.operators.frames import union_all
from erario.operators.staging import (
    checkpoint,
    prepare_lookup,
    prepare_lookup_with_metrics,
)
from erario.session import get_shuffle_partitions

# Relative weights by source. The None key covers all unlisted sources, including null.
Weights = Mapping[str | None, float]

# Integer weights, and their products with block numbers, can overflow a bigint.
_DECIMAL_PRECISION = 38
_INTEGER_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"

# Blocks are generated in runs of this size to distribute a large stream across tasks.
_RUN_BLOCKS = 1024

_RANGES_PER_PARTITION = 8

# Documents look up their output partition by band. Each band spans 2 ** _BAND_BITS ranges.
_BAND_BITS = 6


@dataclass(frozen=True)
class _Schedule:
    """Stream weights, block slots, and the horizon: the first slot whose stream is exhausted."""

    weights: DataFrame
    total_weight: int
    slots: DataFrame
    horizon: int
    block_documents: int

    def place(self, numbered_df: DataFrame) -> DataFrame:
        """Add the `place` struct to rows that have a `stream` and a row `number` within it."""
        total_weight = self.total_weight
        block_size = self.block_documents
        number, weight, block, slot = map(col, ("number", "weight", "block", "slot"))
        placement = struct(
            try_divide(weight.cast("double"), lit(float(total_weight))).alias(
                "target_share"
            ),
            when(weight.isNotNull(), block).alias("block"),
            _release_slot(block, total_weight).alias("release"),
            _deadline_slot(block, total_weight).alias("deadline"),
            slot,
            (slot * block_size + number % block_size).alias("position"),
            coalesce(slot < self.horizon, lit(False)).alias("selected"),
        )
        return (
            numbered_df.join(self.weights, "stream", "left")
            .withColumn("block", _integer_divide(number, lit(block_size)))
            .join(self.slots, ["stream", "block"], "left")
            .select(*numbered_df.columns, placement.alias("place"))
        )


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_documents: int = 1
) -> Weights:
    """Compute target weights that downsample large sources without oversampling small ones.

    A source with r times the mean document count gets a quota of r ** `exponent` times the mean,
    capped at its own size. Its weight is the number of blocks needed to hold that quota.
    """
    weights = _build_tempered_weights_table(docs, block_documents, exponent).collect()
    return {source: int(weight) for source, weight in weights}


def _build_tempered_weights_table(
    docs: DataFrame, block_documents: int, exponent: float = 0.5
) -> DataFrame:
    """Return each `source` with its tempered `weight`, sorted by source name.

    A partial final block still occupies a slot. Counting it lets all sources reach their quotas
    together, before any of them is exhausted.
    """
    size = col("count")
    sizes_df = checkpoint(
        docs.select(col("source").cast("string")).groupBy("source").count()
    )
    mean_size = lit(sizes_df.agg(avg(size)).first()[0]).cast("double")
    quota = least(size, ceil(mean_size * F.pow(size / mean_size, exponent)))
    weight = (
        _count_blocks(quota, block_documents)
        .cast(_INTEGER_DECIMAL_TYPE)
        .alias("weight")
    )
    return sizes_df.select("source", weight).orderBy(asc_nulls_last("source"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_documents: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add mixture schedule columns to each document. Weights default to `compute_tempered_weights`.

    `target_share` is the source's share of the slots. Each `block` of `block_documents` documents
    is assigned a `slot` between its `release` and `deadline`; `position` gives the global order.
    The mixture ends at the first slot whose source is exhausted, and documents before that slot are
    `selected`. A source's final block may be partial. With the default weights, every source no
    larger than the mean is selected in full.

    Weights for sources with no documents are ignored. Documents without a positive weight get
    nulls and are not selected. Order within a source is determined by `seed` and the document id,
    falling back to `text`, if present, for null ids. Ties get adjacent positions in any order.
    """
    _, numbered_df, schedule = _prepare_mixture(docs, weights, block_documents, seed)
    scheduled_df = schedule.place(numbered_df)
    field_names = scheduled_df.schema["place"].dataType.names
    return unnest_rows(
        scheduled_df, **{name: col("place")[name] for name in field_names}
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_documents: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by `schedule_sources`, unchanged and in schedule order.

    The schedule is computed without the text payload and split into one part per shuffle partition.
    Each selected document is then shuffled once, directly to its output partition.
    """
    hashed_df, numbered_df, schedule = _prepare_mixture(
        docs, weights, block_documents, seed
    )
    num_partitions = max(
        1, min(get_shuffle_partitions(docs.sparkSession), schedule.horizon)
    )
    slots_per_partition = max(1, math.ceil(schedule.horizon / num_partitions))
    positions_df = checkpoint(
        _compute_row_positions(schedule.place(numbered_df), slots_per_partition)
    )
    bounds_df, metrics = prepare_lookup_with_metrics(
        _compute_part_boundaries(positions_df), overruns=count_if("overruns")
    )
    payload_df = (
        hashed_df.join(bounds_df, ["stream", "band"])
        .filter(col("draw").between(col("first_draw"), col("last_draw")))
        .select("part", "stream", "draw", "row")
    )
    # Union positions with documents and match them per partition; a join would add a shuffle.
    match_keys = ["part", "stream", "draw"]
    occurrence_window = Window.partitionBy(*match_keys, isnull("position")).orderBy(
        "position"
    )
    mixture_df = (
        union_all([payload_df, positions_df.select(*match_keys, "position")])
        .repartitionById(num_partitions, "part")
        .withColumn("copy", row_number().over(occurrence_window))
        .withColumn(
            "found", F.max("position").over(Window.partitionBy(*match_keys, "copy"))
        )
        .filter("position IS NULL AND found IS NOT NULL")
    )
    sort = (
        mixture_df.orderBy if metrics["overruns"] else mixture_df.sortWithinPartitions
    )
    return unnest_rows(sort("found"))


def _compute_row_positions(
    scheduled_df: DataFrame, slots_per_partition: int
) -> DataFrame:
    """Return the `stream`, `band`, `draw`, `position` and `part` of each selected row.

    Rows with the same draw are indistinguishable, so all are assigned to the first row's partition.
    `overruns` flags those whose slot belongs to a later partition.
    """
    partition_id = _integer_divide(col("place.slot"), lit(slots_per_partition)).cast(
        "int"
    )
    return (
        scheduled_df.filter("place.selected")
        .withColumn(
            "part",
            F.min(partition_id).over(Window.partitionBy("stream", "range", "draw")),
        )
        .withColumn("overruns", partition_id > col("part"))
        .select("stream", "band", "draw", "place.position", "part", "overruns")
    )


def _compute_part_boundaries(positions_df: DataFrame) -> DataFrame:
    """Aggregate the draw bounds and `overruns` flag by `stream`, `band` and `part`."""
    return positions_df.groupBy("stream", "band", "part").agg(
        F.min("draw").alias("first_draw"),
        F.max("draw").alias("last_draw"),
        bool_or("overruns").alias("overruns"),
    )


def _prepare_mixture(
    docs: DataFrame, weights: Weights | None, block_documents: int, seed: int
) -> tuple[DataFrame, DataFrame, _Schedule]:
    """Return the rows with their stream and draw, the same rows numbered, and the schedule."""
    if block_documents < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "blocks need a document, and weights must be finite and not negative"
        )
    if weights is None:
        tempered_df = _build_tempered_weights_table(docs, block_documents)
        streams_df = prepare_lookup(
            tempered_df.withColumn("stream", monotonically_increasing_id())
        )
    else:
        records = [
            {"source": source, "stream": stream}
            for stream, source in enumerate(weights)
        ]
        streams_df = _build_broadcast_table(
            docs.sparkSession, records, "source string, stream long"
        )
    default_stream = list(weights).index(None) if None in (weights or {}) else -1
    hashed_df = _with_random_draws(
        _with_streams(docs, streams_df, default_stream), seed
    )
    numbered_df, sizes_df = _number_rows_by_stream(hashed_df)
    weights_df = (
        streams_df
        if weights is None
        else _resolve_stream_weights(sizes_df, list(weights.values()))
    )
    return (
        hashed_df,
        numbered_df,
        _build_schedule(sizes_df.join(weights_df, "stream"), block_documents),
    )


def _resolve_stream_weights(sizes_df: DataFrame, raw_weights: list[float]) -> DataFrame:
    """Return the integer `weight` of each non-empty `stream` that has a positive raw weight."""
    streams = [
        stream
        for stream, _ in sizes_df.collect()
        if stream >= 0 and raw_weights[stream] > 0
    ]
    weights = to_integer_weights([raw_weights[stream] for stream in streams])
    if sum(weights) >= 10**_DECIMAL_PRECISION:
        raise ValueError(
            f"the weights' proportion needs more than {_DECIMAL_PRECISION} digits"
        )
    records = [
        {"stream": stream, "weight": weight}
        for stream, weight in zip(streams, weights, strict=True)
    ]
    return _build_broadcast_table(
        sizes_df.sparkSession, records, f"stream long, weight {_INTEGER_DECIMAL_TYPE}"
    )


def _build_schedule(streams_df: DataFrame, block_documents: int) -> _Schedule:
    """Schedule every block, given each stream's `size` and integer `weight`.

    Each stream also schedules a sentinel block past its end. The first sentinel ends the mixture.
    """
    blocks = col("blocks")
    block = col("block")
    start = col("start")
    weights_df, metrics = prepare_lookup_with_metrics(
        streams_df.select(
            "stream",
            "weight",
            _count_blocks(col("size"), block_documents).alias("blocks"),
        ),
        total=F.sum("weight").cast("string"),
        periods=F.max((blocks + 1) / col("weight").cast("double")),
        most_blocks=F.max(blocks),
    )
    total_weight = int(metrics["total"] or 0)
    # The margin keeps this an upper bound on the deadlines despite floating-point error.
    deadline_bound = math.ceil(total_weight * (metrics["periods"] or 0) * (1 + 1e-12))
    if (
        deadline_bound * block_documents >= 2**63
        or total_weight * ((metrics["most_blocks"] or 0) + 2) > 10**_DECIMAL_PRECISION
    ):
        raise ValueError(
            "the weights are too far apart, or too fine, to number all positions"
        )
    job = struct(
        _deadline_slot(block, total_weight).alias("deadline"),
        "stream",
        block,
        (block == blocks).alias("lacks"),
    )
    jobs_df = (
        weights_df.withColumn(
            "start", explode(sequence(lit(0), blocks, lit(_RUN_BLOCKS)))
        )
        .repartition(get_shuffle_partitions(streams_df.sparkSession), "stream", "start")
        .withColumn(
            "block", explode(sequence(start, least(start + _RUN_BLOCKS - 1, blocks)))
        )
        .select(job.alias("job"), _release_slot(block, total_weight).alias("release"))
    )
    slots_df, slot_metrics = prepare_lookup_with_metrics(
        assign_slots(jobs_df, deadline_bound).select(
            "job.stream", "job.block", "job.lacks", "slot"
        ),
        horizon=F.min(when(col("lacks"), col("slot"))),
    )
    return _Schedule(
        weights_df,
        total_weight,
        slots_df,
        slot_metrics["horizon"] or 0,
        block_documents,
    )


def _release_slot(block: Column, total_weight: int) -> Column:
    return _integer_divide(
        block * lit(str(total_weight)).cast(_INTEGER_DECIMAL_TYPE), col("weight")
    )


def _deadline_slot(block: Column, total_weight: int) -> Column:
    weight = col("weight")
    return _integer_divide(
        (block + 1) * lit(str(total_weight)).cast(_INTEGER_DECIMAL_TYPE) + weight - 1,
        weight,
    )


def _count_blocks(doc_count: Column, block_documents: int) -> Column:
    return _integer_divide(doc_count + (block_documents - 1), lit(block_documents))


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to the smallest integers with the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def earliest_deadline_first(weights: Sequence[int]) -> list[list[int]]:
    """Preview the slots assigned to each integer weight over one period, without a corpus.

    Ties are broken by input order. A mixture with these weights follows the same schedule.
    """
    period = sum(weights)
    stream_slots = [[] for _ in weights]
    unreleased = [(0, stream) for stream in range(len(weights))]
    released = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, stream = heapq.heappop(unreleased)
            deadline = math.ceil(
                Fraction((len(stream_slots[stream]) + 1) * period, weights[stream])
            )
            heapq.heappush(released, (deadline, stream))
        _, stream = heapq.heappop(released)
        stream_slots[stream].append(slot)
        heapq.heappush(
            unreleased, (len(stream_slots[stream]) * period // weights[stream], stream)
        )
    return stream_slots


def _with_streams(
    docs: DataFrame, streams_df: DataFrame, default_stream: int
) -> DataFrame:
    """Nest each row and look up its `stream` by `source`, falling back to `default_stream`."""
    nested_df = nest_rows(docs).withColumn("name", col("row.source").cast("string"))
    stream = coalesce("stream", lit(default_stream)).alias("stream")
    return nested_df.join(streams_df, expr("name <=> source"), "left").select(
        "row", stream
    )


def _with_random_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add a seeded hash, `draw`, with its fine (`range`) and coarse (`band`) buckets."""
    doc_key = col("row.doc_id").cast("long")
    if "text" in df.schema["row"].dataType.names:
        doc_key = coalesce(doc_key, xxhash64(text_or_empty()))
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    return (
        df.withColumn("draw", xxhash64(lit(seed), doc_key))
        .withColumn("range", shiftright("draw", 64 - range_bits))
        .withColumn("band", shiftright("range", _BAND_BITS))
    )


def _number_rows_by_stream(hashed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based `number` per stream in draw order, and the stream sizes.

    Rows are numbered within each draw range, then offset by the counts of the preceding ranges.
    This avoids skew from large sources, and the numbering is independent of the range boundaries.
    """
    counts_df = checkpoint(hashed_df.groupBy("stream", "range").count())
    running_total = F.sum("count").over(Window.partitionBy("stream").orderBy("range"))
    offsets_df = counts_df.select(
        "stream", "range", (running_total - col("count")).alias("offset")
    )
    rank_in_range = row_number().over(
        Window.partitionBy("stream", "range").orderBy("draw")
    )
    numbered_df = hashed_df.join(prepare_lookup(offsets_df), ["stream", "range"])
    numbered_df = numbered_df.withColumn("number", col("offset") + rank_in_range - 1)
    return numbered_df, counts_df.groupBy("stream").agg(F.sum("count").alias("size"))


def _build_broadcast_table(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Build a broadcast table with one record per caller-supplied weight, parsed in the JVM."""
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return broadcast(spark.range(0, 1, 1, 1).select(inline(parsed)))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
