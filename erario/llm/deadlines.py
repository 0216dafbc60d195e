"""Earliest-deadline-first (EDF) scheduling of unit-time jobs, parallelized over time ranges.

The result matches a single priority queue processed slot by slot (Dekel and Sahni, "A parallel
matching algorithm for convex bipartite graphs and applications to scheduling", 1984). A trial pass
schedules each range using only the jobs released in it. Jobs that overflow cannot run before the
next range, and the rest compete for the current one by deadline alone. Assigning jobs to ranges is
therefore the same problem with ranges as slots. Once that is solved recursively, each range
schedules its own jobs independently.

Only jobs eligible for multiple ranges go to the next level; the rest count as reserved capacity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from erario.operators.frames import union_all
from erario.operators.staging import checkpoint_with_metrics

# Each range spans 2**_RANGE_BITS cells. This affects partitioning only, never the result.
_RANGE_BITS = 6


def assign_slots(jobs_df: DataFrame, end: int) -> DataFrame:
    """Assign each `job` a `slot` at or after its `release`, taking pending jobs in ascending order.

    `job` must be a unique struct whose first field is its `deadline`, which is at most `end`. The
    input must be feasible: all jobs can be scheduled before their deadlines.
    """
    cells_df = jobs_df.select(
        "job", col("release").alias("cell"), lit(0).cast("long").alias("taken")
    )
    return _assign_cells(cells_df, 0, end).withColumnRenamed("cell", "slot")


def _assign_cells(jobs_df: DataFrame, cell_bits: int, end: int) -> DataFrame:
    """Replace the earliest eligible `cell` of each `job` with its assigned cell.

    Each cell has `2**cell_bits` slots, minus those reserved as `taken` by rows with a null `job`.
    """
    range_bits = cell_bits + _RANGE_BITS
    if end <= 1 << range_bits:
        return _schedule_ranges(jobs_df, cell_bits)
    job, cell = col("job"), col("cell")
    range_id = shiftright(cell, _RANGE_BITS)
    wrapped = struct(
        job["deadline"].alias("deadline"), job.alias("inner"), cell.alias("ready")
    )
    trial_df = _schedule_ranges(
        jobs_df.withColumn("job", when(job.isNotNull(), wrapped)), cell_bits
    )
    can_defer = cell < shiftright(job["deadline"] - 1, range_bits)
    checkpointed_df, metrics = checkpoint_with_metrics(
        trial_df.withColumn("cell", range_id), undecided=count_if(can_defer)
    )
    reserved_df = jobs_df.filter(job.isNull()).drop("job")
    assigned_df = checkpointed_df.filter(~can_defer)
    if metrics["undecided"]:
        used_slots_df = assigned_df.groupBy("cell").agg(count("*").alias("taken"))
        next_level_df = union_all(
            [
                checkpointed_df.filter(can_defer),
                used_slots_df,
                reserved_df.withColumn("cell", range_id),
            ]
        )
        assigned_df = assigned_df.unionByName(
            _assign_cells(next_level_df, range_bits, end)
        )
    earliest_cell = greatest(job["ready"], shiftleft(cell, _RANGE_BITS))
    unwrapped_df = assigned_df.select(job["inner"], earliest_cell).toDF("job", "cell")
    return _schedule_ranges(union_all([unwrapped_df, reserved_df]), cell_bits)


def _schedule_ranges(jobs_df: DataFrame, cell_bits: int) -> DataFrame:
    """Run EDF within each range. Jobs that overflow get the first `cell` of the next range."""
    queue_type = ArrayType(jobs_df.schema["job"].dataType).toNullable()
    empty_queue = array().cast(queue_type)

    def make_state(waiting: Column, served: Column) -> Column:
        return struct(waiting.alias("waiting"), served.alias("served"))

    def schedule_cell(acc: Column, cell: Column) -> Column:
        entry = try_element_at("cells", cell)
        capacity = lit(1 << cell_bits) - coalesce(entry["taken"], lit(0))

        def dequeue_jobs(queue: Column) -> Column:
            n_served = least(capacity, size(queue)).cast("int")
            served = concat(acc["served"], array(F.slice(queue, 1, n_served)))
            return make_state(
                F.slice(queue, n_served + 1, size(queue) - n_served), served
            )

        queue = sort_array(
            concat(acc["waiting"], coalesce(entry["arrivals"], empty_queue))
        )
        # Bind the queue to a lambda variable so it is sorted once rather than at every reference.
        return transform(array(queue), dequeue_jobs)[0]

    first_cell = shiftleft("range", _RANGE_BITS)
    jobs_by_cell = aggregate(
        sequence(first_cell, first_cell + ((1 << _RANGE_BITS) - 1)),
        make_state(empty_queue, array().cast(ArrayType(queue_type))),
        schedule_cell,
        lambda acc: concat(acc["served"], array(acc["waiting"])),
    )
    cell_entries = collect_list(struct("cell", struct("arrivals", "taken")))
    return (
        jobs_df.withColumn("range", shiftright("cell", _RANGE_BITS))
        .repartition("range")
        .groupBy("range", "cell")
        .agg(collect_list("job").alias("arrivals"), F.sum("taken").alias("taken"))
        .groupBy("range")
        .agg(map_from_entries(cell_entries).alias("cells"))
        .select("range", posexplode_outer(jobs_by_cell).alias("step", "served"))
        .select(
            explode("served").alias("job"), (first_cell + col("step")).alias("cell")
        )
    )
