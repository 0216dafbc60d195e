"""An exact edit-distance join that avoids a cross join.

Based on Li et al., "Pass-Join" (2011). If a candidate is split into k + 1 segments, k edits leave
at least one segment unchanged and near its original position. An equi-join on the segments
therefore finds every match, and the distance is computed only for the resulting pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    when,
)

from erario.functions.columns import sql_array
from erario.operators.staging import prepare_lookup


def edit_distance_join(
    df: DataFrame,
    text_col: str,
    candidates: DataFrame,
    candidate_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs whose strings are within `max_distance`, with their `distance`.

    Uses Levenshtein distance over code points. The inputs must not share any column names.
    """
    num_segments = max_distance + 1
    segment_index = candidates.withColumns(
        {
            "_length": length(candidate_col),
            "_part": explode(lit(list(range(num_segments)))),
        }
    ).withColumn("_segment", _extract_segment(candidate_col, num_segments, lit(0)))

    probes = (
        df.select("*", inline(_alignments(max_distance)))
        .withColumn("_length", length(text_col) - col("_growth"))
        .withColumn("_segment", _extract_segment(text_col, num_segments, col("_shift")))
    )
    return (
        probes.join(prepare_lookup(segment_index), ["_length", "_part", "_segment"])
        .select(
            *df.columns,
            *candidates.columns,
            levenshtein(text_col, candidate_col, max_distance).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _extract_segment(column: str, num_segments: int, shift: Column) -> Column:
    """Extract segment `_part` using the bounds for a candidate of `_length`, offset by `shift`."""
    start, end = (
        floor((col("_part") + n) * col("_length") / num_segments) for n in (0, 1)
    )
    return when(start + shift >= 0, substring(column, start + shift + 1, end - start))


def _alignments(max_distance: int) -> Column:
    """Enumerate the possible alignments of an unchanged segment.

    `_growth` is the probe string's length minus the candidate's. For at least one unchanged
    segment, the number of edits on each side is at most the number of segments on that side.
    """
    offsets = range(-max_distance, max_distance + 1)
    return sql_array(
        f"named_struct('_growth', {length_diff}, '_part', {segment}, '_shift', {shift})"
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    )
