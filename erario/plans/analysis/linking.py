"""Record linkage for place names, unit codes and survey filings that lack a reliable join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from erario.functions.numbers import MONEY, money_sum, percent
from erario.functions.text import fold_accents, matches, normalize_text, strip
from erario.operators.checks import check_required
from erario.operators.components import connected_components, build_edges_by_key
from erario.operators.groups import count_rows_by_key, most_frequent
from erario.operators.joins import lookup_join
from erario.operators.matching import edit_distance_join
from erario.operators.staging import checkpoint
from erario.plans.datasets import (
    ACTIVE,
    COLLECTED,
    DEPARTMENTS,
    GEO_KEY_PATTERN,
    PLACE_CODES,
    PLACE_NAMES,
    REGISTRY_NAMES,
    REVENUE_YEARS,
    UNIT_YEAR,
    UNKNOWN_PLACE_CODE,
    department_code,
    padded_geo_key,
    read_municipal_revenue,
    read_registry,
    read_revenue,
    read_survey,
)
from erario.plans.history.entities import normalized_unit_name

MAX_EDIT_DISTANCE = 2


def _count_place_labels(
    df: DataFrame, name_cols: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Count rows per distinct spelling of a complete place name and add a normalized `label`."""
    spellings_df = count_rows_by_key(
        df.filter(~check_required(*name_cols, blank_fails=True)),
        [*name_cols, *extra_keys],
    )
    label = fold_accents(concat_ws("|", *map(normalize_text, name_cols)))
    return spellings_df.withColumn("label", label)


def place_name_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match revenue place names to registry geo keys, tolerating case, accents and typos.

    `candidates` counts the keys at the minimum edit distance; more than one means it is ambiguous.
    """
    spellings_df = _count_place_labels(
        read_municipal_revenue(spark, input_dir), PLACE_NAMES
    )
    labels_df = checkpoint(
        spellings_df.groupBy("label").agg(F.sum("row_count").alias("row_count"))
    )
    valid_registry_df = read_registry(spark, input_dir).filter(
        matches(padded_geo_key(), GEO_KEY_PATTERN)
    )
    places_df = _count_place_labels(
        valid_registry_df, REGISTRY_NAMES, padded_geo_key().alias("ubigeo")
    )
    places_df = places_df.select(col("label").alias("place"), "ubigeo")

    best_matches_df = (
        edit_distance_join(
            labels_df.select("label"), "label", places_df, "place", MAX_EDIT_DISTANCE
        )
        .groupBy("label", "distance")
        .agg(
            F.min("ubigeo").alias("ubigeo"),
            count_distinct("ubigeo").alias("candidates"),
        )
        .groupBy("label")
        .agg(F.min(struct("distance", "ubigeo", "candidates")).alias("best"))
    )
    candidate_count = zeroifnull("best.candidates").alias("candidates")
    return labels_df.join(best_matches_df, "label", "left").select(
        "label", "row_count", "best.ubigeo", "best.distance", candidate_count
    )


def entity_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster unit codes by municipality using connected components on budget code and name."""
    revenue_df = read_revenue(spark, input_dir).dropna(subset="sec_ejec")
    spellings_df = checkpoint(
        count_rows_by_key(revenue_df, ["sec_ejec", "ejecutora", "ejecutora_nombre"])
    )
    match_keys_df = spellings_df.withColumns(
        {"code": strip("ejecutora"), "name": normalized_unit_name()}
    )
    match_keys_df = match_keys_df.filter(
        matches("code", "[0-9]+") & col("name").isNotNull()
    )
    components_df = connected_components(
        build_edges_by_key(match_keys_df, "sec_ejec", ["code", "name"])
    )

    units_df = checkpoint(
        spellings_df.groupBy("sec_ejec")
        .agg(F.sum("row_count").alias("row_count"))
        .join(components_df.toDF("sec_ejec", "component"), "sec_ejec", "left")
        .withColumn("cluster_id", coalesce("component", "sec_ejec"))
    )
    clusters_df = units_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("row_count").alias("cluster_rows")
    )
    members_df = units_df.select("sec_ejec", "cluster_id")
    return lookup_join(members_df, clusters_df, ["cluster_id"], validate=False)


def survey_reporting_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute survey coverage of units and collected revenue by department and year."""
    revenue_df = read_municipal_revenue(spark, input_dir).filter(
        col("ano_doc").between(*REVENUE_YEARS)
    )
    known_department = when(department_code().isin(*DEPARTMENTS), department_code())
    unit_years_df = (
        revenue_df.dropna(subset="sec_ejec")
        .groupBy(*UNIT_YEAR, PLACE_CODES[0])
        .agg(count("*").alias("row_count"), money_sum(COLLECTED).alias("collected"))
        .groupBy(*UNIT_YEAR, known_department.alias("code"))
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("collected").alias("collected")
        )
        .groupBy(*UNIT_YEAR)
        .agg(
            coalesce(most_frequent("code"), lit(UNKNOWN_PLACE_CODE)).alias(
                "department"
            ),
            F.sum("collected").cast(MONEY).alias("collected"),
        )
    )
    filings_df = (
        read_survey(spark, input_dir)
        .filter(normalize_text("estado") == ACTIVE)
        .select(
            "sec_ejec",
            col("ano_aplicacion").alias("ano_doc"),
            lit(True).alias("reported"),
        )
        .distinct()
    )
    collected_if_reported = when(col("reported"), col("collected")).otherwise(0)
    return (
        unit_years_df.join(filings_df, list(UNIT_YEAR), "left")
        .groupBy("department", "ano_doc")
        .agg(
            count("*").alias("units"),
            count("reported").alias("reporting_units"),
            percent(count("reported"), count("*")).alias("reporting_percent"),
            F.sum("collected").alias("total_recaudado"),
            F.sum(collected_if_reported).alias("reporting_recaudado"),
        )
    )
