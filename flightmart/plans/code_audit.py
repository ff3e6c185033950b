"""Audit join keys that drop or duplicate flights in the fact table, and suggest corrections."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.plans.dimensions import Dimension
from flightmart.plans.fact import DIMENSIONS, ROLES
from flightmart.plans.figures import union_with_labels
from flightmart.plans.silver import is_missing_actual_time
from flightmart.sources.raw import read_raw

# These columns identify a service regardless of which code is recorded for its origin.
SERVICE_MATCH_KEYS = ("airline", "flight_number", "distance")


def find_unmatched_codes(
    flights: DataFrame, lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the codes in silver flights that don't match exactly one raw lookup row.

    `problem` is 'null', 'repeated', 'spelling' (matches after trimming and ignoring case) or
    'unknown'.
    """
    code_structs = [
        F.struct(
            F.lit(role.name).alias("code_role"),
            F.lit(role.dimension.source).alias("list"),
            F.col(role.code_column).alias("code"),
        )
        for role in ROLES
    ]
    flight_codes = (
        flights.where(~is_missing_actual_time())
        .select(F.inline(F.array(*code_structs)))
        .groupBy("code_role", "list", "code")
        .agg(F.count("*").alias("flight_rows"))
        .withColumn("folded", _normalize_code(F.col("code")))
    )
    codes_by_source = {
        dim.source: df.selectExpr("iata_code AS code") for dim, df in lookups.items()
    }
    lookup_codes = union_with_labels("list", codes_by_source)
    normalized_counts = lookup_codes.groupBy(
        "list", _normalize_code(F.col("code")).alias("folded")
    ).agg(F.count("*").alias("near_rows"))
    problem = (
        F.when(F.col("code").isNull(), "null")
        .when(F.col("dimension_rows") > 1, "repeated")
        .when(F.col("near_rows") > 0, "spelling")
        .otherwise("unknown")
    )
    return (
        flight_codes.join(
            lookup_codes.groupBy("list", "code").count(), ["list", "code"], "left"
        )
        .join(normalized_counts, ["list", "folded"], "left")
        .withColumn("dimension_rows", F.coalesce("count", F.lit(0)))
        .where("dimension_rows != 1")
        .select(
            "code_role",
            "code",
            "dimension_rows",
            "flight_rows",
            problem.alias("problem"),
        )
    )


def suggest_origin_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """For each unknown origin code, suggest the known origin sharing the most services with it."""
    service_keys = list(SERVICE_MATCH_KEYS)
    airport_codes = airports.select(F.col("iata_code").alias("origin_airport"))
    departures = flights.select("origin_airport", *service_keys).where(
        "origin_airport IS NOT NULL"
    )
    unmatched_services = departures.join(
        airport_codes, "origin_airport", "left_anti"
    ).distinct()
    # One row per service avoids join fan-out. Each set is bounded by the number of airports.
    known_origins = (
        departures.join(airport_codes, "origin_airport", "left_semi")
        .groupBy(*service_keys)
        .agg(F.sort_array(F.collect_set("origin_airport")).alias("candidates"))
    )
    service_counts = (
        unmatched_services.join(known_origins, service_keys, "left")
        .groupBy(F.col("origin_airport").alias("unknown_code"), "candidates")
        .agg(F.expr(f"count({', '.join(service_keys)})").alias("services"))
    )
    # To avoid double counting, add each service to its code's total at its first candidate only.
    is_first_candidate = F.coalesce("place", F.lit(0)) == 0
    candidate_counts = (
        service_counts.select(
            "*", F.posexplode_outer("candidates").alias("place", "candidate")
        )
        .groupBy("unknown_code", "candidate")
        .agg(
            F.expr("sum(if(candidate IS NULL, 0, services)) AS shared"),
            F.sum(F.when(is_first_candidate, F.col("services"))).alias("services"),
        )
    )
    return candidate_counts.groupBy("unknown_code").agg(
        F.min_by("candidate", F.struct(-F.col("shared"), "candidate")).alias(
            "suggested_code"
        ),
        F.max("shared").alias("shared_services"),
        F.sum("services").alias("total_services"),
    )


def reconcile_layers(
    flights: DataFrame, lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Reconcile monthly row counts across layers, including deleted, unmatched and fan-out rows.

    The number of fact rows per silver row is the product of its three codes' match counts, so a
    single pass over bronze covers all layers.
    """
    fan_out = F.lit(1)
    for role in ROLES:
        grouped = lookups[role.dimension].groupBy(
            F.col("iata_code").alias(role.code_column)
        )
        match_counts = grouped.agg(F.count("*").alias(f"{role.name}_matches"))
        flights = flights.join(match_counts, role.code_column, "left")
        fan_out = fan_out * F.coalesce(f"{role.name}_matches", F.lit(0))
    in_silver = ~is_missing_actual_time()
    fact_row_count = F.col("fact_rows")
    return (
        flights.withColumn("fact_rows", F.when(in_silver, fan_out).otherwise(0))
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(~in_silver).alias("deleted_rows"),
            F.count_if(in_silver).alias("silver_rows"),
            F.count_if(in_silver & (fact_row_count == 0)).alias("unmatched_rows"),
            F.sum(F.greatest(fact_row_count - 1, F.lit(0))).alias("extra_rows"),
            F.sum(fact_row_count).alias("fact_rows"),
        )
    )


def _normalize_code(code: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def _read_lookup_tables(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    return {
        dimension: read_raw(spark, data_dir, dimension.source)
        for dimension in DIMENSIONS
    }


@entry_point
def unmatched_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airline and airport codes that drop or duplicate flights in the fact table."""
    return find_unmatched_codes(
        read_raw(spark, data_dir, "flights"), _read_lookup_tables(spark, data_dir)
    )


@entry_point
def unknown_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known airport code for each unknown origin code."""
    flights, airports = (
        read_raw(spark, data_dir, name) for name in ("flights", "airports")
    )
    return suggest_origin_codes(flights, airports)


@entry_point
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts across the bronze, silver and fact tables."""
    return reconcile_layers(
        read_raw(spark, data_dir, "flights"), _read_lookup_tables(spark, data_dir)
    )
