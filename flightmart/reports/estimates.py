"""Low-cost approximate aggregations for dashboards, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.operators.profile import distinct_sketch
from flightmart.operators.sizing import partial_agg_bucket
from flightmart.reports.operations import PERCENTILES
from flightmart.sources.raw import read_raw
from flightmart.tables.versioned import create_temp_table

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# With this many counters, the sketch's error for a route count is below 0.04% of all rows.
ROUTE_COUNTERS = 10_000

# Midpoint of 0.1% and 0.2%: even with the sketch error, routes above 0.2% are always reported
# and routes below 0.1% never are.
BUSY_ROUTE_SHARE = 0.0015


def aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of tail numbers per origin airport and month."""
    return (
        flights.where("tail_number IS NOT NULL")
        .groupBy("origin_airport", "year", "month")
        .agg(distinct_sketch(F.col("tail_number")).alias("sketch"))
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft at each `grain`: per origin and month, per origin, and overall."""
    group_columns = ["origin_airport", "year", "month"]
    grain = (
        F.when(F.grouping("origin_airport") == 1, "all")
        .when(F.grouping("month") == 1, "airport")
        .otherwise("month")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.groupingSets([group_columns, ["origin_airport"], []], *group_columns)
        .agg(grain.alias("grain"), estimate.alias("aircraft_estimate"))
        .select("grain", *group_columns, "aircraft_estimate")
    )


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Return the exact count and approximate percentiles of arrival delays by airline and month."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("arrival_delay", probabilities, QUANTILE_ACCURACY)
    return (
        flights.where("arrival_delay IS NOT NULL")
        .groupBy("airline", "year", "month")
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def find_busy_routes(flights: DataFrame) -> DataFrame:
    """Find routes estimated to account for at least `BUSY_ROUTE_SHARE` of all rows, in one pass."""
    origin = F.col("origin_airport")
    destination = F.col("destination_airport")
    # The sketch counts strings. Hex-encode the codes so they cannot contain the delimiter.
    route_key = F.concat(F.hex(origin), F.lit("-"), F.hex(destination))
    top_k = int(1 / BUSY_ROUTE_SHARE) * 2
    top_routes = (
        flights.where(origin.isNotNull() & destination.isNotNull())
        .select(route_key.alias("route"), partial_agg_bucket().alias("lane"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {ROUTE_COUNTERS}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would yield one.
        .groupBy(F.lit("all lanes"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {ROUTE_COUNTERS}) AS sketch"),
            F.sum("rows").alias("total"),
        )
        .selectExpr("total", f"approx_top_k_estimate(sketch, {top_k}) AS top")
    )
    route_parts = F.split("item", "-")
    return (
        top_routes.select("total", F.inline("top"))
        .where(F.col("count") >= BUSY_ROUTE_SHARE * F.col("total"))
        .select(
            F.unhex(route_parts[0]).cast("string").alias("origin_airport"),
            F.unhex(route_parts[1]).cast("string").alias("destination_airport"),
            F.col("count").alias("flight_estimate"),
        )
    )


@entry_point
def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store aircraft sketches per airport and month, then estimate distinct counts from them."""
    sketches = aircraft_sketches(read_raw(spark, data_dir, "flights"))
    return estimate_distinct_aircraft(
        create_temp_table(spark, "aircraft_sketches").replace(sketches).read()
    )


@entry_point
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's monthly median and tail arrival delays."""
    return estimate_delay_quantiles(read_raw(spark, data_dir, "flights"))


@entry_point
def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest routes with a top-k sketch instead of counting every route."""
    return find_busy_routes(read_raw(spark, data_dir, "flights"))
