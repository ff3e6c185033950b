"""Route network graph reports. Flights are aggregated to edges once, before iterating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import (
    deduplicate_flights,
    was_flown,
    with_scheduled_departure_minute,
    with_flight_date,
)
from flightmart.functions.dates import minute_to_timestamp
from flightmart.operators.graph import (
    connected_components,
    earliest_arrivals,
    hop_counts,
    page_rank,
)
from flightmart.reports.connections import MIN_CONNECTION_MINUTES
from flightmart.sources.raw import read_raw
from flightmart.workspace import stage_as_parquet

_EDGE_COLUMNS = {"origin_airport": "src", "destination_airport": "dst"}


def compute_airport_pagerank(flights: DataFrame) -> DataFrame:
    """Return each airport's departure count and PageRank score over all flown legs."""
    routes = _build_weighted_routes(_get_flown_legs(flights))
    departures = routes.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("legs")
    )
    return (
        page_rank(routes)
        .join(departures, "node", "left")
        .select(
            F.col("node").alias("airport_code"),
            F.coalesce("legs", F.lit(0)).alias("departures"),
            "score",
        )
    )


def compute_hops_from_hubs(flights: DataFrame) -> DataFrame:
    """Return the minimum leg count from each airline's busiest origin to each airport it serves."""
    routes = _build_weighted_routes(_get_flown_legs(flights, "airline"), "airline")
    hubs = _find_busiest_origin(routes, "airline")
    return (
        hop_counts(routes, hubs, groups=["airline"])
        .join(hubs.withColumnRenamed("node", "hub_airport"), "airline")
        .selectExpr(
            "airline", "node AS airport_code", "hub_airport", "hops AS leg_count"
        )
    )


def find_monthly_components(flights: DataFrame) -> DataFrame:
    """Return each airport's connected component and its size, per airline and month."""
    group_cols = ["airline", "year", "month"]
    components = connected_components(
        _get_flown_legs(flights, *group_cols), groups=group_cols
    )
    sizes = components.groupBy(*group_cols, "component").agg(
        F.count("*").alias("component_size")
    )
    return components.join(sizes, [*group_cols, "component"]).selectExpr(
        *group_cols,
        "node AS airport_code",
        "component AS component_code",
        "component_size"
    )


def find_fastest_journeys(flights: DataFrame) -> DataFrame:
    """Return the earliest arrival at each airport from the busiest origin, per flight date."""
    valid_flights = flights.where(was_flown() & (F.col("scheduled_time") > 0)).dropna(
        subset=list(_EDGE_COLUMNS)
    )
    timetable = stage_as_parquet(
        deduplicate_flights(
            with_scheduled_departure_minute(
                with_flight_date(valid_flights)
            ).withColumnsRenamed(_EDGE_COLUMNS),
            "flight_date",
            "src",
            "dst",
            F.col("due").alias("leaves"),
            (F.col("due") + F.col("scheduled_time")).alias("arrives"),
        )
        .groupBy("flight_date", "src", "dst", "leaves")
        .agg(F.min("arrives").alias("arrives"), F.count("*").alias("weight")),
        "timetable",
    )
    hub = _find_busiest_origin(timetable).first().node
    arrivals = earliest_arrivals(
        timetable, hub, MIN_CONNECTION_MINUTES, groups=["flight_date"]
    )
    return arrivals.select(
        "flight_date",
        F.col("node").alias("airport_code"),
        minute_to_timestamp(F.col("arrival")).alias("earliest_arrival"),
        F.col("hops").alias("leg_count"),
    )


def _get_flown_legs(flights: DataFrame, *group_cols: str) -> DataFrame:
    """Return flown legs as `src`/`dst` edges, excluding self-loops and nulls in `group_cols`."""
    legs = (
        flights.where(was_flown()).withColumnsRenamed(_EDGE_COLUMNS).where("src != dst")
    )
    return legs.dropna(subset=["src", *group_cols])


def _build_weighted_routes(legs: DataFrame, *group_cols: str) -> DataFrame:
    grouped = deduplicate_flights(legs, *group_cols, "src", "dst").groupBy(
        *group_cols, "src", "dst"
    )
    return stage_as_parquet(grouped.agg(F.count("*").alias("weight")), "routes")


def _find_busiest_origin(routes: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's `node` with the highest outgoing weight; ties go to the smallest code."""
    origins = routes.groupBy(*group_cols, "src").agg(F.sum("weight").alias("weight"))
    busiest = F.min_by("src", F.struct(-F.col("weight"), "src"))
    return origins.groupBy(*group_cols).agg(busiest.alias("node"))


@entry_point
def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank over the full route network."""
    return compute_airport_pagerank(read_raw(spark, data_dir, "flights"))


@entry_point
def fewest_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many legs each airline needs from its main hub to every airport it serves."""
    return compute_hops_from_hubs(read_raw(spark, data_dir, "flights"))


@entry_point
def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's monthly route network."""
    return find_monthly_components(read_raw(spark, data_dir, "flights"))


@entry_point
def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's earliest scheduled arrival at every airport from the busiest hub."""
    return find_fastest_journeys(read_raw(spark, data_dir, "flights"))
