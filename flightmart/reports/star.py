"""Star schema reports. The fact table is pre-aggregated by key before joining dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import is_late
from flightmart.functions.geo import great_circle_km
from flightmart.plans.fact import AIRLINE, DESTINATION, ORIGIN, Star
from flightmart.schemas import DELAY_CAUSES


def rank_airlines_by_punctuality(star: Star) -> DataFrame:
    """Rank airlines by on-time share within each month, with flight count and mean delay."""
    totals_by_key = (
        star.fact.where("arrival_delay IS NOT NULL")
        .groupBy("year", "month", "airline", AIRLINE.key_column)
        .agg(
            *_totals("arrival_delay"),
            F.count_if(~is_late("arrival_delay")).alias("on_time"),
        )
    )
    rank_window = Window.partitionBy("year", "month").orderBy(F.desc("on_time_share"))
    return (
        star.describe(totals_by_key, AIRLINE, airline_name="airline")
        .groupBy("year", "month", "airline", "airline_name")
        .agg(
            F.sum("flights").alias("flight_count"),
            (F.sum("on_time") / F.sum("flights")).alias("on_time_share"),
            _mean_delay().alias("mean_arrival_delay"),
        )
        .withColumn("month_rank", F.rank().over(rank_window))
    )


def summarize_delay_causes(fact: DataFrame) -> DataFrame:
    """Return each airline's delay minutes, affected flights and share of minutes by cause."""
    minutes = {
        cause: F.coalesce(F.sum(column), F.lit(0))
        for cause, column in DELAY_CAUSES.items()
    }
    total_minutes = sum(minutes.values())
    cause_structs = [
        F.struct(
            F.lit(cause).alias("cause"),
            minutes[cause].alias("delay_minutes"),
            F.count_if(F.col(column) > 0).alias("affected_flights"),
            F.try_divide(minutes[cause], total_minutes).alias("minute_share"),
        )
        for cause, column in DELAY_CAUSES.items()
    ]
    per_airline = fact.groupBy("airline").agg(F.array(*cause_structs).alias("causes"))
    return per_airline.select("airline", F.inline("causes"))


def roll_up_by_geography(star: Star) -> DataFrame:
    """Roll up departures by origin airport, state, country and overall; `grain` names the level."""
    totals_by_key = star.fact.groupBy(
        ORIGIN.key_column, "origin_airport", "airline"
    ).agg(*_totals("departure_delay"))
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("state") == 1, "country")
        .when(F.grouping("origin_airport") == 1, "state")
        .otherwise("airport")
    )
    totals = (
        star.describe(totals_by_key, ORIGIN, country="country", state="state")
        .rollup("country", "state", "origin_airport")
        .agg(
            F.sum("flights").alias("flight_count"),
            _mean_delay().alias("mean_departure_delay"),
            F.count_distinct("airline").alias("airline_count"),
            grain.alias("grain"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def summarize_traffic_between_states(star: Star) -> DataFrame:
    """Return flight count, mean arrival delay and mean distance by origin and destination state."""
    routes = star.fact.groupBy(ORIGIN.key_column, DESTINATION.key_column).agg(
        *_totals("arrival_delay")
    )
    roles = (ORIGIN, DESTINATION)
    for role in roles:
        dim_cols = ("country", "state", "latitude", "longitude")
        routes = star.describe(
            routes, role, **{f"{role.name}_{name}": name for name in dim_cols}
        )
    distance_km = great_circle_km(
        *[
            F.col(f"{role.name}_{name}")
            for role in roles
            for name in ("latitude", "longitude")
        ]
    )
    flight_count = F.col("flights")
    flights_with_distance = F.when(F.col("km").isNotNull(), flight_count)
    return (
        routes.withColumn("km", distance_km)
        .groupBy(
            *[f"{role.name}_{name}" for role in roles for name in ("country", "state")]
        )
        .agg(
            F.sum(flight_count).alias("flight_count"),
            _mean_delay().alias("mean_arrival_delay"),
            (F.sum(F.col("km") * flight_count) / F.sum(flights_with_distance)).alias(
                "mean_km"
            ),
        )
    )


def find_worst_routes(
    fact: DataFrame, per_airline: int = 5, min_flights: int = 5
) -> DataFrame:
    """Return each airline's worst routes by mean arrival delay, with at least `min_flights`."""
    route_cols = ("origin_airport", "destination_airport")
    rank_window = Window.partitionBy("airline").orderBy(
        F.desc("mean_arrival_delay"), *route_cols
    )
    return (
        fact.where("arrival_delay IS NOT NULL")
        .groupBy("airline", *route_cols)
        .agg(
            F.count("*").alias("flight_count"),
            F.avg("arrival_delay").alias("mean_arrival_delay"),
        )
        .where(F.col("flight_count") >= min_flights)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= per_airline)
        .select(
            "airline", "route_rank", *route_cols, "flight_count", "mean_arrival_delay"
        )
    )


def _totals(delay_col: str) -> list[Column]:
    """Return additive partial aggregates, from which `_mean_delay` computes the mean."""
    return [
        F.count("*").alias("flights"),
        F.count(delay_col).alias("delay_count"),
        F.sum(delay_col).alias("delay_sum"),
    ]


def _mean_delay() -> Column:
    return F.try_divide(F.sum("delay_sum"), F.sum("delay_count"))


@entry_point
def airline_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the airlines by on-time arrivals in each month."""
    return rank_airlines_by_punctuality(Star.from_raw(spark, data_dir))


@entry_point
def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by the five recorded causes."""
    return summarize_delay_causes(Star.from_raw(spark, data_dir).fact)


@entry_point
def geography_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up departures and delays by origin airport, state, country and overall."""
    return roll_up_by_geography(Star.from_raw(spark, data_dir))


@entry_point
def state_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, delay and distance between states."""
    return summarize_traffic_between_states(Star.from_raw(spark, data_dir))


@entry_point
def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airline's five routes with the highest mean arrival delay."""
    return find_worst_routes(Star.from_raw(spark, data_dir).fact)
