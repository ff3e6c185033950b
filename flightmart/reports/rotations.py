"""Aircraft rotations: each aircraft's sequence of flights and how delays propagate through it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import was_flown, with_scheduled_departure_minute
from flightmart.operators.timeline import Timeline
from flightmart.sources.raw import read_raw

_ORDER = ("due", "flight_id")


def compute_turnarounds(flights: DataFrame) -> DataFrame:
    """For each flown leg, return the aircraft's previous leg, ground time and same-airport flag."""
    scheduled_departure = F.col("due")
    legs = _build_rotation_timeline(
        flights,
        (scheduled_departure + F.col("departure_delay")).alias("left"),
        (scheduled_departure + F.col("scheduled_time") + F.col("arrival_delay")).alias(
            "landed"
        ),
    )
    linked_legs = legs.with_previous(
        "previous", "flight_id", "landed", "destination_airport"
    ).rows()
    return linked_legs.select(
        "flight_id",
        "tail_number",
        F.col("previous.flight_id").alias("previous_flight_id"),
        (F.col("left") - F.col("previous.landed")).alias("ground_minutes"),
        _connects_to_previous_leg().alias("same_airport"),
    )


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Summarize each chain of consecutive knock-on delays by the root flight that caused it.

    A knock-on flight has a late-aircraft delay, and its previous leg arrived late at its origin.
    """
    is_knock_on = F.coalesce(
        (F.col("late_aircraft_delay") > 0)
        & (F.col("previous.arrival_delay") > 0)
        & _connects_to_previous_leg(),
        F.lit(False),
    )
    knock_on_flights = (
        _build_rotation_timeline(flights, "arrival_delay", "late_aircraft_delay")
        .with_previous("previous", "arrival_delay", "destination_airport")
        .with_last_known("root_flight_id", F.when(~is_knock_on, F.col("flight_id")))
        .rows()
        .where(is_knock_on)
    )
    return knock_on_flights.groupBy("root_flight_id", "tail_number").agg(
        F.max_by("flight_id", F.struct(*_ORDER)).alias("last_flight_id"),
        F.count("*").alias("knock_on_flights"),
        F.sum("late_aircraft_delay").alias("knock_on_minutes"),
    )


def _build_rotation_timeline(flights: DataFrame, *columns: Column | str) -> Timeline:
    legs = with_scheduled_departure_minute(
        flights.where(was_flown() & F.col("tail_number").isNotNull())
    ).select("tail_number", *_ORDER, "origin_airport", "destination_airport", *columns)
    return Timeline.of(legs, ["tail_number"], _ORDER)


def _connects_to_previous_leg() -> Column:
    return F.col("previous.destination_airport") == F.col("origin_airport")


@entry_point
def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each flight to the same aircraft's previous flight and compute its ground time."""
    return compute_turnarounds(read_raw(spark, data_dir, "flights"))


@entry_point
def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace knock-on delays in each aircraft's rotation back to the root flight."""
    return find_delay_chains(read_raw(spark, data_dir, "flights"))
