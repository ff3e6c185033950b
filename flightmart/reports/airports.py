"""Time-series reports for airports.

Flights are pre-aggregated by airport and day (or minute) before window functions are applied,
so window partition size is bounded by the date range regardless of flight volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import (
    is_late,
    deduplicate_flights,
    was_cancelled,
    with_scheduled_departure_minute,
    with_flight_date,
)
from flightmart.functions.clocks import MINUTES_PER_DAY
from flightmart.functions.dates import minute_to_timestamp, period_number
from flightmart.sources.raw import read_raw


def compute_rolling_delays(flights: DataFrame) -> DataFrame:
    """Compute the daily and trailing 7-day mean departure delay for each airport."""
    departures = with_flight_date(
        flights.dropna(subset=["origin_airport", "departure_delay"])
    )
    daily_totals = (
        deduplicate_flights(
            departures, "origin_airport", "flight_date", "departure_delay"
        )
        .groupBy("origin_airport", "flight_date")
        .agg(
            F.count("*").alias("day_flights"), F.sum("departure_delay").alias("minutes")
        )
    )
    date_window = Window.partitionBy("origin_airport").orderBy(
        F.unix_date("flight_date")
    )
    week_window = date_window.rangeBetween(-6, 0)
    week_flights = F.sum("day_flights").over(week_window)
    return daily_totals.select(
        "origin_airport",
        "flight_date",
        "day_flights",
        (F.col("minutes") / F.col("day_flights")).alias("day_mean_delay"),
        week_flights.alias("week_flights"),
        (F.sum("minutes").over(week_window) / week_flights).alias("week_mean_delay"),
    )


def find_disruption_streaks(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find consecutive days when at least half of an airport's departures were late or cancelled."""
    departures = with_flight_date(flights.where("origin_airport IS NOT NULL"))
    is_disrupted = (was_cancelled() | is_late("departure_delay")).alias("hit")
    disrupted_days = (
        deduplicate_flights(departures, "origin_airport", "flight_date", is_disrupted)
        .groupBy("origin_airport", "flight_date")
        .agg(F.count("*").alias("flights"), F.count_if("hit").alias("hits"))
        .where("2 * hits >= flights")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    date_window = Window.partitionBy("origin_airport").orderBy("flight_date")
    streak_id = F.unix_date("flight_date") - F.row_number().over(date_window)
    return (
        disrupted_days.withColumn("spell", streak_id)
        .groupBy("origin_airport", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("flights").alias("flight_count"),
            F.sum("hits").alias("hit_flights"),
        )
        .where(F.col("day_count") >= min_days)
        .drop("spell")
    )


def find_busiest_hours(flights: DataFrame) -> DataFrame:
    """Find each airport's earliest 60-minute window with the most scheduled departures and arrivals."""
    arrival_minute = F.when(
        F.col("scheduled_time") > 0, F.col("due") + F.col("scheduled_time")
    )
    movement_columns = ("origin_airport", "due", "destination_airport", "lands")
    minute_counts = (
        deduplicate_flights(
            with_scheduled_departure_minute(flights).withColumn(
                "lands", arrival_minute
            ),
            *movement_columns
        )
        .select(F.stack(F.lit(2), *movement_columns).alias("airport_code", "minute"))
        .dropna()
        .groupBy("airport_code", "minute")
        .agg(F.count("*").alias("movements"))
    )
    # Partition by day, overlapping the next day's first hour so frames can span midnight.
    event_day = period_number(F.col("minute"), MINUTES_PER_DAY)
    partition_days = F.sequence(
        period_number(F.col("minute") - 59, MINUTES_PER_DAY), event_day
    )
    hour_window = (
        Window.partitionBy("airport_code", "day").orderBy("minute").rangeBetween(0, 59)
    )
    rolling_counts = (
        minute_counts.withColumn("day", F.explode(partition_days))
        .withColumn("in_hour", F.sum("movements").over(hour_window))
        .where(F.col("day") == event_day)
    )
    peak_minute = F.min_by("minute", F.struct(-F.col("in_hour"), "minute"))
    return rolling_counts.groupBy("airport_code").agg(
        minute_to_timestamp(peak_minute).alias("peak_start"),
        F.max("in_hour").alias("peak_movements"),
        F.sum("movements").alias("total_movements"),
    )


@entry_point
def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily mean departure delay with its trailing 7-day mean."""
    return compute_rolling_delays(read_raw(spark, data_dir, "flights"))


@entry_point
def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive disrupted days at each airport, such as during a storm."""
    return find_disruption_streaks(read_raw(spark, data_dir, "flights"))


@entry_point
def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest 60-minute window."""
    return find_busiest_hours(read_raw(spark, data_dir, "flights"))
