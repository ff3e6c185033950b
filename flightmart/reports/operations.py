"""Reports on delays, cancellations and late-arriving records that need no dimension joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import (
    is_late,
    deduplicate_flights,
    was_cancelled,
    was_flown,
    with_flight_date,
)
from flightmart.functions.clocks import clock_hour
from flightmart.plans.silver import silver_rows
from flightmart.sources.raw import read_raw

# Cancellation reasons: airline, weather, air system, security.
CANCELLATION_REASONS = ("A", "B", "C", "D")

PERCENTILES = (50, 90, 99)


def summarize_delays_by_weekday_and_hour(silver: DataFrame) -> DataFrame:
    """Return flight count, late departures and mean delay by weekday name and scheduled hour."""
    hour = clock_hour("scheduled_departure").alias("departure_hour")
    return silver.groupBy("day_of_week_name", hour).agg(
        F.count("*").alias("flight_count"),
        F.count_if(is_late("departure_delay")).alias("late_flights"),
        F.avg("departure_delay").alias("mean_departure_delay"),
    )


def summarize_cancellations(flights: DataFrame) -> DataFrame:
    """Count flights, diversions, and cancellations by reason for each airline and month."""
    reason = F.col("cancellation_reason")
    reason_filters = {
        f"reason_{code.lower()}": reason == code for code in CANCELLATION_REASONS
    }
    reason_filters["reason_other"] = reason.isNull() | ~reason.isin(
        *CANCELLATION_REASONS
    )
    group_cols = ("airline", "year", "month")
    return (
        deduplicate_flights(flights, *group_cols, "cancelled", "diverted", reason)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(was_cancelled()).alias("cancelled_flights"),
            F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
            *[
                F.count_if(was_cancelled() & cond).alias(name)
                for name, cond in reason_filters.items()
            ],
        )
        .withColumn(
            "cancelled_share", F.col("cancelled_flights") / F.col("flight_count")
        )
    )


def compute_delivery_lags(flights: DataFrame) -> DataFrame:
    """Return each airline's flight count and cumulative share by days from flight to receipt."""
    lag_days = F.datediff(F.col("received_at").cast("date"), "flight_date").alias(
        "lag_days"
    )
    window = Window.partitionBy("airline")
    flight_total = F.sum("flight_count")
    cumulative_share = flight_total.over(
        window.orderBy("lag_days")
    ) / flight_total.over(window)
    return (
        deduplicate_flights(with_flight_date(flights), "airline", lag_days)
        .groupBy("airline", "lag_days")
        .agg(F.count("*").alias("flight_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def compute_route_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of arrival delay for each route.

    Uses a histogram, whose size depends on the range of delays rather than the number of flights.
    """
    route_cols = ("origin_airport", "destination_airport")
    route_window = Window.partitionBy(*route_cols)
    histogram = (
        deduplicate_flights(
            flights.dropna(subset=[*route_cols, "arrival_delay"]),
            *route_cols,
            "arrival_delay",
        )
        .groupBy(*route_cols, "arrival_delay")
        .count()
        .withColumn(
            "so_far", F.sum("count").over(route_window.orderBy("arrival_delay"))
        )
        .withColumn("total", F.sum("count").over(route_window))
    )
    delay = F.col("arrival_delay")
    running_count = F.col("so_far")
    total = F.col("total")
    return histogram.groupBy(*route_cols).agg(
        F.sum("count").alias("flight_count"),
        *[
            F.min(F.when(100 * running_count >= p * total, delay)).alias(f"p{p}")
            for p in percentiles
        ],
        F.max(delay).alias("max_delay"),
    )


def compute_schedule_padding(flights: DataFrame) -> DataFrame:
    """Return mean scheduled time, mean padding and recovered flights by airline and route.

    Padding is departure delay minus arrival delay. `recovered_flights` counts flights that
    departed late but arrived on time.
    """
    group_cols = ("airline", "origin_airport", "destination_airport")
    delay_cols = ("departure_delay", "arrival_delay")
    valid_flights = flights.where(was_flown() & (F.col("scheduled_time") > 0)).dropna(
        subset=list(delay_cols)
    )
    padding_minutes = F.col("departure_delay").cast("long") - F.col("arrival_delay")
    departed_late = is_late("departure_delay")
    return (
        deduplicate_flights(valid_flights, *group_cols, "scheduled_time", *delay_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("flight_count"),
            F.avg("scheduled_time").alias("mean_planned_minutes"),
            F.avg(padding_minutes).alias("mean_padding_minutes"),
            F.count_if(departed_late).alias("late_departures"),
            F.count_if(departed_late & ~is_late("arrival_delay")).alias(
                "recovered_flights"
            ),
        )
    )


@entry_point
def weekday_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show departure delays by weekday name and scheduled hour."""
    return summarize_delays_by_weekday_and_hour(
        silver_rows(read_raw(spark, data_dir, "flights"))
    )


@entry_point
def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cancellations from bronze, since silver drops most cancelled flights."""
    return summarize_cancellations(read_raw(spark, data_dir, "flights"))


@entry_point
def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long each airline's records take to arrive, to decide when a month is complete."""
    return compute_delivery_lags(read_raw(spark, data_dir, "flights"))


@entry_point
def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact median and tail percentiles of arrival delay for each route."""
    return compute_route_percentiles(read_raw(spark, data_dir, "flights"))


@entry_point
def schedule_padding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schedule padding and late departures that arrived on time, by airline and route."""
    return compute_schedule_padding(read_raw(spark, data_dir, "flights"))
