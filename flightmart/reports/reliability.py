"""Data reliability reports: days with missing records and restated monthly metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import is_late, deduplicate_flights, with_flight_date
from flightmart.plans.events import EVENT_ORDER, WITHDRAWN, read_all_events
from flightmart.sources.raw import read_raw
from flightmart.workspace import checkpoint_eagerly


def find_low_volume_days(flights: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Find days when an airline has fewer than half of its `usual_flights`, including none.

    The baseline is the mean for the same weekday over the previous `lookback_weeks`, starting from
    the earliest of those days on which the airline flew. Every airline is checked up to the table's
    last date. Dates with no flights in the preceding week are outliers and cannot be that cutoff.
    """
    dated_flights = with_flight_date(flights.where("airline IS NOT NULL"))
    group_cols = ("airline", "flight_date")
    daily_counts = checkpoint_eagerly(
        deduplicate_flights(dated_flights, *group_cols).groupBy(*group_cols).count()
    )
    dates = daily_counts.select("flight_date").distinct()
    following_week = F.sequence(
        F.date_add("flight_date", 1), F.date_add("flight_date", 7)
    )
    cutoff_date = dates.intersect(dates.select(F.explode(following_week))).agg(
        F.max("flight_date")
    )

    # Explode each daily count into the following weeks so that days with no records get a row.
    weeks_later = F.col("weeks_later")
    baseline = F.try_divide(_sum_if("count", weeks_later > 0), F.max(weeks_later))
    return (
        daily_counts.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .withColumn("flight_date", F.date_add("flight_date", 7 * weeks_later))
        .where(F.col("flight_date") <= cutoff_date.scalar())
        .groupBy(*group_cols)
        .agg(
            _sum_if("count", weeks_later == 0).alias("flight_count"),
            baseline.alias("usual_flights"),
        )
        .where("2 * flight_count < usual_flights")
    )


def compute_restatements(events: DataFrame) -> DataFrame:
    """Compare first-reported and current flight and late-arrival counts by airline and month.

    A flight's first version is its earliest original record or correction. Its current version is
    its latest event, unless that is a withdrawal. Corrections can change its month or airline.
    """
    group_cols = ("airline", "year", "month")
    sort_key = F.struct(*EVENT_ORDER)
    is_report = F.col("event_rank") != WITHDRAWN
    report = F.when(
        is_report, F.struct(*group_cols, is_late("arrival_delay").alias("late"))
    )
    is_final = F.col("stage") == "final"
    arrived_late = F.col("report.late")
    first_share = F.try_divide("first_late", "first_flights")
    final_share = F.try_divide("final_late", "final_flights")
    return (
        events.groupBy("flight_id")
        .agg(
            F.min_by(report, F.when(is_report, sort_key)).alias("first"),
            F.max_by(report, sort_key).alias("final"),
        )
        .unpivot([], ["first", "final"], "stage", "report")
        .where("report IS NOT NULL")
        .groupBy(*[F.col("report")[name].alias(name) for name in group_cols])
        .agg(
            F.count_if(~is_final).alias("first_flights"),
            F.count_if(~is_final & arrived_late).alias("first_late"),
            F.count_if(is_final).alias("final_flights"),
            F.count_if(is_final & arrived_late).alias("final_late"),
        )
        .withColumn("late_share_change", final_share - first_share)
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


@entry_point
def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an airline reported unusually few flights, e.g. due to a missing file."""
    return find_low_volume_days(read_raw(spark, data_dir, "flights"))


@entry_point
def restated_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how corrections and withdrawals changed each airline's monthly late-arrival share."""
    return compute_restatements(read_all_events(spark, data_dir))
