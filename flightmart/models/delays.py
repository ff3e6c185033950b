"""Models that predict late-arrival risk from the schedule, and arrival delay after departure.

Each is one MLlib pipeline from flight columns to a prediction, so a saved model is self-contained.
Categorical features are hashed: no vocabulary is needed, and null or unseen values score normally.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import is_late, deduplicate_flights, with_flight_date
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import read_raw
from flightmart.workspace import scratch_copy, new_work_folder

TEST_START_DATE = date(2024, 10, 1)

SCHEDULE_COLUMNS = (
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_time",
)

RISK_FEATURES = (
    "airline",
    "origin_airport",
    "destination_airport",
    "hour",
    "day_progress",
)
DELAY_FEATURES = ("airline", "planned_hours")

# Delays accumulate over the operating day, which starts at 05:00. Scheduled duration is limited
# to a plausible range so that invalid values can't distort a prediction much.
_DERIVED_FEATURES_SQL = """
    SELECT *,
        string(least(scheduled_departure DIV 100, 24)) AS hour,
        double(coalesce(pmod(scheduled_departure DIV 100 - 5, 24), 9) / 6) AS day_progress,
        double(if(scheduled_time > 0, least(scheduled_time, 1200), 120) / 60) AS planned_hours
    FROM __THIS__
"""

# Clip the training label (minutes gained or lost in flight) to this magnitude. This keeps the fit
# close to the median, which reduces the absolute error.
_MAX_GAIN = 25


def labelled_flights(flights: DataFrame, *required_cols: str) -> DataFrame:
    """Return deduplicated flights with a date, arrival delay and `required_cols`; add `was_late`."""
    valid_df = with_flight_date(
        flights.dropna(subset=["arrival_delay", *required_cols])
    )
    examples = deduplicate_flights(
        valid_df, "flight_date", *SCHEDULE_COLUMNS, *required_cols, "arrival_delay"
    )
    return examples.withColumn("was_late", is_late("arrival_delay"))


def split_by_date(
    examples: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split flights into those before `cutoff_date` and those on or after it."""
    is_before_cutoff = F.col("flight_date") < F.lit(cutoff_date.isoformat()).cast(
        "date"
    )
    return examples.where(is_before_cutoff), examples.where(~is_before_cutoff)


def fit_risk_model(
    train_df: DataFrame,
    features: Sequence[str] = RISK_FEATURES,
    l2_penalty: float = 20.0,
) -> PipelineModel:
    """Fit a logistic regression that predicts `was_late`.

    Flights with the same features and label are aggregated into weighted rows, so iteration cost
    scales with the schedule rather than the flight count. `l2_penalty` doesn't grow with the data:
    rare categories are shrunk towards the average, while frequent ones are barely affected.
    """
    feature_transformer = SQLTransformer(statement=_DERIVED_FEATURES_SQL)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 14
    )
    # Add one dummy row per class as a prior, so the model can be fitted on any training period.
    prior = create_literal_df(
        train_df.sparkSession, [(True,), (False,)], "was_late boolean"
    )
    weighted_df = (
        feature_transformer.transform(
            train_df.unionByName(prior, allowMissingColumns=True)
        )
        .groupBy(*features, F.col("was_late").cast("double").alias("label"))
        .agg(F.count("*").alias("flights"))
    )
    with scratch_copy(weighted_df) as counts:
        regression = LogisticRegression(
            weightCol="flights",
            regParam=l2_penalty / counts.agg(F.sum("flights")).first()[0],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return PipelineModel(
            [feature_transformer, hasher, regression.fit(hasher.transform(counts))]
        )


def with_late_probability(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add `late_probability` using a model from `fit_risk_model`."""
    probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
    return model.transform(flights).select(*flights.columns, probability)


def fit_delay_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression that predicts the minutes gained or lost after departure."""
    delay_change = F.col("arrival_delay").cast("double") - F.col("departure_delay")
    label = F.greatest(F.lit(-_MAX_GAIN), F.least(delay_change, F.lit(_MAX_GAIN)))
    # Add one dummy row with label 0 as a prior, so the model can be fitted on any training period.
    prior = create_literal_df(train_df.sparkSession, [(0.0,)], "label double")
    stages = [
        SQLTransformer(statement=_DERIVED_FEATURES_SQL),
        FeatureHasher(
            inputCols=list(DELAY_FEATURES), outputCol="features", numFeatures=256
        ),
        LinearRegression(regParam=0.1, solver="normal"),
    ]
    labelled_df = train_df.withColumn("label", label).unionByName(
        prior, allowMissingColumns=True
    )
    return Pipeline(stages=stages).fit(labelled_df)


def with_predicted_delay(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add `predicted_delay` in minutes using a model from `fit_delay_model`."""
    predicted = (F.col("departure_delay") + F.col("prediction")).alias(
        "predicted_delay"
    )
    return model.transform(flights).select(*flights.columns, predicted)


def save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new path and reload it."""
    model.save(path)
    return PipelineModel.load(path)


@entry_point
def late_arrival_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk model on earlier flights, save it, and return scores for the test period."""
    examples = labelled_flights(read_raw(spark, data_dir, "flights"))
    train_df, test_df = split_by_date(examples, TEST_START_DATE)
    model = save_and_reload_model(
        fit_risk_model(train_df), new_work_folder(spark, "risk_model")
    )
    return with_late_probability(model, test_df).select(
        "flight_id", "was_late", "late_probability"
    )


@entry_point
def arrival_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the delay model on earlier flights, save it, and return test period predictions."""
    examples = labelled_flights(read_raw(spark, data_dir, "flights"), "departure_delay")
    train_df, test_df = split_by_date(examples, TEST_START_DATE)
    model = save_and_reload_model(
        fit_delay_model(train_df), new_work_folder(spark, "delay_model")
    )
    predictions = with_predicted_delay(model, test_df)
    return predictions.select("flight_id", "arrival_delay", "predicted_delay")
