"""Experiment tracking: a table of model runs with their parameters, metrics and saved models."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import partial
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.models.delays import (
    TEST_START_DATE,
    RISK_FEATURES,
    fit_risk_model,
    labelled_flights,
    split_by_date,
    with_late_probability,
)
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import read_raw
from flightmart.storage import unique_name
from flightmart.tables.versioned import VersionedTable
from flightmart.workspace import get_stable_folder, scratch_copy

_RUN_SCHEMA = (
    "run_id string, candidate string, parameters map<string, string>, finished_at timestamp, "
    "scored_flights bigint, log_loss double, brier_score double, model_path string"
)


@dataclass(frozen=True)
class Candidate:
    """Features and hyperparameters for `fit_risk_model`."""

    features: tuple[str, ...]
    shrinkage: float = 20.0


CANDIDATES = {
    "airline": Candidate(("airline",)),
    "airline_and_hour": Candidate(("airline", "hour", "day_progress")),
    "whole_schedule": Candidate(RISK_FEATURES),
}


class Experiment:
    """The experiment `name` under `root`. Created if missing; otherwise new runs are appended."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.name = name
        self._folder = f"{root.rstrip('/')}/{name}"
        self._runs = VersionedTable(spark, f"{self._folder}/runs").declare(_RUN_SCHEMA)
        self._one_writer = Lock()

    def record(
        self,
        candidate: str,
        parameters: Mapping[str, object],
        model: PipelineModel,
        test_df: DataFrame,
    ) -> None:
        """Evaluate a risk model on held-out flights, save the model and log the run."""
        probability = F.col("late_probability")
        was_late = F.col("was_late")
        true_class_prob = F.when(was_late, probability).otherwise(1 - probability)
        metrics = (
            with_late_probability(model, test_df)
            .agg(
                F.count("*"),
                F.avg(-F.log(F.greatest(true_class_prob, F.lit(1e-15)))),
                F.avg((1 - true_class_prob) ** 2),
            )
            .first()
        )
        run_id = unique_name()
        model_path = f"{self._folder}/models/{run_id}"
        model.save(model_path)
        serialized_params = {name: str(value) for name, value in parameters.items()}
        run = (
            run_id,
            candidate,
            serialized_params,
            datetime.now(UTC),
            *metrics,
            model_path,
        )
        with self._one_writer:
            self._runs.append(create_literal_df(self._runs.spark, [run], _RUN_SCHEMA))

    def runs(self) -> DataFrame:
        """Return all runs, with `is_best` marking the one with the lowest log loss."""
        best_run = self._best_run()
        is_best = F.col("run_id").eqNullSafe(best_run.run_id if best_run else None)
        return self._runs.read().withColumn("is_best", is_best)

    def best_model(self) -> PipelineModel:
        best_run = self._best_run()
        if best_run is None:
            raise LookupError(f"the experiment {self.name} has no runs")
        return PipelineModel.load(best_run.model_path)

    def _best_run(self) -> Row | None:
        return (
            self._runs.read()
            .orderBy(F.asc_nulls_last("log_loss"), "finished_at")
            .first()
        )


def compare_risk_models(
    flights: DataFrame,
    experiment: Experiment,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    test_start_date: date = TEST_START_DATE,
) -> None:
    """Train each candidate on flights before `test_start_date` and log its metrics on the rest."""
    with scratch_copy(labelled_flights(flights)) as labelled_df:
        train_df, test_df = split_by_date(labelled_df, test_start_date)

        def run_candidate(name: str, candidate: Candidate) -> None:
            model = fit_risk_model(train_df, candidate.features, candidate.shrinkage)
            parameters = {**asdict(candidate), "first_scored_date": test_start_date}
            experiment.record(name, parameters, model, test_df)

        run_concurrently(
            flights.sparkSession,
            *[partial(run_candidate, *item) for item in candidates.items()],
        )


@entry_point
def delay_model_experiment(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    name: str = "late_arrivals",
) -> DataFrame:
    """Compare late-arrival models on held-out months in a named experiment; return all its runs.

    `root` defaults to a stable folder per `data_dir` in the shared workspace, so experiments
    persist across calls.
    """
    root = root or get_stable_folder(spark, "experiments", data_dir)
    experiment = Experiment(spark, root, name)
    compare_risk_models(read_raw(spark, data_dir, "flights"), experiment)
    runs = experiment.runs().withColumn("parameters", F.to_json("parameters"))
    return runs.select(F.lit(experiment.name).alias("experiment"), "*")
