"""Tests that evaluate the models on held-out flights."""

from datetime import date

import numpy as np
import pytest

from flightmart.flights_sql import DISTINCT_FLIGHTS
from flightmart.models import clusters, delays, experiments
from flightmart.sources.raw import read_raw
from tests.builders import flight, make_df
from tests.comparison import assert_rows, run_sql


def split_flights_by_date(data_dir, condition):
    """Split dated flights matching `condition` into train and test pandas DataFrames.

    Both are indexed by flight_id.
    """
    base_query = f"SELECT * FROM ({DISTINCT_FLIGHTS}) WHERE {condition} AND flight_date"
    columns = ["flight_id", "airline", "departure_delay", "arrival_delay"]
    return [
        run_sql(data_dir, f"{base_query} {operator} DATE '2024-10-01'")
        .select(columns)
        .to_pandas()
        .set_index("flight_id")
        .sort_index()
        for operator in ("<", ">=")
    ]


def to_pandas_by_flight_id(df):
    return df.toArrow().to_pandas().set_index("flight_id").sort_index()


def compute_roc_auc(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_risk_model_beats_airline_late_rate_baseline(spark, larger_sample_dir):
    train_df, test_df = split_flights_by_date(
        larger_sample_dir, "arrival_delay IS NOT NULL"
    )
    scored = to_pandas_by_flight_id(delays.late_arrival_risk(spark, larger_sample_dir))
    is_late = test_df.arrival_delay >= 15
    probability = scored.late_probability
    assert scored.was_late.equals(is_late)

    train_is_late = train_df.arrival_delay >= 15
    base_rate = train_is_late.mean()
    airline_rate = test_df.airline.map(
        train_is_late.groupby(train_df.airline).mean()
    ).fillna(base_rate)
    assert compute_roc_auc(probability, is_late) > compute_roc_auc(
        airline_rate, is_late
    )
    assert ((probability - is_late) ** 2).mean() < ((base_rate - is_late) ** 2).mean()


def test_delay_model_beats_departure_delay_baseline(spark, larger_sample_dir):
    condition = "arrival_delay IS NOT NULL AND departure_delay IS NOT NULL"
    _, test_df = split_flights_by_date(larger_sample_dir, condition)
    scored = to_pandas_by_flight_id(
        delays.arrival_delay_estimate(spark, larger_sample_dir)
    )
    assert scored.arrival_delay.equals(test_df.arrival_delay)

    mae = (scored.predicted_delay - test_df.arrival_delay).abs().mean()
    assert mae < (test_df.departure_delay - test_df.arrival_delay).abs().mean()


def test_edge_case_flights_get_finite_scores(spark, odd_dir):
    risks = to_pandas_by_flight_id(
        delays.late_arrival_risk(spark, odd_dir)
    ).late_probability
    estimates = to_pandas_by_flight_id(
        delays.arrival_delay_estimate(spark, odd_dir)
    ).predicted_delay
    assert len(risks) and risks.between(0, 1).all()
    assert len(estimates) and np.isfinite(estimates).all()


def test_airports_are_assigned_to_nearest_centroid(spark, larger_sample_dir):
    result = (
        clusters.airport_delay_clusters(spark, larger_sample_dir).toArrow().to_pandas()
    )
    points = result[clusters.CAUSE_SHARE_COLUMNS].to_numpy()
    centroids = result.groupby("cluster_id")[clusters.CAUSE_SHARE_COLUMNS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert result.origin_airport.is_unique and np.allclose(points.sum(axis=1), 1)
    assert np.allclose(
        distances[result.index, result.cluster_id], distances.min(axis=1)
    )


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark):
    flights = [
        flight(1, origin_airport="AAA", weather_delay=30, airline_delay=10),
        flight(2, origin_airport="BBB", weather_delay=3),
        *[flight(3, origin_airport="BBB", airline_delay=1)] * 2,
        flight(4, origin_airport="CCC", security_delay=20),
        flight(5, origin_airport="DDD", security_delay=0),
        flight(6, origin_airport=None, security_delay=9),
    ]
    result = clusters.with_clusters(
        clusters.compute_delay_cause_shares(make_df(spark, flights))
    )
    mostly_weather = (0.0, 0.0, 0.25, 0.0, 0.75)
    security_only = (0.0, 1.0, 0.0, 0.0, 0.0)
    assert_rows(
        result.drop("cluster_id"),
        [("AAA", *mostly_weather), ("BBB", *mostly_weather), ("CCC", *security_only)],
    )
    cluster_ids = [row.cluster_id for row in sorted(result.collect())]
    assert cluster_ids in ([0, 0, 1], [1, 1, 0])


def test_experiment_resumes_and_persists_best_model(spark, sample_dir, tmp_path):
    flights = read_raw(spark, sample_dir, "flights")
    with pytest.raises(LookupError):
        experiments.Experiment(spark, str(tmp_path), "trial").best_model()
    for feature in ("airline", "hour"):
        experiment = experiments.Experiment(spark, str(tmp_path), "trial")
        candidates = {feature: experiments.Candidate((feature,))}
        experiments.compare_risk_models(
            flights, experiment, candidates, date(2024, 7, 1)
        )

    runs = experiment.runs().orderBy("log_loss").collect()
    assert [run.is_best for run in runs] == [True, False]
    _, test_df = delays.split_by_date(
        delays.labelled_flights(flights), date(2024, 7, 1)
    )
    scored = to_pandas_by_flight_id(
        delays.with_late_probability(experiment.best_model(), test_df)
    )
    brier_score = ((scored.late_probability - scored.was_late) ** 2).mean()
    assert runs[0].scored_flights == len(scored)
    assert runs[0].brier_score == pytest.approx(brier_score)


def test_experiment_job_reuses_existing_experiment(spark, odd_dir, monkeypatch):
    for name in list(experiments.CANDIDATES)[1:]:
        monkeypatch.delitem(experiments.CANDIDATES, name)
    run_counts = [
        experiments.delay_model_experiment(spark, odd_dir, name="again").count()
        for _ in "ab"
    ]
    assert run_counts == [1, 2]
