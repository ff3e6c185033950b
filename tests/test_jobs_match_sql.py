"""Tests that every fully deterministic job matches its reference DuckDB SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from flightmart.entry_points import EntryPoint
from flightmart.plans import (
    bronze,
    bronze_sql,
    code_audit,
    code_audit_sql,
    dimensions,
    dimensions_sql,
    fact,
    fact_sql,
    history,
    history_sql,
    integrity,
    integrity_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    quarantine,
    quarantine_sql,
    row_changes,
    row_changes_sql,
    silver,
    silver_sql,
    summary,
    summary_sql,
    versions,
    versions_sql,
    warehouse,
)
from flightmart.reports import (
    airports,
    airports_sql,
    connections,
    connections_sql,
    network,
    network_sql,
    operations,
    operations_sql,
    reliability,
    reliability_sql,
    rotations,
    rotations_sql,
    star,
    star_sql,
)
from flightmart.streaming import (
    changes,
    changes_sql,
    layers,
    layers_sql,
    monitors,
    monitors_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_JOB = {
    airports.airport_disruption_spells: airports_sql.DISRUPTION_STREAKS,
    airports.airport_peak_hour: airports_sql.BUSIEST_HOURS,
    airports.airport_rolling_delay: airports_sql.ROLLING_DELAYS,
    bronze.append_with_new_column: bronze_sql.EVOLVED_SCHEMA_VERSIONS_BY_MONTH,
    bronze.bronze_airlines_load: bronze_sql.BRONZE_AIRLINES,
    bronze.bronze_airports_load: bronze_sql.BRONZE_AIRPORTS,
    bronze.bronze_flights_load: bronze_sql.BRONZE_FLIGHTS,
    bronze.plain_flights_load: bronze_sql.CSV_FLIGHTS_BY_MONTH,
    changes.stream_correction_matches: changes_sql.CORRECTIONS_WITHIN_A_WEEK,
    changes.stream_merge_changes: changes_sql.LATEST_ACTIVE_FLIGHTS,
    code_audit.layer_reconciliation: code_audit_sql.ROWS_PER_LAYER,
    code_audit.unknown_code_suggestions: code_audit_sql.SUGGESTED_ORIGINS,
    code_audit.unmatched_code_audit: code_audit_sql.UNMATCHED_CODES,
    connections.missed_connections: connections_sql.CONNECTION_COUNTS,
    connections.rebooking_options: connections_sql.NEXT_FLIGHTS,
    dimensions.airport_dim_merge: dimensions_sql.UPSERTED_AIRPORT_MEMBERS,
    dimensions.gold_airlines_dim: dimensions_sql.AIRLINE_MEMBERS,
    dimensions.gold_airports_dim: dimensions_sql.AIRPORT_MEMBERS,
    dimensions.service_dim_keys: dimensions_sql.SERVICE_MEMBERS,
    fact.fact_incremental_refresh: fact_sql.CORRECTED_FACT,
    fact.fact_with_inferred_members: fact_sql.FACT_WITH_INFERRED_MEMBERS,
    fact.gold_flights_fact: fact_sql.FLIGHT_FACT,
    fact.late_airport_backfill: fact_sql.BACKFILLED_FACT,
    history.fact_as_of_airports: history_sql.AIRPORTS_AS_OF_DEPARTURE,
    history.flight_record_history: history_sql.FLIGHT_REVISIONS,
    integrity.star_integrity_check: integrity_sql.EXPECTED_INTEGRITY_RESULTS,
    layers.incremental_file_load: layers_sql.METRICS_PER_FILE,
    layers.stream_bronze_ingest: layers_sql.STREAMED_BRONZE,
    layers.stream_fact_append: layers_sql.STREAMED_FACT,
    layers.stream_silver_flights: layers_sql.STREAMED_SILVER,
    monitors.stream_aircraft_status: monitors_sql.AIRCRAFT_STATUS,
    monitors.stream_delay_episodes: monitors_sql.DELAY_EPISODES,
    monitors.stream_hourly_airport_delays: monitors_sql.HOURLY_DELAYS,
    network.earliest_arrival_from_hub: network_sql.FASTEST_JOURNEYS,
    network.fewest_legs_from_hub: network_sql.HOPS_FROM_HUBS,
    network.route_network_components: network_sql.MONTHLY_COMPONENTS,
    operations.cancellation_report: operations_sql.CANCELLATIONS,
    operations.delivery_lag_report: operations_sql.DELIVERY_LAGS,
    operations.route_delay_percentiles: operations_sql.ROUTE_PERCENTILES,
    operations.schedule_padding_report: operations_sql.SCHEDULE_PADDING,
    operations.weekday_hour_delays: operations_sql.DELAYS_BY_WEEKDAY_AND_HOUR,
    profiling.column_null_profile: profiling_sql.NULLS_PER_COLUMN,
    profiling.csv_reject_report: profiling_sql.REJECTED_LINES,
    profiling.csv_type_inference: profiling_sql.FIELD_TYPES_PER_FILE,
    profiling.missing_clock_counts: profiling_sql.MISSING_CLOCK_COUNTS,
    profiling.sql_clock_conversion: profiling_sql.CLOCK_VALUES,
    profiling.sql_weekday_audit: profiling_sql.WEEKDAY_AGREEMENT,
    quality.flight_rule_validation: quality_sql.RULE_VIOLATIONS,
    quality.refiled_flight_dedup: quality_sql.DEDUPLICATED_FLIGHTS,
    quarantine.quarantine_replay: quarantine_sql.LINES_AFTER_REPROCESSING,
    reliability.missing_delivery_days: reliability_sql.LOW_VOLUME_DAYS,
    reliability.restated_punctuality: reliability_sql.RESTATEMENTS,
    rotations.aircraft_turnarounds: rotations_sql.TURNAROUNDS,
    rotations.knock_on_delay_chains: rotations_sql.DELAY_CHAINS,
    row_changes.delete_by_condition: row_changes_sql.FLIGHTS_WITHOUT_CLOCKS_BEYOND_MIDNIGHT,
    row_changes.delete_withdrawn_flights: row_changes_sql.FLIGHTS_NOT_WITHDRAWN,
    row_changes.merge_ambiguity_check: row_changes_sql.AMBIGUOUS_FLIGHT_IDS,
    row_changes.merge_flight_corrections: row_changes_sql.MERGED_FLIGHTS,
    row_changes.month_reload: row_changes_sql.MONTHS_AFTER_RELOAD,
    row_changes.plain_table_delete: row_changes_sql.DELETED_ROWS_BY_MONTH,
    row_changes.plain_table_upsert: row_changes_sql.UPSERTED_FLIGHTS,
    silver.flight_timestamps: silver_sql.FLIGHT_TIMESTAMPS,
    silver.silver_flights_build: silver_sql.SILVER_FLIGHTS,
    star.airline_monthly_punctuality: star_sql.PUNCTUALITY_RANKING,
    star.delay_cause_shares: star_sql.CAUSE_BREAKDOWN,
    star.geography_delay_rollup: star_sql.GEOGRAPHY_ROLLUP,
    star.state_pair_traffic: star_sql.TRAFFIC_BETWEEN_STATES,
    star.worst_routes_per_airline: star_sql.WORST_ROUTES,
    summary.summary_incremental_refresh: summary_sql.RECOMPUTED_SUMMARY,
    versions.deep_clone_isolation: versions_sql.SOURCE_AND_CLONE_BY_MONTH,
    versions.expire_old_versions: versions_sql.VERSIONS_AFTER_EXPIRY,
    versions.read_earlier_versions: versions_sql.SILVER_VERSIONS_BY_MONTH,
    versions.sql_tables_by_name: versions_sql.SILVER_VERSIONS_VIA_CATALOG,
    versions.version_change_feed: versions_sql.NET_FLIGHT_CHANGES,
    warehouse.warehouse_build: fact_sql.FLIGHT_FACT_FROM_CSV,
    warehouse.warehouse_later_delivery: fact_sql.FLIGHT_FACT_FROM_CSV,
}

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[EntryPoint, Future]]:
    """Run the selected jobs concurrently, since one job on tables this small leaves cores idle."""

    def run_job(job: EntryPoint) -> pa.Table:
        return job(spark.newSession(), data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data_dir, job):
    assert_matches_sql(results[job].result(), data_dir, SQL_BY_JOB[job])
