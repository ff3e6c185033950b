"""Test repeated refreshes of persisted dimensions and summaries."""

from datetime import datetime

from flightmart import schemas
from flightmart.plans import fact, history, history_sql
from flightmart.plans.dimensions import (
    AIRLINE_DIMENSION,
    AIRPORT_DIMENSION,
    insert_late_arriving_members,
    insert_inferred_members,
    upsert_dimension,
)
from flightmart.plans.integrity import check_star_integrity
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import read_raw
from flightmart.tables.versioned import create_temp_table
from tests.builders import flight, make_df
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows

KEY = AIRPORT_DIMENSION.key
CODE = AIRPORT_DIMENSION.code


def airports(spark, *codes):
    return make_df(
        spark,
        [{"iata_code": code, "airport": "old"} for code in codes],
        schemas.AIRPORTS,
    )


def updates(spark, *update_rows):
    records = [
        {
            "update_id": n,
            "iata_code": code,
            "airport": name,
            "effective_at": datetime(2024, 1, day),
        }
        for n, (code, day, name) in enumerate(update_rows)
    ]
    return make_df(spark, records, schemas.AIRPORT_UPDATES)


def test_repeated_upsert_preserves_surrogate_keys(spark, table):
    table.create(AIRPORT_DIMENSION.first_load(airports(spark, "MMM", "MMM", None)))
    updates_df = updates(
        spark, ("ZZZ", 1, "z"), ("MMM", 2, None), ("MMM", 1, "m"), ("AAA", 1, "a")
    )
    for _ in range(2):
        upsert_dimension(table, AIRPORT_DIMENSION, updates_df)
        assert_rows(
            table.read().select(KEY, CODE, "airport"),
            [(1, None, "old"), (2, "MMM", None), (3, "MMM", None)]
            + [(4, "AAA", "a"), (5, "ZZZ", "z")],
        )


def test_inferred_members_are_inserted_once(spark, table):
    table.create(AIRPORT_DIMENSION.first_load(airports(spark, "MMM")))
    for codes in (["ZZZ", "", "MMM", None], ["ZZZ", "AAA"]):
        insert_inferred_members(
            table,
            AIRPORT_DIMENSION,
            create_literal_df(spark, zip(codes), "code string"),
        )
    assert_rows(
        table.read().select(KEY, CODE, "inferred"),
        [
            (0, None, True),
            (1, "MMM", None),
            (2, "", True),
            (3, "ZZZ", True),
            (4, "AAA", True),
        ],
    )


def test_airport_history_applies_late_updates_and_preserves_surrogate_keys(
    spark, table, odd_dir
):
    def get_keys_by_version():
        rows = collect_sorted_rows(table.read().select(CODE, "start_date", KEY))
        return {(code, start): key for code, start, key in rows}

    updates_df = read_raw(spark, odd_dir, "airport_updates")
    table.create(
        history.build_initial_airport_history(read_raw(spark, odd_dir, "airports"))
    )
    history.track_airport_changes(table, updates_df.where("update_id < 40"))
    before = get_keys_by_version()
    history.track_airport_changes(table, updates_df)
    after = get_keys_by_version()

    assert_matches_sql(table.read().drop(KEY), odd_dir, history_sql.AIRPORT_VERSIONS)
    assert len(set(after.values())) == len(after) == table.count()
    assert all(after.get(version, key) == key for version, key in before.items())
    assert all(
        after[version] > max(before.values())
        for version in after.keys() - before.keys()
    )


def test_surrogate_key_of_superseded_version_is_not_reused(spark, table):
    table.create(history.build_initial_airport_history(airports(spark, "AAA")))
    update_rows = [("AAA", 1, "slip"), ("AAA", 1, "old"), ("AAA", 2, "new")]
    for num_updates in (1, 2, 3):
        history.track_airport_changes(table, updates(spark, *update_rows[:num_updates]))
    assert_rows(table.read().select(KEY, "airport"), [(1, "old"), (3, "new")])


def test_airport_history_matches_sql_on_sample_data(spark, sample_dir):
    history_df = history.airport_dim_history(spark, sample_dir)
    assert_matches_sql(history_df.drop(KEY), sample_dir, history_sql.AIRPORT_VERSIONS)


def make_dimension_members(spark, airports_df):
    airlines_df = AIRLINE_DIMENSION.first_load(
        make_df(spark, [{"iata_code": "XA"}], schemas.AIRLINES)
    )
    return {AIRLINE_DIMENSION: airlines_df, AIRPORT_DIMENSION: airports_df}


def test_backfill_appends_each_dropped_flight_once(spark, table):
    routes = [("AAA", "BBB"), ("NEW", "AAA"), ("NEW", "NEW"), ("NEW", "???")]
    records = [
        flight(n, origin_airport=origin, destination_airport=dest)
        for n, (origin, dest) in enumerate(routes)
    ]
    silver_df = make_df(spark, [*records, records[1]])
    airport_table = create_temp_table(spark, "airports")
    airport_table.create(AIRPORT_DIMENSION.first_load(airports(spark, "AAA", "BBB")))
    members = make_dimension_members(spark, airport_table.read())
    table.create(fact.fact_rows(silver_df, members, fact.TRACEABLE_FACT_COLUMNS))
    initial_files = set(table.read().inputFiles())

    updates_df = updates(spark, ("NEW", 1, "n"), ("AAA", 1, "a"))
    for _ in range(2):
        insert_late_arriving_members(airport_table, AIRPORT_DIMENSION, updates_df)
        fact.backfill_fact(
            table, silver_df, make_dimension_members(spark, airport_table.read())
        )
    assert initial_files < set(table.read().inputFiles())
    assert_rows(
        table.read().select("flight_id", fact.ORIGIN.key_column, "backfilled"),
        [(0, 1, None), (1, 3, True), (1, 3, True), (2, 3, True)],
    )


def test_integrity_check_detects_orphaned_and_duplicate_keys_after_refresh(
    spark, table
):
    airports_df = AIRPORT_DIMENSION.first_load(airports(spark, "AAA", "BBB", "CCC"))
    members = make_dimension_members(spark, airports_df)
    flights_df = make_df(spark, [flight(1), flight(2)])
    table.create(fact.fact_rows(flights_df, members, fact.TRACEABLE_FACT_COLUMNS))
    origin_correction = {"correction_id": 1, **flight(1, origin_airport="CCC")}
    fact.refresh_fact(
        table, make_df(spark, [origin_correction], schemas.FLIGHT_CORRECTIONS), members
    )

    corrupted_df = airports_df.where(f"{CODE} != 'CCC'").union(
        airports_df.where(f"{CODE} = 'BBB'")
    )
    assert_rows(
        check_star_integrity(
            fact.Star(table.read(), make_dimension_members(spark, corrupted_df))
        ).where("offending_rows > 0"),
        [
            ("flights_fact", "orphaned_origin", 1),
            ("airports_dim", "repeated_key", 2),
            ("airports_dim", "code_open_twice", 2),
        ],
    )
