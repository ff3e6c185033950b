"""Tests for building, resuming and querying a warehouse from small synthetic CSV files."""

from contextlib import suppress
from datetime import datetime

import pytest

from flightmart import cli
from flightmart.plans.fact import Star
from flightmart.plans.integrity import check_star_integrity
from flightmart.plans.warehouse import QUARANTINE, Warehouse
from flightmart.storage import unique_name
from flightmart.tables.edits import delete_where
from flightmart.tables.upkeep import compact
from tests.builders import CSV_HEADER, Stop, csv_line, flight, stop_at
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("source")
    flights = [
        flight(1, arrival_time=1305),
        flight(
            2, month=4, airline="07", origin_airport="BBB", destination_airport="AAA"
        ),
        flight(3, arrival_time=None),
        flight(4, origin_airport="10001"),
    ]
    lines = [CSV_HEADER, *map(csv_line, flights), "cut,short"]
    (folder / "flights.csv").write_text("\n".join(lines))
    (folder / "airlines.csv").write_text('IATA_CODE,AIRLINE\nXA,"Xa, Ltd"\n07,Seven\n')
    (folder / "airports.csv").write_text(
        "IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE\nBBB,B,,,,,\nAAA,A,C,S,X,1.5,-2\n"
    )
    return str(folder)


@pytest.fixture(scope="module")
def built(spark, source_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("warehouse"))
    cli.main(["build", source_dir, location, "--database", unique_name("test_")])
    return Warehouse(spark, location)


def test_build_populates_each_layer_with_expected_rows(built):
    assert_rows(
        built.overview(),
        [
            ("bronze_flights", 0, 4),
            ("bronze_airlines", 0, 2),
            ("bronze_airports", 0, 2),
            ("flights_quarantine", 0, 1),
            ("silver_flights", 2, 3),
            ("airlines_dim", 0, 2),
            ("airports_dim", 0, 2),
            ("flights_fact", 0, 2),
        ],
    )
    assert_rows(
        built.tables[QUARANTINE].read().select("line_no", "reason"),
        [(6, "field_count")],
    )
    scd_values = ("Y", datetime(1900, 1, 1), None)
    expected_airlines = [
        (1, "07", "Seven", *scd_values),
        (2, "XA", "Xa, Ltd", *scd_values),
    ]
    assert_rows(built.tables["airlines_dim"].read(), expected_airlines)
    fact_df = built.star().fact
    assert_rows(
        fact_df.select(*fact_df.columns[:3], "day_of_week_name", "arrival_time_ts"),
        [(1, 2, 2, "Sunday", "01:05:00 PM"), (2, 1, 1, "Sunday", "09:00:00 AM")],
    )


def test_build_is_idempotent(spark, built, source_dir, database):
    before = collect_sorted_rows(built.overview())
    assert_rows(
        Warehouse(spark, built.location).build(source_dir, database).overview(), before
    )


def test_build_resumes_after_repeated_failures(
    spark, built, source_dir, database, tmp_path
):
    location = str(tmp_path / "warehouse")
    # Inject each failure after a table's files are written but before they are committed.
    for table_name, commit_number in [
        (QUARANTINE, 1),
        ("silver_flights", 3),
        ("flights_fact", 1),
    ]:
        warehouse = Warehouse(spark, location)
        with suppress(Stop), stop_at(
            warehouse.tables[table_name], "commit", commit_number
        ):
            warehouse.build(source_dir, database)
        assert not warehouse.tables["flights_fact"].exists()

    resumed = Warehouse(spark, location).build(source_dir, database)
    assert_rows(resumed.overview(), collect_sorted_rows(built.overview()))
    assert_rows(
        spark.table(f"{database}.flights_fact"), collect_sorted_rows(built.star().fact)
    )


def test_bronze_changes_propagate_incrementally_to_fact(
    spark, source_dir, database, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).build(
        source_dir, database
    )
    fact = warehouse.tables["flights_fact"]
    initial_files = set(fact.read().inputFiles())
    delivery_path = tmp_path / "more.csv"
    delivery_path.write_text("\n".join([CSV_HEADER, csv_line(flight(5, day=11))]))

    with suppress(Stop), stop_at(fact, "commit"):
        warehouse.add_delivery(str(delivery_path), "monday", database)
    cli.main(
        [
            "deliver",
            str(delivery_path),
            warehouse.location,
            "monday",
            "--database",
            database,
        ]
    )
    assert initial_files < set(fact.read().inputFiles())
    assert_rows(fact.read().select("month", "day"), [(3, 10), (3, 11), (4, 10)])

    def get_downstream_files(month):
        files = (
            fact.read().inputFiles()
            + warehouse.tables["silver_flights"].read().inputFiles()
        )
        return {path for path in files if f"/month={month}/" in path}

    march_files = get_downstream_files(3)
    april_files = get_downstream_files(4)
    compact(warehouse.tables["bronze_flights"], arrange_by=["origin_airport"])
    warehouse.build(source_dir, database)
    assert get_downstream_files(3) == march_files

    delete_where(warehouse.tables["bronze_flights"], "flight_id = 1")
    warehouse.build(source_dir, database)
    assert get_downstream_files(4) == april_files
    assert_rows(fact.read().select("month", "day"), [(3, 11), (4, 10)])


def test_integrity_check_detects_orphaned_foreign_keys(built):
    star = built.star()
    assert check_star_integrity(star).where("offending_rows > 0").isEmpty()

    dim_dfs = {
        dim: df.where(f"{dim.code} != 'AAA'") for dim, df in star.members.items()
    }
    assert_rows(
        check_star_integrity(Star(star.fact, dim_dfs)).where("offending_rows > 0"),
        [
            ("flights_fact", "orphaned_origin", 1),
            ("flights_fact", "orphaned_destination", 1),
        ],
    )


def test_integrity_check_detects_code_mismatch_between_fact_and_dimension(built):
    star = built.star()
    dim_dfs = {dim: df.replace("XA", "XB") for dim, df in star.members.items()}
    violations_df = check_star_integrity(Star(star.fact, dim_dfs)).where(
        "offending_rows > 0"
    )
    assert_rows(violations_df, [("flights_fact", "wrong_airline_code", 1)])


def test_sql_command_exposes_tables_and_functions(spark, built, database, tmp_path):
    query = (
        "SELECT flight_id, hhmm_to_minutes(arrival_time) AS minutes FROM silver_flights"
    )
    output_path = str(tmp_path / "result")
    cli.main(
        ["sql", built.location, query, "--database", database, "--output", output_path]
    )
    assert_rows(spark.read.parquet(output_path), [(1, 785), (2, 540), (4, 540)])
