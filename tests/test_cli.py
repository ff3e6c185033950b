"""Tests for the CLI table commands and job runner. See test_warehouse for `build` and `sql`."""

from pathlib import Path

from flightmart.cli import main
from flightmart.entry_points import get_entry_points
from flightmart.plans import profiling_sql
from flightmart.tables.versioned import VersionedTable
from tests.builders import DELAY_ROWS, make_delays_df
from tests.comparison import assert_matches_sql, assert_rows


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_entry_points().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_command_writes_full_result(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["run", "missing_clock_counts", odd_dir, "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), odd_dir, profiling_sql.MISSING_CLOCK_COUNTS
    )


def test_table_maintenance_commands(spark, delays, tmp_path, capsys):
    clone_path = str(tmp_path / "copy")
    changes_path = str(tmp_path / "changes")
    make_delays_df(spark, [(2, 1, 99), (5, 1, 0)]).write.parquet(changes_path)
    main(["clone", delays.location, clone_path])
    main(["delete", clone_path, "id > 0"])
    main(["restore", clone_path, "0"])
    main(["merge", clone_path, changes_path, "--on", "id", "--update", "delay"])
    main(["compact", clone_path, "--arrange-by", "id"])
    assert "COMPACT" in capsys.readouterr().out
    main(["expire", clone_path, "--keep", "1"])
    main(["leftovers", delays.location])
    assert capsys.readouterr().out == ""
    assert len(list(Path(clone_path).rglob("*.parquet"))) == 3

    expected = [(2, 1, 99), (5, 1, 0), *[row for row in DELAY_ROWS if row[0] != 2]]
    assert_rows(VersionedTable(spark, clone_path).read(), expected)
    assert_rows(delays.read(), DELAY_ROWS)
