"""Tests for jobs whose results partly depend on file layout, timing or row order."""

from collections import Counter

from flightmart.plans import layout, profiling, silver, silver_sql, versions
from tests.builders import make_df
from tests.comparison import assert_rows, collect_sorted_rows, run_sql

MONTHLY_TOTALS_SQL = (
    "SELECT month, count(*), sum(arrival_delay)::BIGINT FROM flights GROUP BY month"
)


def test_partition_listing_covers_every_month(spark, odd_dir):
    listing = collect_sorted_rows(layout.partition_file_listing(spark, odd_dir))
    assert [row[:2] for row in listing] == [
        row[:2] for row in collect_sorted_rows(run_sql(odd_dir, MONTHLY_TOTALS_SQL))
    ]
    assert all(
        num_files == 1 and size > 0 and mtime
        for _, _, num_files, size, mtime in listing
    )


def test_empty_table_has_no_partition_stats(spark, tmp_path):
    make_df(spark, []).write.partitionBy("month").parquet(str(tmp_path / "flights"))
    assert_rows(
        layout.get_monthly_partition_stats(spark, str(tmp_path / "flights")), []
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, odd_dir):
    monthly_stats = collect_sorted_rows(layout.compact_flight_table(spark, odd_dir))
    assert [row[:3] for row in monthly_stats] == collect_sorted_rows(
        run_sql(odd_dir, MONTHLY_TOTALS_SQL)
    )
    assert {files_after for *_, files_after in monthly_stats} == {1}
    assert max(files_before for *_, files_before, _ in monthly_stats) > 1


def test_row_counts_match_across_formats(spark, odd_dir):
    total = len(run_sql(odd_dir, "FROM flights"))
    counts = layout.count_across_formats(spark, odd_dir).where("elapsed_seconds > 0")
    expected = [(name, total) for name in ("csv", "parquet", "versioned")]
    assert_rows(counts.drop("elapsed_seconds"), expected)


def test_table_history_lists_each_silver_build_commit(spark, odd_dir):
    raw_count, silver_count = (
        len(run_sql(odd_dir, q)) for q in ("FROM flights", silver_sql.SILVER_FLIGHTS)
    )
    assert_rows(
        versions.table_history(spark, odd_dir).dropna().drop("committed_at"),
        [
            ("bronze", 0, "CREATE TABLE AS SELECT", raw_count, 0),
            ("silver", 0, "CLONE", raw_count, 0),
            ("silver", 1, "DELETE", silver_count, raw_count - silver_count),
            ("silver", 2, "REPLACE TABLE AS SELECT", silver_count, 0),
        ],
    )


def test_preview_returns_100_silver_rows(spark, odd_dir):
    preview = silver.silver_preview(spark, odd_dir)
    preview_rows = Counter(collect_sorted_rows(preview))
    silver_rows = Counter(
        collect_sorted_rows(
            run_sql(odd_dir, silver_sql.SILVER_FLIGHTS).select(preview.columns)
        )
    )
    assert preview_rows.total() == 100 and preview_rows <= silver_rows


def test_source_overview_infers_types_and_registers_views(spark, sample_dir):
    overview = profiling.csv_source_overview(spark, sample_dir)
    airport_count = len(run_sql(sample_dir, "FROM airports"))
    assert overview.count() == 27 + 2 + 7
    assert (
        "airports",
        "latitude",
        "double",
        "double",
        airport_count,
    ) in collect_sorted_rows(overview)
    assert spark.table("airports_csv").count() == airport_count
