"""Tests for loading synthetic CSV files using the column names in each file's header."""

import gzip
from datetime import datetime

import pytest

from flightmart.plans.bronze import load_csv_by_headers
from flightmart.sources import csv_headers
from tests.builders import get_physical_plan
from tests.comparison import assert_rows


def write_source_files(tmp_path, files):
    (tmp_path / "source").mkdir()
    for name, text in files.items():
        content = (
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        (tmp_path / "source" / name).write_bytes(content)
    return str(tmp_path / "source")


def test_loads_extra_and_reordered_columns_without_data_loss(table, tmp_path):
    files = {
        "a [1].csv": 'ID,MONTH,CODE,Gate.No\n1,3,12,"two\nlines"\n',
        "b.csv": "seen,code,month,id,fuel\r\n2024-03-10T02:30:00.000001,07,,5000000000,1.5\r\n",
        "bare.csv": "month,unused\n",
    }
    df = load_csv_by_headers(write_source_files(tmp_path, files), table).read()
    assert df.dtypes == [
        ("id", "bigint"),
        ("month", "int"),
        ("code", "string"),
        ("gate.no", "string"),
        ("unused", "string"),
        ("seen", "timestamp_ntz"),
        ("fuel", "double"),
    ]
    assert_rows(
        df,
        [
            (1, 3, "12", "two\nlines", None, None, None),
            (
                5_000_000_000,
                None,
                "07",
                None,
                None,
                datetime(2024, 3, 10, 2, 30, 0, 1),
                1.5,
            ),
        ],
    )
    assert load_csv_by_headers("nowhere", table).snapshot().version == 0


@pytest.mark.parametrize("text", ["id,day\n1,2\n", "month,MONTH\n1,2\n", ""])
def test_rejects_source_without_exactly_one_month_column(table, tmp_path, text):
    with pytest.raises(ValueError):
        load_csv_by_headers(write_source_files(tmp_path, {"a.csv": text}), table)
    assert not table.exists()


def test_reading_headers_triggers_no_spark_jobs(spark, tmp_path):
    source_dir = write_source_files(
        tmp_path, {"a.csv": "month\n1\n", "b.csv": "month\r\n2", "c.csv": "id"}
    )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    groups = csv_headers._group_files_by_header(spark, source_dir)
    assert get_job_count() == initial_job_count
    assert [(header, len(paths)) for header, paths in groups] == [
        ("id", 1),
        ("month", 2),
    ]


def test_handles_empty_bom_gzipped_and_hidden_files(table, tmp_path):
    long_name = "\u00e9" * 5000
    files = {
        "empty.csv": "",
        "only a mark.csv": "\ufeff",
        "marked+100%.csv": "\ufeffid,month\r\n1,\r\n1,\r\n",
        "packed.csv.gz": "month,id\n3,\n",
        "long.csv": f"month,x{long_name}\n4,far",
        "_hidden.csv": "month,other\n5,6\n",
    }
    df = load_csv_by_headers(write_source_files(tmp_path, files), table).read()
    assert df.columns == ["id", "month", f"x{long_name}"]
    assert_rows(
        df, [(1, None, None), (1, None, None), (None, 3, None), (None, 4, "far")]
    )


def test_rejects_file_with_leading_blank_line(table, tmp_path):
    with pytest.raises(ValueError, match="must name each"):
        load_csv_by_headers(
            write_source_files(tmp_path, {"a.csv": "month\n1", "b.csv": "\nmonth\n2"}),
            table,
        )


def test_infers_narrowest_type_for_integers(spark, tmp_path):
    expected_types = {
        2**31 - 1: "int",
        -(2**31): "int",
        2**31: "bigint",
        -(2**31) - 1: "bigint",
        -(2**63): "bigint",
        2**63: "string",
        "": "string",
    }
    text = f"a,b,c,d,e,f,g\n{','.join(map(str, expected_types))}\n,,,,,,\n"
    df = csv_headers.read_csv_by_headers(
        spark, write_source_files(tmp_path, {"a.csv": text})
    )
    assert [dtype for _, dtype in df.dtypes] == list(expected_types.values())


def test_type_inference_avoids_int_cast_for_bigint_ids(spark):
    ids_df = spark.range(2**31, 2**31 + 2).selectExpr("string(id) AS value")
    mask_df = ids_df.select(
        csv_headers._compatible_types_mask(ids_df.value).alias("fits")
    )
    assert " as int)" not in get_physical_plan(mask_df)


def test_header_only_file_yields_string_columns(spark, tmp_path):
    df = csv_headers.read_csv_by_headers(
        spark, write_source_files(tmp_path, {"a.csv": "place,value\n"})
    )
    assert df.dtypes == [("place", "string"), ("value", "string")]
    assert_rows(df, [])
