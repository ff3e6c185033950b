"""Tests for CSV validation, loading and landing. All lines, valid or malformed, are synthetic."""

import csv
import gzip
import re
from itertools import product

import pytest
from pyspark.sql.types import StructType

from flightmart.sources.csv_files import read_csv, write_csv
from flightmart.sources.csv_intake import CsvIngestion, read_text
from flightmart.sources.csv_lines import (
    get_valid_records,
    infer_field_types,
    land_lines,
    get_rejected_lines,
)
from flightmart.sources.literals import create_literal_df
from tests.builders import make_lines_df, settings
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("small int, note string, big bigint")


def has_valid_quoting(line: str) -> bool:
    """Check RFC 4180 quoting with a character-level state machine."""
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "plain"},
        "plain": {",": "start", "other": "plain"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
        "broken": {},
    }
    state = "start"
    for character in line:
        state = transitions[state].get(
            character if character in '",' else "other", "broken"
        )
    return state not in ("quoted", "broken")


def parse_or_reject_line(line: str) -> tuple[str, str | None] | list:
    """Return a list of parsed values, or (reject reason, column) if the line is invalid."""
    if not has_valid_quoting(line):
        return "quoting", None
    fields = next(csv.reader([line]))
    if len(fields) != 3:
        return "field_count", None
    small, note, big = fields
    for name, text, bound in (("small", small, 2**31), ("big", big, 2**63)):
        if text and not (
            re.fullmatch("[+-]?[0-9]+", text) and -bound <= int(text) < bound
        ):
            return "type", name
    return [int(small) if small else None, note or None, int(big) if big else None]


def assert_matches_reference_parser(spark, schema, lines):
    lines_df = make_lines_df(spark, {"a.csv": ["header", *lines]})
    parsed = {
        n: parse_or_reject_line(line)
        for n, line in enumerate(lines, start=2)
        if line.strip(" ")
    }
    valid = [(n, *result) for n, result in parsed.items() if isinstance(result, list)]
    rejected = [
        (n, *result, lines[n - 2])
        for n, result in parsed.items()
        if isinstance(result, tuple)
    ]
    assert valid and rejected
    assert_rows(get_valid_records(lines_df, schema).drop("file_name"), valid)
    assert_rows(get_rejected_lines(lines_df, schema).drop("file_name"), rejected)


def test_every_short_line_is_loaded_rejected_or_blank(spark, schema):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('",1 \\', repeat=length)
    ]
    assert_matches_reference_parser(
        spark, schema, lines + [f"1,{line},2" for line in lines]
    )


def test_integer_parsing_enforces_type_bounds(spark, schema):
    near_bounds = [
        sign * (2**bits + offset)
        for sign, bits, offset in product(
            (1, -1), (31, 63), (-1000, -10, -1, 0, 1, 2, 100)
        )
    ]
    values = [
        *map(str, near_bounds),
        "0" * 30 + "7",
        "+0005",
        "-0",
        "-",
        "+",
        "54.0",
        "1e3",
        "٣",
    ]
    templates = ["{},,", '"{}",,', ",,{}", ',,"{}"']
    assert_matches_reference_parser(
        spark, schema, [t.format(v) for t, v in product(templates, values)]
    )


def test_string_values_are_preserved(spark, schema):
    notes = [
        '"quoted", ' * 30_000,
        "#",
        "nul\0",
        "a\rb",
        "\uffff",
        "\ufeffx",
        "\t",
        "\U0001f6eb",
    ]
    lines = ['1,"{}",2'.format(note.replace('"', '""')) for note in notes]
    lines += [f"1,{note},2" for note in notes[1:]]
    valid_df = get_valid_records(
        make_lines_df(spark, {"a.csv": ["header", *lines]}), schema
    )
    assert_rows(
        valid_df.select(*schema.names), [(1, note, 2) for note in notes + notes[1:]]
    )


def test_infers_narrowest_field_types_per_file(spark, schema):
    files = {
        "mixed": ["a,b,c", "0005,1,2147483648", '"54.0",NA,', "cut,short"],
        "empty": ["a,b,c"],
    }
    assert_rows(
        infer_field_types(make_lines_df(spark, files), schema),
        [
            ("mixed", 1, "double", 2),
            ("mixed", 2, "string", 2),
            ("mixed", 3, "bigint", 1),
        ]
        + [("empty", position, "string", 0) for position in (1, 2, 3)],
    )


def test_rejects_keep_line_numbers_across_input_splits(spark, schema, tmp_path):
    malformed = {
        2: "junk",
        57: "junk",
        58: "1,2",
        301: "small,note,big",
        400: '1,"open,2',
    }
    lines = [
        malformed.get(n, "" if n == 100 else f"{n},note,{n}") for n in range(2, 401)
    ]
    (tmp_path / "a b.csv").write_bytes("\r\n".join(["small,note,big", *lines]).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"small,note,big\n0,x,0\nNA,x,0\n")
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        text_df = read_text(spark.read, str(tmp_path))
        assert text_df.select("split_start").distinct().count() > 5
        ingestion = CsvIngestion(text_df, schema)
        valid_values = [0, *set(range(2, 401)) - {100, *malformed}]
        assert_rows(ingestion.records().select("small"), zip(valid_values))
        assert_rows(
            ingestion.rejects().select("file_name", "line_no", "line_text"),
            [
                *[("a b.csv", *item) for item in malformed.items()],
                ("packed.csv.gz", 3, "NA,x,0"),
            ],
        )
        assert_rows(
            ingestion.piece_figures(),
            [("a b.csv", 0, 393, 5), ("packed.csv.gz", 0, 1, 1)],
        )


def test_long_file_lands_in_chunks_and_rejects_keep_line_numbers(
    spark, schema, tmp_path
):
    lines = ["junk" if n in (3, 5, 10) else f"{n},,{n}" for n in range(2, 11)]
    files = {"long.csv": ["header", *lines], "bare.csv": ["header"]}
    land_lines(make_lines_df(spark, files), str(tmp_path), schema, lines_per_piece=3)

    ingestion = CsvIngestion(read_text(spark.read, str(tmp_path)), schema)
    chunks = [("long.csv", line_offset, 2, 1) for line_offset in (0, 3, 6)]
    assert_rows(ingestion.piece_figures(), [*chunks, ("bare.csv", 0, 0, 0)])
    assert_rows(ingestion.rejects().select("line_no"), zip([3, 5, 10]))


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    values = [
        "007",
        " outer ",
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#",
        "Ü",
        "",
        None,
    ]
    source_df = create_literal_df(
        spark, zip(values, values), "code string, name string"
    )
    write_csv(source_df, str(tmp_path / "export"))
    result_df = read_csv(
        spark, str(tmp_path / "export"), source_df.schema, multiline=True
    )
    assert_rows(result_df, [(value or None, value or None) for value in values])


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CODE,CLOCK,LATITUDE\nAAA,0005,1.5\n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("CODE", "string"), ("CLOCK", "int"), ("LATITUDE", "double")]
    assert collect_sorted_rows(df) == [("AAA", 5, 1.5)]
