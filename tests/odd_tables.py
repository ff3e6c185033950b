"""Generate small raw tables from narrow value pools to produce many ties and edge cases.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.schemas import DELAY_CAUSES
from flightmart.sources.raw import RAW_TABLES
from tests.builders import CSV_HEADER, csv_line

INT32_MAX = 2**31 - 1

# Each pool is a pair of (typical values, edge cases).
_DATES = (
    [
        (2024, 2, 28),
        (2024, 2, 29),
        (2024, 3, 1),
        (2024, 3, 10),
        (2024, 3, 17),
        (2024, 12, 31),
    ],
    [
        (2023, 2, 29),
        (2023, 12, 31),
        (None, 12, 1),
        (2024, None, 1),
        (2024, 13, 1),
        (2024, -1, 0),
    ]
    + [(1, 1, 1), (1969, 12, 31), (9999, 12, 31), (0, 1, 1), (10000, 1, 1)],
)
_AIRPORT_CODES = (
    ["AAA", "BBB", "CCC", "DDD"],
    ["aaa", " AAA", "10001", "10002", "", "ÄÖÜ", None],
)
_AIRLINE_CODES = (["XA", "XB"], ["xa", "XA ", "07", "ZZ", "", None])
_CLOCK_TIMES = (
    [0, 5, 45, 100, 145, 230, 245, 300, 445, 1200, 2315, 2359],
    [2400, -5, 60, 99, 175, 2399, 2515, -INT32_MAX - 1, INT32_MAX, None, None, None],
)
_DELAYS = (
    [-10, 0, 1, 14, 15, 45, 135, 136],
    [1440, -1500, INT32_MAX, -INT32_MAX, None, None],
)
_CAUSES = ([None, None, 0, 15], [-3, 45, INT32_MAX])
_TEXTS = (
    ["plain", "Plain"],
    ['a, "b"', " outer ", "back\\slash\\", "#", "\U0001f6eb", "Ａ", None],
)
_NAMES = (_TEXTS[0], [*_TEXTS[1], "", "two\nlines", "cr\r\nlf", "lone\rreturn"])
_DEGREES = ([0.0, 51.5, -33.9], [179.9, -179.9, float("nan"), float("inf"), None])
_SECONDS = (
    [0, 1, 3600, 7 * 86400, 30 * 86400],
    [-3600, -3600.000001, -0.5, 7 * 86400 + 0.000001, 60 * 86400],
)
_FILE_NAMES = ["a.csv", "_b.csv", "c d+e%20=f/g:h.csv", "i.csv.gz", "jüly.csv", ""]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def value(self, pool: tuple[Sequence, Sequence]):
        typical_values, edge_cases = pool
        return self.random.choice(
            edge_cases if self.random.random() < 0.15 else typical_values
        )

    def moment(self) -> datetime:
        return datetime(2024, 3, 1, 2, 30) + timedelta(seconds=self.value(_SECONDS))

    def flight_id(self) -> int | None:
        """Return a flight ID for a change record: often a hot key, sometimes unknown or null."""
        return self.random.choice(
            [2**40, None, *[2**40 + self.random.randrange(500)] * 4]
        )

    def flight(self, flight_id: int | None) -> dict:
        value = self.value
        return {
            "flight_id": flight_id,
            **dict(zip(("year", "month", "day"), value(_DATES))),
            "day_of_week": value((range(1, 8), [0, 8, None])),
            "airline": value(_AIRLINE_CODES),
            "flight_number": value(([1, 2], [None, -1])),
            "tail_number": value((["T1", "T2", "T3"], ["t1", "", None])),
            "origin_airport": value(_AIRPORT_CODES),
            "destination_airport": value(_AIRPORT_CODES),
            "scheduled_departure": value(_CLOCK_TIMES),
            "departure_time": value(_CLOCK_TIMES),
            "departure_delay": value(_DELAYS),
            "scheduled_time": value(([15, 55, 60], [0, -5, 1500, INT32_MAX, None])),
            "distance": value(([100, 200], [INT32_MAX, None])),
            "scheduled_arrival": value(_CLOCK_TIMES),
            "arrival_time": value(_CLOCK_TIMES),
            "arrival_delay": value(_DELAYS),
            "diverted": value(([0], [1, None])),
            "cancelled": value(([0], [1, 1, 1, 2, None])),
            "cancellation_reason": value((["A", "B", None], ["C", "D", "a", ""])),
            **{column: value(_CAUSES) for column in DELAY_CAUSES.values()},
            "remark": value(_TEXTS),
            "received_at": self.moment(),
        }

    def airport(self, code: str | None) -> dict:
        text_fields = {
            name: self.value(_NAMES) for name in ("airport", "city", "state", "country")
        }
        coordinates = {name: self.value(_DEGREES) for name in ("latitude", "longitude")}
        return {"iata_code": code, **text_fields, **coordinates}

    def line(self, flight_id: int) -> str:
        valid = csv_line(self.flight(flight_id))
        rest = valid.partition(",")[2]
        malformed = [
            "",
            "  ",
            "\t",
            CSV_HEADER,
            valid[:40],
            f"{valid},",
            f'"{valid}',
            f'1"2,{rest}',
        ]
        ids = [
            "54.0",
            "NA",
            " 5",
            "+0005",
            '"7"',
            '""',
            "1e3",
            "٣",
            str(2**63),
            str(-(2**63)),
        ]
        return self.value(
            ([valid], [*malformed, *[f"{raw_id},{rest}" for raw_id in ids]])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every raw table, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": gen.line(line_no)}
        for name, line_count in zip(_FILE_NAMES, (150, 60, 30, 1, 10, 5))
        for line_no in range(1, line_count + 1)
    ]
    corrections = [
        {"correction_id": n, **gen.flight(gen.flight_id())} for n in range(200)
    ]
    withdrawals = [
        {"withdrawal_id": n, "flight_id": gen.flight_id(), "received_at": gen.moment()}
        for n in range(60)
    ]
    airport_records = [gen.airport(gen.value(_AIRPORT_CODES)) for _ in range(30)]
    updates = [
        {
            "update_id": n,
            **gen.random.choice(airport_records),
            "effective_at": gen.moment(),
        }
        for n in range(120)
    ]
    airline_codes = ["XA", "XB", "XB", "07", "", None, None]
    airport_codes = ["AAA", "BBB", "BBB", "CCC", "DDD", "ÄÖÜ", "zzz", "", None]
    tables = {
        "flights": gen.with_copies([gen.flight(2**40 + n) for n in range(400)]),
        "flight_csv_lines": gen.random.sample(lines, len(lines)),
        "flight_corrections": gen.with_copies(corrections),
        "flight_withdrawals": gen.with_copies(withdrawals),
        "airlines": [
            {"iata_code": code, "airline": gen.value(_NAMES)} for code in airline_codes
        ],
        "airports": [*map(gen.airport, airport_codes), {}, {}],
        "airport_updates": gen.with_copies(updates),
    }
    targets = [
        *lines,
        {"file_name": None, "line_no": 2},
        {"file_name": "A.CSV", "line_no": None},
    ]
    line_repairs = [
        {
            **gen.random.choice(targets),
            "mend_id": n,
            "line_text": gen.value(([gen.line(n)], [None, "", " ", "still,short"])),
            "received_at": gen.moment(),
        }
        for n in range(500)
    ]
    return tables | {"flight_csv_mends": gen.with_copies(line_repairs)}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the tables as Parquet files to `output_dir` and return its path."""
    for name, records in generate_edge_case_tables(seed).items():
        table = pa.Table.from_pylist(records, to_arrow_schema(RAW_TABLES[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
