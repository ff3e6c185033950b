"""Raw table schemas, declared explicitly to avoid schema inference on every read."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# Schema of a flight CSV record, in field order.
FLIGHT_RECORD = StructType(
    _fields(
        flight_id=LongType(),
        year=IntegerType(),
        month=IntegerType(),
        day=IntegerType(),
        day_of_week=IntegerType(),
        airline=StringType(),
        flight_number=IntegerType(),
        tail_number=StringType(),
        origin_airport=StringType(),
        destination_airport=StringType(),
        scheduled_departure=IntegerType(),
        departure_time=IntegerType(),
        departure_delay=IntegerType(),
        scheduled_time=IntegerType(),
        distance=IntegerType(),
        scheduled_arrival=IntegerType(),
        arrival_time=IntegerType(),
        arrival_delay=IntegerType(),
        diverted=IntegerType(),
        cancelled=IntegerType(),
        cancellation_reason=StringType(),
        air_system_delay=IntegerType(),
        security_delay=IntegerType(),
        airline_delay=IntegerType(),
        late_aircraft_delay=IntegerType(),
        weather_delay=IntegerType(),
        remark=StringType(),
    )
)

FLIGHTS = StructType(FLIGHT_RECORD.fields + _fields(received_at=TimestampNTZType()))

FLIGHT_CSV_LINES = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

FLIGHT_CSV_FIXES = StructType(
    _fields(mend_id=LongType())
    + FLIGHT_CSV_LINES.fields
    + _fields(received_at=TimestampNTZType())
)

FLIGHT_CORRECTIONS = StructType(_fields(correction_id=LongType()) + FLIGHTS.fields)

FLIGHT_WITHDRAWALS = StructType(
    _fields(
        withdrawal_id=LongType(),
        flight_id=LongType(),
        reason=StringType(),
        received_at=TimestampNTZType(),
    )
)

AIRLINES = StructType(_fields(iata_code=StringType(), airline=StringType()))

AIRPORTS = StructType(
    _fields(
        iata_code=StringType(),
        airport=StringType(),
        city=StringType(),
        state=StringType(),
        country=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    )
)

AIRPORT_UPDATES = StructType(
    _fields(update_id=LongType())
    + AIRPORTS.fields
    + _fields(effective_at=TimestampNTZType())
)

# Maps each arrival delay cause to the column that holds its delay minutes.
DELAY_CAUSES = {
    "air_system": "air_system_delay",
    "security": "security_delay",
    "airline": "airline_delay",
    "late_aircraft": "late_aircraft_delay",
    "weather": "weather_delay",
}

# The columns that hold a time of day as HHMM.
CLOCK_COLUMNS = (
    "scheduled_departure",
    "scheduled_arrival",
    "departure_time",
    "arrival_time",
)

# Partition columns for stored flight tables.
MONTH_PARTITION_COLUMNS = ("month",)
