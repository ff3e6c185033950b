"""Strict validation of individual CSV lines.

Spark's CSV parser tolerates malformed quoting, so a corrupt line could load as an incorrect
record. One regex per schema validates each line against RFC 4180, and only valid lines are passed
to the parser. The regex never backtracks into a matched field, so it runs in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Spark CSV options for RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_ANY_FIELD = '(?>"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_CONTENT = '"((?:[^"]++|"")*+)"|([^",]++)'

# Outside quotes, Spark's parser treats this character as a line terminator and reads the rest of
# the line as the next row's record.
_PARSER_LINE_END = "\uffff"

# Fast path, tried first: nearly all numeric fields are short integers, which fit any numeric type.
_SHORT_INTEGER_FIELD = "(?:-?[0-9]{1,9}+)?+(?=,)"


def _digit_range_pattern(limit: int) -> str:
    """Build a regex for 0 to `limit`: fewer digits, a smaller digit at some position, or equal."""
    digits = str(limit)
    smaller_patterns = [
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([f"[0-9]{{1,{len(digits) - 1}}}+", *smaller_patterns, digits])


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return f"(?>(?:[+-]?0*(?:{_digit_range_pattern(bound - 1)})|-0*{bound})(?![0-9]))"


# Regex for each numeric type, ordered from narrowest to widest.
NUMBER_PATTERNS = {
    IntegerType(): _integer_pattern(32),
    LongType(): _integer_pattern(64),
    DoubleType(): r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+",
}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _field_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _ANY_FIELD
    if data_type not in NUMBER_PATTERNS:
        raise ValueError(
            f"CSV fields of type {data_type.simpleString()} can't be checked"
        )
    number_pattern = f"(?:{NUMBER_PATTERNS[data_type]})?+"
    return f'(?>{_SHORT_INTEGER_FIELD}|"{number_pattern}"|{number_pattern})'


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def matches_type(value: Column, data_type: DataType) -> Column:
    """Return whether an entire unquoted value is a valid number of `data_type`."""
    return _matches(value, NUMBER_PATTERNS[data_type])


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_valid_record(line: Column, schema: StructType) -> Column:
    """Check a line's quoting, field count and types against `schema`. Empty fields are valid."""
    return _matches(line, ",".join(_field_pattern(field.dataType) for field in schema))


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line that passed `is_valid_record`. Empty fields become null, even if quoted."""
    ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    quoted_line = F.regexp_replace(line, _FIELD_CONTENT, '"$1$2"')
    parsable_line = F.when(line.contains(_PARSER_LINE_END), quoted_line).otherwise(line)
    return F.from_csv(parsable_line, ddl, CSV_DIALECT)


def reject_reason(line: Column, schema: StructType) -> Column:
    """Return why a line failed `is_valid_record`, by priority: 'quoting', 'field_count', 'type'."""
    return (
        F.when(~_matches(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"), "quoting")
        .when(~is_valid_record(line, to_string_schema(schema)), "field_count")
        .otherwise("type")
    )


def first_invalid_field(values: Column, schema: StructType) -> Column:
    """Return the name of the first field with a type mismatch in a struct of strings, or null."""
    type_mismatches = [
        F.when(~matches_type(values[field.name], field.dataType), field.name)
        for field in schema
        if field.dataType in NUMBER_PATTERNS
    ]
    return F.coalesce(*type_mismatches, F.lit(None).cast("string"))
