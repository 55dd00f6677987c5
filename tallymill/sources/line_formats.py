"""Line formats for the structured feeds: validation rules and field parsing."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

from tallymill.functions.numbers import is_finite, parity, normalize_integer_string
from tallymill.sources.schemas import CONNECTION_FIELDS, TRAFFIC_FEATURES

OK = "ok"
HEADER = "header"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"

# The rating file header, and a mapping of header name to (column name, data type, valid pattern).
RATING_HEADER = "movieId,rating,userId"
RATING_COLUMNS = {
    "movieId": ("movie_id", "bigint", "[0-9]{1,18}"),
    "rating": ("rating", "int", "[1-5]"),
    "userId": ("user_id", "bigint", "[0-9]{1,18}"),
}

# Possessive quantifiers ensure that a very long malformed line is rejected in linear time.
_PADDING = r"[ \t]*+"
INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = rf"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE]{INTEGER})?"


@dataclass(frozen=True)
class LineFormat:
    """Validation and parsing rules for the `line` column. Other columns are passed through."""

    name: str
    status: Callable[[Column], Column]
    fields: Callable[[Column], dict[str, Column]]

    def is_malformed(self) -> Column:
        """Return a predicate matching lines that are neither a valid record nor a header."""
        return ~self.status(col("line")).isin(OK, HEADER)

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines, with `line` replaced by its parsed fields."""
        line = col("line")
        return (
            lines.filter(self.status(line) == OK)
            .withColumns(self.fields(line))
            .drop("line")
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines unchanged, with the rejection reason in `status`."""
        return lines.filter(self.is_malformed()).withColumn(
            "status", self.status(col("line"))
        )


def _ok_if(is_valid: Column) -> Column:
    return when(is_valid, OK).otherwise(BAD_NUMBER)


def _check_field_count(
    line: Column, expected: int, status: Column, separator: str = ","
) -> Column:
    """Return `status` if the line has exactly `expected` fields, else a field count error status."""
    separator_bytes = octet_length(line) - octet_length(replace(line, lit(separator)))
    field_count = separator_bytes / len(separator.encode()) + 1
    return (
        when(field_count == expected, status)
        .when(field_count < expected, TOO_FEW_FIELDS)
        .otherwise(TOO_MANY_FIELDS)
    )


def _field(line: Column, separator: str, position: int) -> Column:
    """Extract the field at zero-based `position` without splitting the rest of the line."""
    return substring_index(
        substring_index(line, separator, position + 1), separator, -1
    )


def _integer_status(line: Column) -> Column:
    return _ok_if(line.rlike(rf"\A{_PADDING}{INTEGER}{_PADDING}\z"))


def _integer_fields(line: Column) -> dict[str, Column]:
    trimmed = btrim(line, lit(" \t"))
    return {"parity": parity(trimmed), "number": normalize_integer_string(trimmed)}


def _point_status(line: Column) -> Column:
    pattern = _PADDING + DECIMAL_PATTERN + _PADDING
    is_valid = line.rlike(rf"\A{pattern},{pattern}(?:,|\z)") & is_finite(
        *_point_fields(line).values()
    )
    return when(line.contains(","), _ok_if(is_valid)).otherwise(TOO_FEW_FIELDS)


def _point_fields(line: Column) -> dict[str, Column]:
    return {
        axis: _field(line, ",", i).try_cast("double") for i, axis in enumerate("xy")
    }


def _raw_traffic_fields(line: Column) -> dict[str, Column]:
    field_names = list(CONNECTION_FIELDS)
    return {
        name: _field(line, ",", field_names.index(name)) for name in TRAFFIC_FEATURES
    }


def _traffic_status(line: Column) -> Column:
    is_valid = lit(True)
    for text in _raw_traffic_fields(line).values():
        is_valid &= text.rlike(rf"\A{INTEGER}\z") & text.try_cast("int").isNotNull()
    return _check_field_count(line, len(CONNECTION_FIELDS), _ok_if(is_valid))


def _traffic_fields(line: Column) -> dict[str, Column]:
    features = {
        name: text.try_cast("int") for name, text in _raw_traffic_fields(line).items()
    }
    return {**features, "label": substring_index(line, ",", -1)}


def _rating_status(line: Column) -> Column:
    record_pattern = ",".join(pattern for _, _, pattern in RATING_COLUMNS.values())
    return (
        when(line.rlike(rf"\A{record_pattern}\z"), OK)
        .when(line == RATING_HEADER, HEADER)
        .otherwise(_check_field_count(line, len(RATING_COLUMNS), lit(BAD_NUMBER)))
    )


def _rating_fields(line: Column) -> dict[str, Column]:
    columns = enumerate(RATING_COLUMNS.values())
    return {
        name: _field(line, ",", i).try_cast(dtype) for i, (name, dtype, _) in columns
    }


def key_value_format(key_col: str, value_col: str, separator: str = " ") -> LineFormat:
    """Build a format with a string `key_col` and an integer `value_col`, ignoring extra fields."""

    def validate(line: Column) -> Column:
        is_valid = _field(line, separator, 1).rlike(r"\A[+-]?[0-9]{1,18}\z")
        return when(line.contains(separator), _ok_if(is_valid)).otherwise(
            TOO_FEW_FIELDS
        )

    def parse(line: Column) -> dict[str, Column]:
        value = _field(line, separator, 1).try_cast("bigint")
        return {key_col: _field(line, separator, 0), value_col: value}

    return LineFormat(value_col, validate, parse)


def named_fields_format(
    name: str, columns: Sequence[str], separator: str = ","
) -> LineFormat:
    """Build a format with exactly one unquoted field per column, read as unvalidated strings."""

    def validate(line: Column) -> Column:
        return _check_field_count(line, len(columns), lit(OK), separator)

    def parse(line: Column) -> dict[str, Column]:
        values = split(line, re.escape(separator))
        return {column: get(values, i) for i, column in enumerate(columns)}

    return LineFormat(name, validate, parse)


# One integer of any length, parsed into `parity` and a normalized decimal string `number`.
INTEGER_FORMAT = LineFormat("integer", _integer_status, _integer_fields)
# 'department salary', separated by a single space; extra fields are ignored.
SALARY_FORMAT = key_value_format("department", "salary")
# 'x,y' with two finite decimal numbers; extra fields are ignored.
POINT_FORMAT = LineFormat("point", _point_status, _point_fields)
# 'movie,rating,user' with a rating of 1 to 5 stars; the header may be repeated on any line.
RATING_FORMAT = LineFormat("rating", _rating_status, _rating_fields)
# All 42 fields of a connection record as unvalidated strings.
CONNECTION_FORMAT = named_fields_format("connection", list(CONNECTION_FIELDS))
# A connection record's label and three traffic features, which must be 32-bit integers.
TRAFFIC_FORMAT = LineFormat("connection", _traffic_status, _traffic_fields)
