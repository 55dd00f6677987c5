"""Formats for rating files whose header defines the column order.

In addition to `line`, these formats read the `layout` column, which describes the file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tallymill.functions.numbers import is_finite
from tallymill.sources.line_formats import (
    BAD_NUMBER,
    DECIMAL_PATTERN,
    HEADER,
    INTEGER,
    OK,
    RATING_COLUMNS,
    RATING_HEADER,
    RATING_FORMAT,
    TOO_FEW_FIELDS,
    LineFormat,
)

NO_HEADER = "no_header"

# A CSV field and its trailing comma. The field is quoted (inner quotes doubled) or has no commas.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_header_layout(header: Column) -> Column:
    """Return a struct of `header` and the movie, rating and user column indices (`places`).

    The result is null if any of the three columns is missing.
    """
    names = _split_csv_line(lower(header))
    indices = array(
        *(array_position(names, name.lower()) - 1 for name in RATING_COLUMNS)
    )
    layout = struct(header.alias("header"), indices.cast("array<int>").alias("places"))
    return when(array_min(indices) >= 0, layout)


def with_cells(lines: DataFrame) -> DataFrame:
    """Add the `cells` column used by `EXPORTED_RATING_FORMAT`, so each line is split only once."""
    return lines.withColumn("cells", _split_csv_line(col("line")))


def _split_csv_line(line: Column) -> Column:
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _select_rating_cells(cells: Column) -> list[Column]:
    return [get(cells, col("layout.places")[i]) for i in range(len(RATING_COLUMNS))]


def _reorder_fields(line: Column) -> Column:
    cells = split(line, ",")
    should_reorder = (
        col("layout").isNotNull() & (size(cells) == 3) & (line != RATING_HEADER)
    )
    return when(should_reorder, concat_ws(",", *_select_rating_cells(cells))).otherwise(
        line
    )


def _exported_fields(_: Column) -> dict[str, Column]:
    def parse_number(text: Column, pattern: str, dtype: str) -> Column:
        return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(dtype))

    movie, rating, user = _select_rating_cells(col("cells"))
    return {
        "movie_id": parse_number(movie, INTEGER, "bigint"),
        "rating": parse_number(rating, DECIMAL_PATTERN, "double"),
        "user_id": parse_number(user, INTEGER, "bigint"),
    }


def _exported_status(line: Column) -> Column:
    movie, rating, user = _exported_fields(line).values()
    return (
        when(movie.isNotNull() & is_finite(rating) & user.isNotNull(), OK)
        .when(col("layout").isNull(), NO_HEADER)
        .when(line == col("layout.header"), HEADER)
        .when(size("cells") <= array_max("layout.places"), TOO_FEW_FIELDS)
        .otherwise(BAD_NUMBER)
    )


# Like `RATING_FORMAT`, but takes the order of the three columns from `layout` when it is not null.
REORDERED_RATING_FORMAT = LineFormat(
    "rating",
    lambda line: RATING_FORMAT.status(_reorder_fields(line)),
    lambda line: RATING_FORMAT.fields(_reorder_fields(line)),
)
# Standard CSV with 64-bit ids and any finite rating; extra columns and quoted fields are allowed.
EXPORTED_RATING_FORMAT = LineFormat("rating", _exported_status, _exported_fields)
