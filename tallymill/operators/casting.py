"""Validate string columns and cast them to their target types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

_PADDED = r"\A[\x00-\x20\x7f]|[\x00-\x20\x7f]\z"


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], drop_invalid: bool = False
) -> DataFrame:
    """Cast the given columns. Nulls are preserved and values are not trimmed.

    An invalid value fails the query, unless `drop_invalid` is set, which drops its row instead.
    """
    cast_exprs = {}
    for name, data_type in column_types.items():
        raw_col = col(name)
        cast_col = col(name).try_cast(data_type)
        is_valid = raw_col.isNull() | (cast_col.isNotNull() & ~raw_col.rlike(_PADDED))
        if drop_invalid:
            df, cast_exprs[name] = df.filter(is_valid), cast_col
        else:
            cast_error = raise_error(
                concat(lit(f"{name} is no {data_type}: "), raw_col)
            )
            cast_exprs[name] = when(is_valid, cast_col).otherwise(cast_error)
    return df.withColumns(cast_exprs)
