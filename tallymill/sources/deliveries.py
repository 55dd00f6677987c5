"""Split a stored table into time-based batches for backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> dict[str, DataFrame]:
    """Split `df` into `num_batches` equal time ranges, oldest first, keyed by range.

    Each row belongs to exactly one batch. Rows with a null timestamp go in the first batch.
    """
    ts = col(timestamp_col)
    micros = unix_micros(timestamp_col)
    min_micros, max_micros = (
        value or 0 for value in df.agg(F.min(micros), F.max(micros)).first()
    )
    interval = (max_micros - min_micros) // num_batches + 1
    batches = {}
    for start in range(min_micros, min_micros + num_batches * interval, interval):
        end = start + interval - 1
        in_batch = ts.between(timestamp_micros(lit(start)), timestamp_micros(lit(end)))
        if start == min_micros:
            in_batch |= ts.isNull()
        batches[f"{start}_{end}"] = df.filter(in_batch)
    return batches
