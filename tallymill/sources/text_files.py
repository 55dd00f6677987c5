"""Read and write folders of plain or compressed UTF-8 text files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    row_number,
    substring_index,
    when,
)

from tallymill.limits import get_max_group_rows
from tallymill.sources.folders import output_folder

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` recursively, returning one (file, line) row per line.

    Lines end with LF, CR or CRLF, and the final terminator is optional. Empty lines are kept.
    The compression codec is inferred from each file's extension.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    return raw_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def file_id(file_path: Column | str) -> Column:
    """Extract the numeric file id from a path like `7.txt.gz` or a chunk `file=7.0/part-0.txt`."""
    path_suffix = substring_index(file_path, "/", -2)
    return regexp_extract(path_suffix, r"(?:\Afile=|/)(-?[0-9]+)(?:\.|\z)", 1).try_cast(
        "long"
    )


def logical_file_path(file_path: Column | str) -> Column:
    """Map all chunks of a file written by `restore_files` to one path; other paths are unchanged."""
    return regexp_replace(file_path, r"(/file=-?[0-9]+)\.-?[0-9]+/[^/]*\z", "$1")


def write_lines(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Write the `line` column to a new folder of text files, one per task, without a shuffle."""
    # The lower 33 bits of this id hold the row number within the partition.
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    escaped_df = lines.withColumn("opens_file", is_first_line).select(
        _escape_leading_bom()
    )
    escaped_df.write.text(path, compression=compression)


def restore_files(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Rebuild text files from a line table and append them to `path` as `file=<file_id>.<chunk>`.

    Line order is preserved. Large files are split into numbered chunks that are written in parallel
    and can be read in parallel, even when compressed.
    """
    chunk_index = floor(col("line_no") / get_max_group_rows(lines.sparkSession))
    file_window = Window.partitionBy("file").orderBy("line_no")
    (
        lines.withColumn("file", concat_ws(".", "file_id", chunk_index))
        .withColumn("opens_file", row_number().over(file_window) == 1)
        .select("file", _escape_leading_bom())
        .write.mode("append")
        .partitionBy("file")
        .text(path, compression=compression)
    )


def write_key_values(
    df: DataFrame,
    key: Column | str,
    value: Column | str,
    path: str,
    replace: bool = False,
) -> None:
    """Write `key<TAB>value` lines. Fail if the folder already exists, unless `replace` is set."""
    with output_folder(df.sparkSession, path, replace) as target:
        write_lines(df.select(concat_ws("\t", key, value).alias("line")), target)


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read `key<TAB>value` lines as two string columns. Keys may contain tabs."""
    value = substring_index("line", "\t", -1)
    key = left("line", length("line") - length(value) - 1)
    return read_lines(spark, path).select(key.alias("key"), value.alias("value"))


def _escape_leading_bom() -> Column:
    """Duplicate a byte order mark at the start of a file, since readers strip the first one."""
    line = col("line")
    has_leading_bom = col("opens_file") & line.startswith(BYTE_ORDER_MARK)
    return (
        when(has_leading_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
