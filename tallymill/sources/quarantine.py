"""Quarantine handling for malformed lines, which are never silently dropped."""

from pyspark.sql import DataFrame

from tallymill.sources.line_formats import LineFormat
from tallymill.sources.tables import write_table


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


def write_quarantine(
    rejects: DataFrame, line_format: LineFormat, quarantine_path: str | None
) -> None:
    """Write malformed lines to the table at `quarantine_path`, overwriting any previous output.

    If `quarantine_path` is None (strict mode), a malformed line raises `MalformedLineError`.
    """
    if quarantine_path is not None:
        write_table(rejects, quarantine_path, replace=True)
    elif (malformed := rejects.first()) is not None:
        raise MalformedLineError(
            f"malformed {line_format.name} line: {malformed.asDict()}"
        )


def quarantine_malformed_lines(
    lines: DataFrame, line_format: LineFormat, quarantine_path: str | None
) -> None:
    """Pass malformed lines to `write_quarantine`, with their status and all source metadata."""
    write_quarantine(line_format.rejects(lines), line_format, quarantine_path)


def parse_lines(
    lines: DataFrame, line_format: LineFormat, quarantine_path: str | None
) -> DataFrame:
    """Run `quarantine_malformed_lines`, then return the parsed valid records."""
    quarantine_malformed_lines(lines, line_format, quarantine_path)
    return line_format.records(lines)
