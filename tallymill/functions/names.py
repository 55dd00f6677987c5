"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name derived from `base_name` that is unused in `dfs` (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
