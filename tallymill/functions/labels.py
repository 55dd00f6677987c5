"""Column expressions that classify connections by label and status flag."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The label for benign traffic (including the trailing dot) and the flag for a normal close.
NORMAL_LABEL = "normal."
NORMAL_CLOSE_FLAG = "SF"


def is_normal(label_column: str = "label") -> Column:
    """Return true only for an exact `NORMAL_LABEL` match. Anything else, including null, is an attack."""
    return col(label_column).eqNullSafe(NORMAL_LABEL)


def is_attack(label_column: str = "label") -> Column:
    """Return the negation of `is_normal`. The result is never null."""
    return ~is_normal(label_column)


def target(label_column: str = "label") -> Column:
    """Return the binary classification target: 1 for normal traffic, 0 for an attack."""
    return is_normal(label_column).cast("int")


def is_closed_normally(flag_column: str = "flag") -> Column:
    """Return true if the connection was established and terminated normally."""
    return col(flag_column).eqNullSafe(NORMAL_CLOSE_FLAG)
