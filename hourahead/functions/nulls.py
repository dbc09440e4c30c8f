"""Column expressions for detecting and counting nulls."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return F.expr(" or ".join(f"`{name}` is null" for name in columns) or "false")


def null_count(column: str) -> Column:
    """Aggregate function: count the nulls in a column."""
    return F.expr(f"count_if(`{column}` is null)")


def null_column_names(columns: Sequence[str], *extra_names: Column) -> Column:
    """Return the row's null column names, plus any `extra_names` arrays, joined by commas."""
    names = (F.expr(f"nvl2(`{name}`, null, '{name}')") for name in columns)
    return F.concat_ws(",", *names, *extra_names)
