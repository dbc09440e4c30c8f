"""The output schema and validation status shared by the file decoders.

A decoder returns one row per decoded record, or a single row with nulls for a file that has none.
Each row includes its file's columns and validation result: `status`, `reason` if rejected, and
`n_rows` if accepted. Only rejected files keep their `payload`, so they can be quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
# Optional input column explaining why a file's owner is unknown; also the status of such files.
NO_OWNER = "no_owner"


def add_validation_status(
    files_df: DataFrame, n_rows: Column, **checks: Column
) -> DataFrame:
    """Add validation columns. Each check yields a reason or null; the first failure sets `status`."""
    if NO_OWNER in files_df.columns:
        checks = {NO_OWNER: F.col(NO_OWNER), **checks}
    check_results = [
        F.struct(F.lit(status).alias("status"), reason.alias("reason"))
        for status, reason in checks.items()
    ]
    failures = F.filter(
        F.array(*check_results), lambda result: result.reason.isNotNull()
    )
    validated_df = files_df.select("*", F.inline_outer(F.slice(failures, 1, 1))).fillna(
        ACCEPTED, ["status"]
    )
    return validated_df.withColumns(
        {
            "n_rows": if_accepted(n_rows.cast("long")),
            "payload": F.when(F.col("status") != ACCEPTED, F.col("payload")),
        }
    )


def if_accepted(value: Column) -> Column:
    """Return `value` for accepted files and null for rejected ones."""
    return F.when(F.col("status") == ACCEPTED, value)
