"""Readers for indicator releases: wide CSV files with a name, a code and one column per year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.parsing import parse_number
from hourahead.operators.selection import with_column_evaluated_once
from hourahead.sources import verdicts

NAME_HEADER = "Indicator Name"
CODE_HEADER = "Indicator Code"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
# All quantifiers are possessive, so matching never backtracks or recurses on long inputs.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def read_indicator_csv(
    spark: SparkSession, path: str, area_id: int, *, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read one area's CSV file, or a folder of files sharing a header, as a wide indicator table.

    Use this for files too large for a single `payload`. Spark can only split a file across tasks
    if no field contains a line break.
    """
    wide_df = spark.read.csv(
        path, header=True, escape='"', multiLine=line_breaks_in_fields
    )
    return wide_df.select(
        F.lit(area_id).cast("long").alias("area_id"),
        wide_df[NAME_HEADER].alias("indicator_name"),
        wide_df[CODE_HEADER].alias("indicator_code"),
        *(
            parse_number(wide_df[year]).alias(f"y{year}")
            for year in filter(str.isdigit, wide_df.columns)
        ),
    )


def decode_indicator_files(files: DataFrame) -> DataFrame:
    """Decode each file's `payload` into one row per record and year; see `verdicts` for the schema.

    Year columns are those with an all-digit header. If a year is duplicated, the leftmost is used.

    Spark's CSV source requires files on disk with a common header. These payloads are column values
    with differing headers, so they are parsed with regular expressions inside the JVM.
    """
    text = F.regexp_replace(F.coalesce("payload", F.lit("")), _BYTE_ORDER_MARK, "")
    lines = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 0), "")
    headers = _parse_fields(F.coalesce(F.get("_lines", 0), F.lit("")))
    years = F.transform(
        "_headers", lambda h: F.when(h.rlike(r"\A[0-9]+\z"), h.try_cast("int"))
    )
    parsed_df = (
        files.transform(with_column_evaluated_once, "_lines", lines)
        .transform(with_column_evaluated_once, "_headers", headers)
        .transform(with_column_evaluated_once, "_years", years)
    )
    missing_headers = F.array_except(F.lit([NAME_HEADER, CODE_HEADER]), "_headers")
    validated_df = verdicts.add_validation_status(
        parsed_df,
        F.size("_lines") - 1,
        missing_header=F.concat(
            F.lit("no header '"), F.get(missing_headers, 0), F.lit("'")
        ),
    )

    def get_field(headers_column: str, header: Column) -> Column:
        return F.get(
            "_fields", (F.array_position(headers_column, header) - 1).cast("int")
        )

    data_lines = verdicts.if_accepted(F.slice("_lines", 2, F.size("_lines")))
    exploded_records = F.posexplode_outer(F.transform(data_lines, _parse_fields)).alias(
        "_index", "_fields"
    )
    records_df = validated_df.select("*", exploded_records).withColumns(
        {
            "record_no": F.col("_index") + 1,
            "indicator_name": F.nullif(
                get_field("_headers", F.lit(NAME_HEADER)), F.lit("")
            ),
            "indicator_code": F.nullif(
                get_field("_headers", F.lit(CODE_HEADER)), F.lit("")
            ),
        }
    )
    distinct_years = F.when(
        F.col("_index").isNotNull(), F.array_distinct(F.array_compact("_years"))
    )
    return (
        records_df.withColumn("year", F.explode_outer(distinct_years))
        .withColumn("value", parse_number(get_field("_years", F.col("year"))))
        .drop("_lines", "_headers", "_years", "_index", "_fields")
    )


def _parse_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(fields, unquote)
