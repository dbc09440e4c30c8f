"""The three kinds of delivered file, read from a payload table or from a folder."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.clock import to_utc_timestamp_ntz
from hourahead.session import choose_partition_count
from hourahead.settings import Measures
from hourahead.sources.indicator_csv import decode_indicator_files
from hourahead.sources.verdicts import ACCEPTED, NO_OWNER
from hourahead.sources.workbooks import SheetLayout, decode_workbooks
from hourahead.storage.files import is_file, get_input_files

# Default grid or area id when all files belong to a single series.
DEFAULT_OWNER = 0
# Columns that order files by recency. File ids increase over time in tables; in folders they are hashes.
TABLE_ORDER = ("file_id",)
FOLDER_ORDER = ("received_at", "file_path")

_MAX_FILES_PER_TASK = 5_000
_READING_SHEET = SheetLayout(1, "datetime", measures=())
_WEATHER_SHEET = SheetLayout(4, "time", measures=(), units_in_headers=True)


@dataclass(frozen=True)
class DeliveryKind:
    """Describes how to locate and decode one kind of file.

    Attributes:
        table: Name of the table that stores these files.
        owner: Column that identifies the grid or area a file belongs to.
        extension: File extension to match when reading from a folder.
        decoder: Decodes files into rows with a validation status; see `sources.verdicts`.
        row_key: Columns that, together with `file_id`, identify a decoded row.
        contents: The remaining decoded columns.
    """

    table: str
    owner: str
    extension: str
    decoder: Callable[[DataFrame], DataFrame]
    row_key: tuple[str, ...]
    contents: tuple[str, ...]

    def decode(self, files_df: DataFrame) -> DataFrame:
        """Repartition the files, then decode them. Decoding costs far more than the shuffle."""
        num_partitions = choose_partition_count(
            files_df.sparkSession, files_df.count(), 1, _MAX_FILES_PER_TASK
        )
        return self.decoder(files_df.repartition(num_partitions))

    def accepted_rows(self, decoded_df: DataFrame) -> DataFrame:
        """Return the typed rows of the accepted files."""
        accepted_df = decoded_df.dropna(subset=list(self.row_key))
        return accepted_df.select("file_id", *self.row_key, self.owner, *self.contents)

    def rejected_files(self, decoded_df: DataFrame) -> DataFrame:
        """Return the rejected files with their status, reason and full payload."""
        rejected_df = decoded_df.filter(F.col("status") != ACCEPTED)
        return rejected_df.select(*self._file_columns, "status", "reason", "payload")

    def verdicts(self, decoded_df: DataFrame) -> DataFrame:
        """Return one row per file with its validation status, reason and row count."""
        return decoded_df.select(
            *self._file_columns, "status", "reason", "n_rows"
        ).distinct()

    def read_folder(
        self, spark: SparkSession, path: str, *, single_series: bool = False
    ) -> DataFrame:
        """Read the file at `path`, or all matching files under it, in the payload table's format.

        The owner id is parsed from a part of the path such as `grid_17` or `area_4`. A file without
        one is rejected, unless `path` is a single file or `single_series` is set. `received_at` is
        the modification time in UTC. `file_id` hashes the path, size and modification time, so a
        corrected file counts as a new delivery. Files are only opened when `payload` is needed.
        """
        extension_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in self.extension
        )
        scan_df = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True, pathGlobFilter=f"*.{extension_glob}"
        )
        non_empty_files_df = scan_df.select(
            _normalise_path("_metadata.file_path"),
            "_metadata.file_size",
            "_metadata.file_modification_time",
            "content",
        )
        # Zero-byte files must be rejected too. Spark returns no rows for them, but includes them
        # in the scan's input file listing.
        listing_df = get_input_files(scan_df).select(_normalise_path("value"))
        empty_files_df = listing_df.join(
            non_empty_files_df, "file_path", "anti"
        ).withColumn("content", F.lit(b""))

        prefix = self.owner.removesuffix("id")
        owner_id = F.regexp_extract("file_path", rf".*{prefix}(\d+)", 1).try_cast(
            "long"
        )
        if single_series or is_file(spark, path):
            owner_id = F.coalesce(owner_id, F.lit(DEFAULT_OWNER))
        payload = F.col("content")
        if self.extension == "csv":
            payload = F.make_valid_utf8(payload.cast("string"))
        return non_empty_files_df.unionByName(
            empty_files_df, allowMissingColumns=True
        ).select(
            F.xxhash64("file_path", "file_size", "file_modification_time").alias(
                "file_id"
            ),
            owner_id.alias(self.owner),
            "file_path",
            to_utc_timestamp_ntz("file_modification_time").alias("received_at"),
            payload.alias("payload"),
            F.when(owner_id.isNull(), f"no '{prefix}<number>' in the path").alias(
                NO_OWNER
            ),
        )

    @property
    def _file_columns(self) -> tuple[str, ...]:
        return ("file_id", self.owner, "file_path", "received_at")


def build_delivery_kinds(measures: Measures = Measures()) -> dict[str, DeliveryKind]:
    """Build the delivery kinds, keyed by name, for workbooks with the given measures."""
    return _build_kinds(
        replace(_READING_SHEET, measures=measures.readings, texts=("remarks",)),
        replace(_WEATHER_SHEET, measures=measures.weather),
    )


def build_open_schema_delivery_kinds() -> dict[str, DeliveryKind]:
    """Build delivery kinds that decode any workbook columns into a `numbers` map keyed by header."""
    return _build_kinds(
        *(
            replace(sheet, all_numbers=True)
            for sheet in (_READING_SHEET, _WEATHER_SHEET)
        )
    )


def _build_kinds(
    reading_sheet: SheetLayout, weather_sheet: SheetLayout
) -> dict[str, DeliveryKind]:
    return {
        "readings": _build_workbook_kind("reading_workbooks", reading_sheet),
        "weather": _build_workbook_kind("weather_workbooks", weather_sheet),
        "indicators": DeliveryKind(
            table="indicator_files",
            owner="area_id",
            extension="csv",
            decoder=decode_indicator_files,
            row_key=("record_no", "year"),
            contents=("indicator_name", "indicator_code", "value"),
        ),
    }


def _build_workbook_kind(table: str, layout: SheetLayout) -> DeliveryKind:
    decoder = partial(decode_workbooks, layout=layout)
    return DeliveryKind(
        table, "grid_id", "xlsx", decoder, ("sheet_row",), layout.columns
    )


def _normalise_path(column: str) -> Column:
    """Normalise `scheme:///` to `scheme:/`, since Spark uses both for paths without a host."""
    return F.regexp_replace(column, r"^(\w+):///", "$1:/").alias("file_path")


KINDS = build_delivery_kinds()
READINGS, WEATHER, INDICATORS = KINDS.values()
