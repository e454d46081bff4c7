"""Read exports delivered as spreadsheets or ZIP archives."""

from pyspark.sql import DataFrame

from ledgerloom.operators.cleansing import union_by_name
from ledgerloom.shipping import ship_library
from ledgerloom.sources.exports import (
    IS_CSV,
    choose_exports,
    list_files,
    with_file_bytes,
)
from ledgerloom.sources.unpacking import unpack
from ledgerloom.storage.scratch import stage

IS_PACKED = r"file_name RLIKE r'(?i)\.(xlsx|zip)\z'"

_SOURCE_COLUMNS = ["source_id", "instituicao"]


def unpack_workbooks(files: DataFrame) -> DataFrame:
    """Unpack each workbook or archive (`archive_id`) into one row of CSV `file_bytes` per `member`.

    An unreadable file produces one row with the error in `problem` instead of failing the job.
    """
    ship_library(files.sparkSession)
    return (
        files.select("file_id", "file_bytes")
        .repartition("file_id")
        .mapInArrow(
            unpack,
            "archive_id bigint, member string, file_bytes binary, problem string",
        )
    )


def get_newest_readable_exports(
    files: DataFrame, sources: DataFrame, listing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each source's latest readable export as CSV files, and the unreadable files skipped.

    Only the selected files are opened and, if needed, unpacked. If one is unreadable, its source
    falls back to the next most recent export.
    """
    candidates = list_files(files) if listing is None else listing
    readable, unreadable = [], []
    while True:
        selected = stage(
            choose_exports(candidates, sources, f"{IS_CSV} OR {IS_PACKED}")
        )
        csv_files = with_file_bytes(selected.filter(IS_CSV), files)
        members = stage(
            unpack_workbooks(with_file_bytes(selected.filter(IS_PACKED), files))
            .withColumnRenamed("archive_id", "file_id")
            .join(selected, "file_id")
        )
        readable += [
            csv_files.selectExpr(
                "string(file_id) AS file_id", *_SOURCE_COLUMNS, "file_bytes"
            ),
            members.filter("problem IS NULL").selectExpr(
                "concat(file_id, '/', member) AS file_id",
                *_SOURCE_COLUMNS,
                "file_bytes",
            ),
        ]
        failed = members.filter("problem IS NOT NULL")
        unreadable.append(
            failed.select("file_id", *_SOURCE_COLUMNS, "file_name", "problem")
        )
        if failed.isEmpty():
            return union_by_name(readable), union_by_name(unreadable)
        failed_source_files = candidates.join(failed, "source_id", "left_semi")
        candidates = stage(failed_source_files.join(failed, "file_id", "left_anti"))
