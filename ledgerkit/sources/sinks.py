"""Writing tables: any Spark file format, Delta with an explicit fallback, save modes, read-back.

Rows are always written by the executors (``DataFrameWriter``); nothing is
gathered on the driver. A table lives at ``base path + name``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerkit.session import join_path

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "error", "ignore")
#: Formats that compress their columns with a codec of choice and that readers need no hint for.
COLUMNAR_FORMATS = ("parquet", "orc", "delta")

# Options that make a CSV round trip exact: doubled quotes, no trimming of edge
# spaces, quoted line breaks, empty text written quoted and read back as empty.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    # Only an unquoted empty field is null: with the default null text "" a quoted
    # empty field would compare equal to it and be read as null too.
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ExportError(RuntimeError):
    """An export that could not be written; the message names the table."""


@dataclass(frozen=True)
class ExportResult:
    output: str
    format: str
    path: str


def _writer(df: DataFrame, file_format: str, mode: str, partition_by: Sequence[str] | None):
    if partition_by:
        # Each partition's rows meet in few files, and a large partition is still split.
        df = df.repartitionByRange(*partition_by, F.xxhash64(*df.columns))
    w = df.write.mode(mode).format(file_format)
    if file_format == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(
    df: DataFrame,
    base_path: str,
    name: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    compression: str | None = None,
) -> str:
    """Write ``df`` under ``base_path/name`` in ``file_format`` with save mode ``mode``; returns the path.

    ``compression`` names a codec of the format instead of the session's.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    path = join_path(base_path, name)
    writer = _writer(df, file_format, mode, partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    return path


def read_table_back(spark: SparkSession, path: str, file_format: str = "parquet", schema=None) -> DataFrame:
    """Load a written table again; CSV with the options matching :data:`CSV_WRITE_OPTIONS`."""
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    if file_format == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)


def _writer_missing(error: Exception) -> bool:
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition == "DATA_SOURCE_NOT_FOUND" or "DATA_SOURCE_NOT_FOUND" in str(error)


def export_table(
    df: DataFrame,
    base_path: str,
    name: str,
    file_format: str = "delta",
    mode: str = "overwrite",
    fallback_format: str | None = None,
    partition_by: Sequence[str] | None = None,
    columnar_codec: str | None = None,
) -> ExportResult:
    """Export a report table, reporting the format actually written.

    Writes ``file_format`` when its writer is installed. When it is not (for
    example no Delta connector) and ``fallback_format`` is given, writes that
    instead; otherwise raises :class:`ExportError` naming the table, having
    written nothing. A fallback is never reported as the requested format.
    ``columnar_codec`` compresses the table if the format written is columnar.
    """
    def write(fmt: str) -> str:
        codec = columnar_codec if fmt in COLUMNAR_FORMATS else None
        return write_table(df, base_path, name, fmt, mode, partition_by, codec)

    try:
        path = write(file_format)
        return ExportResult(name, file_format, path)
    except (PySparkException, Py4JJavaError) as e:
        if not _writer_missing(e):
            raise ExportError(f"export of table {name} failed: {e}") from e
        if not fallback_format:
            raise ExportError(f"no {file_format} writer for table {name} and no fallback format") from e
        log.warning("no %s writer for table %s; writing %s instead", file_format, name, fallback_format)
    path = write(fallback_format)
    return ExportResult(name, fallback_format, path)
