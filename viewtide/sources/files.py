"""Batch and streaming I/O for folders of text or Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from viewtide.storage.scratch import Materialized, scratch_folder

# Only LF ends a line. By default Spark would also split on CR, which is part of the line here.
LINE_END = "\n"
# By default a file stream skips files that are a week older than the newest one it has seen.
_NO_AGE_LIMIT = "36500d"
_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_RANGE = 2**33

ONE_FILE_PER_PARTITION = {"maxRecordsPerFile": "0"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as one row per line, with ``file_name`` and ``line_text``."""
    return _select_line_columns(spark.read.text(folder, lineSep=LINE_END))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with a ``line_id`` that increases within each file, even across input splits.

    The id combines the split's byte offset with a row counter. Counters depend on how the scan is
    split, so the result is materialized to keep ids stable across later scans. Unlike in
    ``read_lines``, ``file_name`` is the full path, to distinguish same-named files in subfolders.
    """
    split_offset = F.col("_metadata.file_block_start").cast("decimal(20, 0)")
    line_id = split_offset * _ROW_COUNTER_RANGE + _row_in_partition()
    raw_df = spark.read.text(folder, lineSep=LINE_END)
    lines = raw_df.select(line_id, "_metadata.file_path", "value")
    return Materialized(lines.toDF("line_id", "file_name", "line_text")).rows


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the ``read_lines`` columns, oldest files first and at most ``max_files`` per batch."""
    return _select_line_columns(
        _file_stream(spark, max_files).text(folder, lineSep=LINE_END)
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files, oldest first and at most ``max_files`` per batch."""
    return _file_stream(spark, max_files).schema(schema).parquet(folder)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append the ``line_text`` column to ``folder`` as plain text, one file per partition.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra one is prepended
    when the first line already begins with a BOM.
    """
    line = F.col("line_text")
    is_first_line = _row_in_partition() == 0
    needs_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    text = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    writer = lines.select(text).write.mode("append").options(**ONE_FILE_PER_PARTITION)
    writer.text(folder, lineSep=LINE_END)


def unpack_lines(lines: DataFrame) -> str:
    """Write a table of lines to a scratch folder as text files and return the folder's path."""
    folder = scratch_folder(lines.sparkSession, "lines")
    write_lines(lines, folder.path)
    return folder.path


def _row_in_partition() -> Column:
    return F.monotonically_increasing_id() % _ROW_COUNTER_RANGE


def _file_stream(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _NO_AGE_LIMIT)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def _select_line_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.select("_metadata.file_name", F.col("value").alias("line_text"))
